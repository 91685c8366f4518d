"""Value formatting for analyst-facing reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertworth.functions.numbers import MONEY


def percent_text(percent: Column) -> Column:
    """Format a two-decimal percentage with one decimal place, such as '17.8%'."""
    return F.concat(F.round(percent.cast("decimal(9,2)"), 1).cast("string"), F.lit("%"))


def dollar_text(amount: Column) -> Column:
    """Format an amount as whole dollars, such as '$42,500'."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount.cast(MONEY), 0), 0))


def format_pass_fail(passed: Column) -> Column:
    return F.when(passed, "✅").otherwise("❌")


def format_table_row(*cells: Column) -> Column:
    """Format the cells as a Markdown table row."""
    return F.concat(
        F.lit("| "),
        F.concat_ws(" | ", *[cell.cast("string") for cell in cells]),
        F.lit(" |"),
    )


def format_bullet_list(items: Column, empty_message: str) -> Column:
    """Format the non-null items as a Markdown list, or return `empty_message` if there are none."""
    lines = F.array_join(
        F.transform(items, lambda item: F.concat(F.lit("- "), item)), "\n"
    )
    return F.coalesce(F.nullif(lines, F.lit("")), F.lit(empty_message))
