"""Build a recommendation record per escalated alert and render Markdown reports for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.functions.display import (
    format_bullet_list,
    dollar_text,
    format_pass_fail,
    percent_text,
    format_table_row,
)
from alertworth.functions.json_values import parse_variant
from alertworth.functions.times import window_position
from alertworth.operators.precision import meets_precision_threshold
from alertworth.settings import Settings

_SUMMARY_TEMPLATE = """## Recommended alert: %s

Run date: %s

Precision, in the windows that reach the bar:

| Window | Reviewed | Fraud | Precision |
| --- | --- | --- | --- |
%s

What it adds to the decision system:

| Timeframe | Reviews a month | Bad rate | Fraud volume a month | Gate |
| --- | --- | --- | --- | --- |
%s"""

_SQL_TEMPLATE = "### Alert SQL\n\n```sql\n%s\n```"
_RULE_TEMPLATE = "### Candidate rule (%s)\n\n```json\n%s\n```"
_NOTES_TEMPLATE = "### Conversion notes\n\nConditions without a feature:\n\n%s\n\nFor the analyst:\n\n%s"
_NO_RECOMMENDATIONS_TEMPLATE = "No alert met the escalation threshold in the run of %s."

_CONVERSION_TEMPLATE = """## %d. %s

Conditions: %d mapped, %d skipped, %d flagged, %d unmapped. %s%s

Without a feature:

%s

For the analyst:

%s"""


def build_recommendations(
    precision: DataFrame,
    gate_results: DataFrame,
    alert_queries: DataFrame,
    candidates: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per escalated alert with its qualifying windows, both timeframes, SQL and rule, if any."""
    window = F.struct(
        "time_window",
        "total_payments",
        "fraud_payments",
        percent_text(F.col("precision_pct")).alias("precision"),
    )
    qualifying_windows = (
        precision.where(meets_precision_threshold(settings))
        .groupBy(F.col("alert").alias("alert_name"))
        .agg(
            _collect_sorted(window, window_position("time_window", settings)).alias(
                "windows"
            )
        )
    )
    is_mature = F.col("timeframe") == settings.mature.name
    timeframe = F.struct(
        F.when(is_mature, settings.mature.label)
        .otherwise(settings.recent.label)
        .alias("label"),
        F.col("monthly_manual_review_load").alias("monthly_load"),
        percent_text(F.col("bad_rate_pct")).alias("bad_rate"),
        dollar_text(F.col("monthly_fraud_tpv")).alias("monthly_tpv"),
        F.col("passes_threshold").alias("passes"),
    )
    escalated = (
        gate_results.groupBy("alert_name")
        .agg(
            _collect_sorted(timeframe, is_mature).alias("timeframes"),
            F.bool_or("passes_threshold").alias("escalated"),
        )
        .where("escalated")
    )
    rule_status = (
        F.when(F.col("is_skeleton"), "skeleton")
        .when(F.col("fully_mappable"), "full")
        .otherwise("partial")
    )
    return (
        escalated.join(qualifying_windows, "alert_name")
        .join(alert_queries, "alert_name")
        .join(candidates.withColumn("rule_status", rule_status), "alert_name", "left")
        .select(
            "alert_name",
            "windows",
            "timeframes",
            "sql_text",
            "rule_status",
            "rule_json",
        )
    )


def report_sections(recommendations: DataFrame, settings: Settings) -> DataFrame:
    """Render each recommendation as Markdown sections: summary and SQL, plus rule and notes if it has a rule.

    If there are no recommendations, return a single placeholder section.
    """
    run_date = F.lit(settings.today.date().isoformat())

    def render_table(array_col: str, *fields: str) -> Column:
        def render_row(row: Column) -> Column:
            return format_table_row(
                *[
                    format_pass_fail(row[field]) if field == "passes" else row[field]
                    for field in fields
                ]
            )

        return F.array_join(F.transform(array_col, render_row), "\n")

    def render_notes(name: str) -> Column:
        notes = F.try_variant_get(
            parse_variant("rule_json"), f"$._conversion_notes.{name}", "array<string>"
        )
        return format_bullet_list(notes, "None.")

    windows = render_table(
        "windows", "time_window", "total_payments", "fraud_payments", "precision"
    )
    timeframes = render_table(
        "timeframes", "label", "monthly_load", "bad_rate", "monthly_tpv", "passes"
    )
    has_rule = F.isnotnull("rule_json")
    bodies = {
        "summary": F.format_string(
            _SUMMARY_TEMPLATE, "alert_name", run_date, windows, timeframes
        ),
        "sql": F.format_string(_SQL_TEMPLATE, "sql_text"),
        "rule": F.when(
            has_rule, F.format_string(_RULE_TEMPLATE, "rule_status", "rule_json")
        ),
        "notes": F.when(
            has_rule,
            F.format_string(
                _NOTES_TEMPLATE,
                render_notes("unmapped_conditions"),
                render_notes("analyst_notes"),
            ),
        ),
    }
    section_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(section).alias("section"),
            body.alias("body"),
        )
        for position, (section, body) in enumerate(bodies.items(), start=1)
    ]
    sections = recommendations.select(
        "alert_name", F.inline(F.array(*section_structs))
    ).where(F.isnotnull("body"))
    placeholder = (
        recommendations.agg(F.count("*").alias("alerts"))
        .where(F.col("alerts") == 0)
        .select(
            F.lit(""),
            F.lit(1),
            F.lit("none"),
            F.format_string(_NO_RECOMMENDATIONS_TEMPLATE, run_date),
        )
    )
    return sections.union(placeholder)


def render_conversion_sections(ranked: DataFrame) -> DataFrame:
    """Render a Markdown `body` per escalated alert, in activation order."""
    next_step = (
        F.when(F.col("fully_mappable"), "Ready for review.")
        .when(
            F.col("mapped") == 0,
            "The rule is an empty skeleton that matches everything: do not activate it.",
        )
        .otherwise("Settle the conditions below before activating the rule.")
    )
    caveat = F.when(
        F.col("patterns") > 0, " Its patterns ignore case, unlike the alert's."
    ).otherwise("")
    body = F.format_string(
        _CONVERSION_TEMPLATE,
        *("activation_rank", "alert_name", "mapped", "skipped", "flagged", "unmapped"),
        next_step,
        caveat,
        format_bullet_list(F.col("unmapped_conditions"), "None."),
        format_bullet_list(F.col("analyst_notes"), "None."),
    )
    return (
        ranked.where(F.isnotnull("activation_rank"))
        .orderBy("activation_rank")
        .select(body.alias("body"))
    )


def render_missing_features(missing_features: DataFrame) -> DataFrame:
    """Render a Markdown `body` per missing feature, sorted by the number of alerts it blocks, descending."""
    body = F.format_string(
        "- `%s`, needed by %s", "field", F.array_join("alerts", ", ")
    )
    return missing_features.orderBy(-F.size("alerts"), "field").select(
        body.alias("body")
    )


def _collect_sorted(item: Column, sort_key: Column) -> Column:
    """Collect items into an array ordered by `sort_key`. Each alert has one item per window or timeframe."""
    return F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), item.alias("item")))
    )["item"]
