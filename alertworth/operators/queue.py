"""Build the review queue from the analysts' sheet and extract its alert names and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.functions.text import split_names, stripped
from alertworth.functions.times import parse_time
from alertworth.operators.joins import lookup_join, combine_summaries
from alertworth.settings import Settings

# Placeholder for an alert's SQL when its saved query cannot be found.
NOT_FETCHED = "Fail to fetch"

ROW_CATEGORIES = ("without_id", "unreadable_time", "too_old", "in_scope")

_STRIPPED_COLUMNS = ("payment_id", "alert_codes", "reviewed", "risk_status_enum")


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Trim the string columns compared downstream and parse `added_at`. No rows are dropped."""
    trimmed_cols = {name: stripped(name) for name in _STRIPPED_COLUMNS}
    return sheet.withColumns({**trimmed_cols, "added_at": parse_time("added_at")})


def has_id() -> Column:
    return F.col("payment_id") != ""


def get_dated_rows(sheet: DataFrame) -> DataFrame:
    """Return cleaned rows that have a payment id and a valid timestamp, regardless of age."""
    return clean_sheet(sheet).where(has_id() & F.col("added_at").isNotNull())


def in_scope(settings: Settings) -> Column:
    """Check whether a cleaned row belongs in the review queue. Rows dated after the run are included."""
    return has_id() & (F.col("added_at") >= settings.cutoff(settings.scope_days))


def build_review_queue(sheet: DataFrame, settings: Settings) -> DataFrame:
    """Return the cleaned, in-scope rows. Payments flagged more than once are not deduplicated."""
    return clean_sheet(sheet).where(in_scope(settings))


def is_review_declined() -> Column:
    return F.col("reviewed").isin("no", "No", "nO", "NO")


def is_reviewed() -> Column:
    """Check whether a row was reviewed. Any value other than blank or 'no' counts, including 'N/A'."""
    return (F.col("reviewed") != "") & ~is_review_declined()


def filter_reviewed(df: DataFrame) -> DataFrame:
    return df.where(is_reviewed())


def explode_alerts(df: DataFrame) -> DataFrame:
    """Explode the alert cell into one row per `alert`, with its 1-based `piece_no`. Duplicates are kept."""
    exploded = df.select(
        "*", F.posexplode(split_names("alert_codes")).alias("piece_no", "alert")
    )
    return exploded.withColumn("piece_no", F.col("piece_no") + 1)


def count_rows_per_alert(queue: DataFrame) -> DataFrame:
    """Count the queue rows that list each alert name."""
    alert_names = queue.select(
        F.explode(F.array_distinct(split_names("alert_codes"))).alias("alert_name")
    )
    return alert_names.groupBy("alert_name").agg(F.count("*").alias("queue_rows"))


def extract_link_mentions(sheet: DataFrame) -> DataFrame:
    """Return one row per name in a linked `cell`, regardless of id, age or review state. `alone` marks single-name cells."""
    alert_names = split_names("alert_codes")
    linked_rows = sheet.where(F.col("alert_url").isNotNull()).withColumn(
        "alone", F.size(alert_names) == 1
    )
    cell = F.struct("source_file", "row_no", "alert_url")
    return linked_rows.select(
        F.explode(alert_names).alias("alert_name"), "alone", cell.alias("cell")
    )


def resolve_links(sheet: DataFrame) -> DataFrame:
    """Resolve each alert to a single link.

    A cell has one link even if it lists several alerts, so only single-name cells confirm a link.
    Use the last such cell, falling back to the first cell that lists the alert.
    """
    mentions = extract_link_mentions(sheet)
    selected_cell = F.coalesce(
        F.max(F.when(F.col("alone"), F.col("cell"))), F.min("cell")
    )
    return mentions.groupBy("alert_name").agg(
        selected_cell["alert_url"].alias("url"), F.bool_or("alone").alias("confirmed")
    )


def flag_missing_links(alert_names: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `lacks_link` flag. Alerts without a link can only be looked up by name."""
    return alert_names.join(links, "alert_name", "left").select(
        *alert_names.columns, F.col("url").isNull().alias("lacks_link")
    )


def find_saved_sql(
    alert_names: DataFrame, links: DataFrame, saved_queries: DataFrame
) -> DataFrame:
    """Return each alert's URL, SQL text and `fetched` flag, looked up by link, or by name if it has no link.

    A broken link does not fall back to a name lookup, since a query with the same name may be outdated.
    """
    urls_by_name = saved_queries.groupBy(F.col("name").alias("alert_name")).agg(
        F.min("url").alias("named_url")
    )
    resolved_urls = (
        alert_names.join(links, "alert_name", "left")
        .join(urls_by_name, "alert_name", "left")
        .select("alert_name", F.coalesce("url", "named_url").alias("url"))
    )
    return lookup_join(
        resolved_urls, saved_queries.select("url", "sql_text"), "url"
    ).select(
        "alert_name",
        "url",
        F.coalesce("sql_text", F.lit(NOT_FETCHED)).alias("sql_text"),
        F.isnotnull("sql_text").alias("fetched"),
    )


def row_category_counts(settings: Settings) -> list[Column]:
    """Return aggregate expressions that count cleaned rows in total and for each of `ROW_CATEGORIES`."""
    row_category = (
        F.when(~has_id(), "without_id")
        .when(F.col("added_at").isNull(), "unreadable_time")
        .when(in_scope(settings), "in_scope")
        .otherwise("too_old")
    )
    return [
        F.count("*").alias("sheet_rows"),
        *[F.count_if(row_category == name).alias(name) for name in ROW_CATEGORIES],
    ]


def compute_ingest_funnel(sheet: DataFrame, settings: Settings) -> DataFrame:
    """Return a one-row summary of sheet row counts by category and of alert link coverage."""
    alerts = count_rows_per_alert(build_review_queue(sheet, settings)).join(
        resolve_links(sheet), "alert_name", "full"
    )
    alert_counts = alerts.agg(
        F.count("queue_rows").alias("unique_alerts"),
        F.count_if(F.col("confirmed").isNull()).alias("alerts_without_link"),
        F.count_if("confirmed").alias("confirmed_links"),
        F.count_if(~F.col("confirmed")).alias("fallback_links"),
    )
    return combine_summaries(
        clean_sheet(sheet).agg(*row_category_counts(settings)), alert_counts
    )


def validate_rows(sheet: DataFrame) -> DataFrame:
    """Return cleaned rows with their parsed `alerts`, original values in `raw`, and a validation `status`.

    The status is 'accepted' or the first failed check: 'no_id', 'bad_time' or 'no_alerts'.
    """
    status = (
        F.when(~has_id(), "no_id")
        .when(F.col("added_at").isNull(), "bad_time")
        .when(F.size("alerts") == 0, "no_alerts")
        .otherwise("accepted")
    )
    cleaned = clean_sheet(sheet.withColumn("raw", F.struct(*sheet.columns)))
    return cleaned.withColumn("alerts", split_names("alert_codes")).withColumn(
        "status", status
    )
