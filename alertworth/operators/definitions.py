"""Consistency checks between an alert's name, query link and conditions.

The daily run matches them by exact name without validating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true, keys_where
from alertworth.functions.text import split_names
from alertworth.operators.alerts import AlertRegistry, alerts_firing_at_creation
from alertworth.operators.joins import lookup_join
from alertworth.operators.queue import (
    clean_sheet,
    has_id,
    extract_link_mentions,
    resolve_links,
)


def find_name_variants(names: DataFrame) -> DataFrame:
    """Return variant spellings of alert names, with the most frequent spelling as `usual_name`.

    Names are compared case-insensitively on their letters and digits only.
    """
    normalised = names.withColumn(
        "letters", F.lower(F.regexp_replace("alert_name", r"[^\p{L}\p{N}]", ""))
    )
    most_frequent = F.min(F.struct(-F.col("queue_rows"), "alert_name", "queue_rows"))
    canonical_names = normalised.groupBy("letters").agg(
        most_frequent["alert_name"].alias("usual_name"),
        most_frequent["queue_rows"].alias("usual_rows"),
    )
    return (
        lookup_join(normalised, canonical_names, "letters", "inner")
        .where(F.col("alert_name") != F.col("usual_name"))
        .drop("letters")
    )


def find_link_issues(sheet: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Return one row per alert and issue with its resolved link, with the issue type in `doubt`.

    The types are 'dead' (no saved SQL text), 'guessed' (no cell confirms the link), 'contested' (cells
    naming only this alert have conflicting links) and 'other_name' (the query and alert names differ).
    """
    single_alert_links = (
        extract_link_mentions(sheet).where("alone").groupBy("alert_name")
    )
    conflicts = single_alert_links.agg(
        (F.min("cell.alert_url") != F.max("cell.alert_url")).alias("contested")
    )
    issue_conditions = {
        "dead": F.isnull("sql_text"),
        "guessed": ~F.col("confirmed"),
        "contested": F.col("contested"),
        "other_name": F.col("name") != F.col("alert_name"),
    }
    links = lookup_join(
        resolve_links(sheet).join(conflicts, "alert_name", "left"), saved_queries, "url"
    )
    return links.select(
        "alert_name", "url", F.explode(keys_where(issue_conditions)).alias("doubt")
    )


def compute_definition_drift(
    facts: DataFrame, book: AlertRegistry, sheet: DataFrame
) -> DataFrame:
    """Count payments flagged by the conditions only, the sheet only or both, per runnable alert with any flags."""
    runnable_alerts = F.array_intersect(
        split_names("alert_codes"), F.lit(list(book.trees)).cast("array<string>")
    )
    sheet_alerts = (
        clean_sheet(sheet)
        .where(has_id())
        .select("payment_id", F.explode(runnable_alerts).alias("alert_name"))
        .groupBy("payment_id")
        .agg(F.collect_set("alert_name").alias("listed"))
    )
    alert_name = F.col("alert_name")
    in_sheet = is_true(F.array_contains("listed", alert_name))
    matches_conditions = F.array_contains("fired", alert_name)
    return (
        facts.select("payment_id", alerts_firing_at_creation(book).alias("fired"))
        .join(sheet_alerts, "payment_id", "left")
        .withColumn(
            "alert_name",
            F.explode(F.array_union("fired", F.coalesce("listed", "fired"))),
        )
        .groupBy(alert_name)
        .agg(
            F.count_if(in_sheet & matches_conditions).alias("flagged_both"),
            F.count_if(~matches_conditions).alias("sheet_only"),
            F.count_if(~in_sheet).alias("conditions_only"),
            (F.count_if(in_sheet & matches_conditions) / F.count("*")).alias(
                "agreement"
            ),
        )
    )
