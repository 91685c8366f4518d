"""Alert set analysis: overlap, unique detections, frequent combinations and portfolio selection.

Payments flagged by the same set of alerts are interchangeable here. Each operator first aggregates them
by distinct set, so downstream work scales with the alert definitions rather than the payment volume.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.numbers import sum_money, sum_or_zero
from alertworth.functions.text import join_names, split_names
from alertworth.operators.alerts import explode_alerts
from alertworth.operators.joins import lookup_join
from alertworth.operators.precision import with_precision
from alertworth.sources.scratch import checkpoint


@dataclass(frozen=True)
class PortfolioSelection:
    """A portfolio member and its incremental coverage over earlier selections."""

    member: object
    new_payments: int
    new_fraud: int


def count_sets(flagged: DataFrame, *keys: str) -> DataFrame:
    """Count `payments` and `fraud` grouped by `keys`, one of which is a sorted array of alerts or rules."""
    return flagged.groupBy(*keys).agg(
        F.count("*").alias("payments"), F.count_if("is_fraud").alias("fraud")
    )


def compute_overlap(flagged: DataFrame) -> DataFrame:
    """Compute overlap metrics per timeframe for each pair of alerts that share a payment.

    Each alert is also paired with itself, which yields its total hit count in the same aggregation.
    """
    remaining_alerts = F.slice("alerts", F.col("place") + 1, F.size("alerts"))
    pair_counts = (
        count_sets(flagged, "timeframe", "alerts")
        .select("*", F.posexplode("alerts").alias("place", "alert_a"))
        .withColumn("alert_b", F.explode(remaining_alerts))
        .groupBy("timeframe", "alert_a", "alert_b")
        .agg(F.sum("payments").alias("shared"), F.sum("fraud").alias("shared_fraud"))
    )
    hit_totals = {
        f"hits_{side}": F.max("shared").over(
            Window.partitionBy("timeframe", f"alert_{side}")
        )
        for side in "ab"
    }
    hits_a = F.col("hits_a")
    hits_b = F.col("hits_b")
    shared = F.col("shared")
    return (
        pair_counts.withColumns(hit_totals)
        .where(F.col("alert_a") != F.col("alert_b"))
        .select(
            "timeframe", "alert_a", "alert_b", hits_a, hits_b, shared, "shared_fraud"
        )
        .withColumns(
            {
                "jaccard": shared / (hits_a + hits_b - shared),
                "containment": shared / F.least(hits_a, hits_b),
            }
        )
    )


def attribute_fraud_to_alerts(outcomes: DataFrame) -> DataFrame:
    """Compute unique detections per alert and timeframe, and split jointly detected fraud amounts equally."""
    set_totals = outcomes.groupBy("timeframe", "alerts").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("fraud_rows") > 0).alias("fraud"),
        sum_money("fraud_amount").alias("amount"),
        F.size("alerts").alias("catchers"),
    )
    is_sole_alert = F.col("catchers") == 1
    return (
        explode_alerts(set_totals)
        .groupBy("alert_name", "timeframe")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("fraud").alias("fraud_payments"),
            sum_or_zero(F.when(is_sole_alert, F.col("payments"))).alias(
                "sole_payments"
            ),
            sum_or_zero(F.when(is_sole_alert, F.col("fraud"))).alias("sole_fraud"),
            sum_money(F.when(is_sole_alert, F.col("amount"))).alias(
                "sole_fraud_amount"
            ),
            F.sum(F.col("amount") / F.col("catchers"))
            .cast("double")
            .alias("credited_amount"),
        )
    )


def select_portfolio(
    set_counts: DataFrame,
    members_col: str,
    min_rate_pct: float,
    max_size: int | None = None,
) -> list[PortfolioSelection]:
    """Run greedy set cover: repeatedly add the member with the most uncovered fraud that meets the minimum bad rate.

    `set_counts` comes from `count_sets`. Ties are broken by fewest new payments, then by member in ascending order.
    Each iteration is one aggregation over the uncovered sets and collects a single row.
    """
    set_counts = checkpoint(set_counts)
    new_payments = F.col("new_payments")
    new_fraud = F.col("new_fraud")
    selections: list[PortfolioSelection] = []
    while max_size is None or len(selections) < max_size:
        selected = F.lit([selection.member for selection in selections]).cast(
            set_counts.schema[members_col].dataType
        )
        best = (
            set_counts.where(~F.arrays_overlap(members_col, selected))
            .withColumn("member", F.explode(members_col))
            .groupBy("member")
            .agg(
                F.sum("payments").alias("new_payments"),
                F.sum("fraud").alias("new_fraud"),
            )
            .where((new_fraud > 0) & (100 * new_fraud >= min_rate_pct * new_payments))
            .orderBy(new_fraud.desc(), new_payments, "member")
            .first()
        )
        if best is None:
            break
        selections.append(PortfolioSelection(*best))
    return selections


def find_frequent_combinations(
    tagged: DataFrame, min_rows: int, min_support: Fraction
) -> DataFrame:
    """Find frequent itemsets of two or more alerts in the tagged sheet rows, with their joint precision.

    FP-growth finds the itemsets without enumerating each row's subsets. Each itemset is then counted
    against the distinct alert sets that contain its first name.
    """
    names = F.sort_array(F.array_distinct(split_names("alert_codes")))
    alert_sets = checkpoint(tagged.select(names.alias("names"), "is_fraud"))
    row_count = max(alert_sets.count(), min_rows)
    min_count = max(min_rows, math.ceil(min_support * row_count))
    # FPGrowth rounds minSupport up to a row count; subtract half a row to guard against floating-point error.
    fp_growth = FPGrowth(itemsCol="names", minSupport=(min_count - 0.5) / row_count)
    itemsets = fp_growth.fit(alert_sets).freqItemsets.where(F.size("items") > 1)

    by_first_name = itemsets.select(F.array_min("items").alias("name"), "items")
    set_counts = count_sets(alert_sets.where(F.size("names") > 1), "names").withColumn(
        "name", F.explode("names")
    )
    counts = (
        lookup_join(set_counts, by_first_name, "name", "inner")
        .where(F.size(F.array_except("items", "names")) == 0)
        .groupBy(join_names("items").alias("alerts"), F.size("items").alias("set_size"))
        .agg(
            F.sum("payments").alias("total_payments"),
            F.sum("fraud").alias("fraud_payments"),
        )
    )
    return with_precision(counts)
