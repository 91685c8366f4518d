"""Approximate aggregations using mergeable, bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.text import or_unknown
from alertworth.functions.times import MICROS_PER_SECOND, micros_between, week_start
from alertworth.operators.decisions import get_first_decision_times
from alertworth.operators.joins import union_by_name

# Retaining the 2^14 smallest hashes gives a standard error of 0.8% and uses about 128 kB.
_LG_NOMINAL_ENTRIES = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)


def build_weekly_reach_sketches(pairs: DataFrame) -> DataFrame:
    """Compute the exact pair count and a theta `sketch` of payment IDs per alert and `week`.

    Unlike HyperLogLog, a merged theta sketch gives an estimate that is independent of row order.
    """
    return pairs.groupBy("alert", week_start("added_at").alias("week")).agg(
        F.count("*").alias("pairs"),
        F.theta_sketch_agg("payment_id", _LG_NOMINAL_ENTRIES).alias("sketch"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payments per alert, by week and across 'all' weeks, using only the sketches."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("week").cast("string"), F.lit("all")))
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES))
    return periods.groupBy("alert", "period").agg(
        F.sum("pairs").alias("pairs"), estimate.alias("distinct_payments")
    )


def estimate_decision_latency(payments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from payment creation to first decision, by week and delivery type."""
    latency_seconds = (
        micros_between("created_at", "first_decided_at") / MICROS_PER_SECOND
    )
    estimates = F.percentile_approx(
        latency_seconds, [pct / 100 for pct in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        payments.where(F.isnotnull("created_at"))
        .join(get_first_decision_times(decisions), "payment_id")
        .groupBy(
            week_start("created_at").alias("week"),
            or_unknown("delivery_type").alias("delivery_type"),
        )
        .agg(
            F.count("*").alias("payments"),
            *[
                estimates[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(_PERCENTILES)
            ],
        )
    )


def find_heavy_hitters(
    keys_by_kind: Mapping[str, DataFrame], min_share: float
) -> DataFrame:
    """Find values that account for at least `min_share` of the non-null rows in each single-column DataFrame.

    Uses a single-pass frequent-items sketch with error below `min_share / 10`. A cutoff of `0.75 * min_share`
    therefore includes every heavy hitter and excludes all values with a share below `min_share / 2`.
    """
    share_cutoff = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        "key_value",
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    summaries = [
        keys.toDF("key")
        .dropna()
        .select(F.col("key").cast("string").alias("key_value"))
        .agg(
            F.lit(kind).alias("kind"),
            top_k.alias("top"),
            F.count("*").alias("total_rows"),
        )
        for kind, keys in keys_by_kind.items()
    ]
    counts = union_by_name(*summaries).select(
        "kind", F.inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    return counts.where(F.col("estimated_rows") >= share_cutoff * F.col("total_rows"))
