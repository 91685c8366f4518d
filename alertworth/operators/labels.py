"""Fraud labels. A payment's labels may be missing, duplicated or conflicting.

Labels are always aggregated to one row per payment before joining, so duplicates cause neither
join fan-out nor skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import sum_money, or_zero
from alertworth.functions.times import MICROS_PER_DAY, micros_between, week_start
from alertworth.operators.joins import lookup_join
from alertworth.settings import Settings

# Analyst verdicts that indicate fraud. Only these exact spellings count.
FRAUD_VERDICTS = ("Bad Payment", "bad payment")


def get_known_frauds(labels: DataFrame) -> DataFrame:
    """Return the payments that have a fraud label, with the earliest such label's timestamp as `known_at`."""
    frauds = (
        labels.where("is_fraud")
        .groupBy("payment_id")
        .agg(F.min("labeled_at").alias("known_at"))
    )
    return frauds.withColumn("is_fraud", F.lit(True))


def add_fraud_label_flag(
    df: DataFrame, labels: DataFrame, output_col: str = "is_fraud"
) -> DataFrame:
    """Add a flag for whether the row's payment has any fraud label. Unlabelled payments get false."""
    frauds = get_known_frauds(labels).select(
        "payment_id", F.col("is_fraud").alias(output_col)
    )
    return lookup_join(df, frauds, "payment_id").select(
        *df.columns, is_true(output_col).alias(output_col)
    )


def add_fraud_tags(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label_fraud`, `verdict_fraud` and their logical OR, `is_fraud`, to cleaned sheet rows."""
    return (
        add_fraud_label_flag(df, labels, "label_fraud")
        .withColumn("verdict_fraud", F.col("risk_status_enum").isin(*FRAUD_VERDICTS))
        .withColumn("is_fraud", F.col("label_fraud") | F.col("verdict_fraud"))
    )


def get_labeled_outcomes(labels: DataFrame) -> DataFrame:
    """Return the payments that have a non-null label, with `is_fraud` true if any label is fraud."""
    non_null_labels = labels.where(F.isnotnull("is_fraud"))
    return non_null_labels.groupBy("payment_id").agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )


def aggregate_labels(labels: DataFrame, *more_keys: str) -> DataFrame:
    """Compute the label count, fraud label count, and total and maximum fraud amount per labelled payment."""
    fraud_amount = F.when(F.col("is_fraud"), F.col("amount"))
    return labels.groupBy("payment_id", *more_keys).agg(
        F.count("*").alias("label_rows"),
        F.count_if("is_fraud").alias("fraud_rows"),
        sum_money(fraud_amount).alias("fraud_tpv"),
        or_zero(F.max(fraud_amount)).alias("fraud_amount"),
    )


def lookup_labels(queue: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up `is_fraud` and `is_bad` for each distinct queue payment, with `found` true if it has any label."""
    flags = labels.groupBy("payment_id").agg(
        F.bool_or("is_fraud").alias("is_fraud"),
        F.bool_or("is_bad").alias("is_bad"),
        F.lit(True).alias("found"),
    )
    joined = queue.select("payment_id").distinct().join(flags, "payment_id", "left")
    return joined.fillna(False, ["is_fraud", "is_bad", "found"])


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return each payment's latest label, breaking ties by highest severity so the result is deterministic."""
    latest_label = F.max(F.struct("labeled_at", "is_fraud", "is_bad", "amount")).alias(
        "label"
    )
    deduplicated = labels.groupBy("payment_id").agg(latest_label)
    return deduplicated.select(
        "payment_id",
        "label.amount",
        "label.is_fraud",
        "label.is_bad",
        "label.labeled_at",
    )


def compute_label_maturity(
    payments: DataFrame, labels: DataFrame, horizons: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute the share of each weekly cohort's fraud that was labelled within each horizon, given in days."""
    label_delay = micros_between("created_at", "known_at")
    horizon_counts = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.count_if(label_delay <= days * MICROS_PER_DAY).alias("found"),
        )
        for days in horizons
    ]
    cohorts = (
        payments.where(F.col("created_at").isNotNull())
        .join(get_known_frauds(labels), "payment_id", "left")
        .groupBy(week_start("created_at").alias("cohort_week"))
        .agg(
            F.count("*").alias("payments"),
            F.count("is_fraud").alias("fraud_payments"),
            F.array(*horizon_counts).alias("horizons"),
        )
    )
    horizon_end_date = F.date_add("cohort_week", F.col("horizon_days") + 7)
    return cohorts.select("*", F.inline("horizons")).select(
        "cohort_week",
        "horizon_days",
        "payments",
        "fraud_payments",
        "found",
        F.try_divide("found", "fraud_payments").alias("found_share"),
        (horizon_end_date <= settings.today.date()).alias("complete"),
    )
