"""Reconciliation checks across data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.logic import keys_where
from alertworth.functions.numbers import sum_money
from alertworth.functions.text import or_unknown
from alertworth.functions.times import timeframes_containing
from alertworth.operators.joins import union_by_name
from alertworth.operators.queue import clean_sheet, has_id
from alertworth.settings import Settings


def reconcile(
    payments: DataFrame, labels: DataFrame, decisions: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return one row per payment id and `issue` that would make metrics omit, double-count or misvalue the payment.

    The four sources are unioned and aggregated by id, which takes one shuffle and no join.
    """
    present = F.lit(True)
    unioned = union_by_name(
        payments.select("payment_id", "amount", present.alias("payments")),
        labels.select(
            "payment_id",
            F.col("amount").alias("label_amount"),
            "is_fraud",
            present.alias("labels"),
        ),
        decisions.select(
            F.col("entity_id").alias("payment_id"), present.alias("decisions")
        ),
        clean_sheet(sheet).where(has_id()).select("payment_id", present.alias("sheet")),
    )
    amount = F.max("amount")
    per_payment = unioned.groupBy("payment_id").agg(
        *[
            F.count(source).alias(source)
            for source in ("payments", "labels", "decisions", "sheet")
        ],
        ((F.min("label_amount") != amount) | (F.max("label_amount") != amount)).alias(
            "amount_differs"
        ),
        (F.min("is_fraud") != F.max("is_fraud")).alias("labels_conflict"),
    )
    payment_exists = F.col("payments") > 0
    label_count = F.col("labels")
    issues = {
        "unknown_in_sheet": ~payment_exists & (F.col("sheet") > 0),
        "unknown_in_labels": ~payment_exists & (label_count > 0),
        "no_label": payment_exists & (label_count == 0),
        "no_decision": payment_exists & (F.col("decisions") == 0),
        "amount_differs": F.col("amount_differs"),
        "repeated_label": label_count > 1,
        "conflicting_label": F.col("labels_conflict"),
    }
    return per_payment.select(
        "payment_id", F.explode(keys_where(issues)).alias("issue")
    )


def compute_fraud_coverage(
    fraud_payments: DataFrame,
    first_decisions: DataFrame,
    sheet: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate known fraud by timeframe, delivery type and detection outcome ('system' or 'alert' if detected).

    Undetected fraud is 'undecided' if it has no decision, and 'missed' otherwise.
    """
    fraud_by_timeframe = fraud_payments.select(
        "payment_id",
        "amount",
        or_unknown("delivery_type").alias("delivery_type"),
        F.explode(timeframes_containing(F.col("created_at"), settings)).alias(
            "timeframe"
        ),
    )
    flagged = (
        clean_sheet(sheet)
        .where(has_id())
        .select("payment_id", F.lit(True).alias("flagged"))
        .distinct()
    )
    outcome = (
        F.when(~F.col("incremental"), "system")
        .when(F.col("flagged"), "alert")
        .when(F.isnull("incremental"), "undecided")
        .otherwise("missed")
    )
    counts = (
        fraud_by_timeframe.join(
            first_decisions.select(
                F.col("entity_id").alias("payment_id"), "incremental"
            ),
            "payment_id",
            "left",
        )
        .join(flagged, "payment_id", "left")
        .groupBy("timeframe", "delivery_type", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("fraud_payments"),
            sum_money("amount").alias("fraud_amount"),
        )
    )
    group_total = F.sum("fraud_payments").over(
        Window.partitionBy("timeframe", "delivery_type")
    )
    return counts.withColumn("share", F.col("fraud_payments") / group_total)
