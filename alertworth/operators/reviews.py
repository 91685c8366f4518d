"""Manual review metrics: fraud tag sources, analyst agreement with labels, and the review backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import cohens_kappa, sum_or_zero
from alertworth.functions.text import stripped
from alertworth.functions.times import parse_time
from alertworth.operators.joins import lookup_join
from alertworth.operators.labels import FRAUD_VERDICTS, get_labeled_outcomes
from alertworth.operators.ordered import RangePartitionedRows
from alertworth.operators.queue import (
    clean_sheet,
    get_dated_rows,
    has_id,
    is_reviewed,
    is_review_declined,
)


def audit_labels(queue: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a one-row summary of the queue's payments, fraud tag sources and rows dropped by the review filter."""
    per_payment = queue.groupBy("payment_id").agg(
        F.count("*").alias("queue_rows"),
        F.count_if(F.col("risk_status_enum").isin(*FRAUD_VERDICTS)).alias(
            "verdict_rows"
        ),
        F.count_if(F.col("reviewed") == "").alias("blank_rows"),
        F.count_if(is_review_declined()).alias("no_rows"),
        F.count_if(is_reviewed()).alias("reviewed_rows"),
    )
    payment_labels = labels.groupBy("payment_id").agg(
        F.bool_or(is_true("is_fraud")).alias("is_fraud")
    )
    has_fraud_label = is_true("is_fraud")
    return per_payment.join(payment_labels, "payment_id", "left").agg(
        sum_or_zero("queue_rows").alias("queue_rows"),
        F.count("*").alias("distinct_ids"),
        F.count_if(F.isnull("is_fraud")).alias("ids_without_label"),
        sum_or_zero(F.when(has_fraud_label, F.col("queue_rows"))).alias(
            "label_fraud_rows"
        ),
        sum_or_zero(F.when(~has_fraud_label, F.col("verdict_rows"))).alias(
            "verdict_only_rows"
        ),
        *[
            sum_or_zero(name).alias(name)
            for name in ("blank_rows", "no_rows", "reviewed_rows")
        ],
    )


def compute_analyst_agreement(sheet: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each analyst's verdict-label confusion matrix and Cohen's kappa on reviewed rows with a known label."""
    labeled_reviews = lookup_join(
        clean_sheet(sheet).where(has_id() & is_reviewed()),
        get_labeled_outcomes(labels),
        "payment_id",
        "inner",
    )
    has_fraud_verdict = F.col("risk_status_enum").isin(*FRAUD_VERDICTS)
    has_fraud_label = F.col("is_fraud")
    cases = {
        "both_fraud": has_fraud_verdict & has_fraud_label,
        "verdict_only": has_fraud_verdict & ~has_fraud_label,
        "label_only": ~has_fraud_verdict & has_fraud_label,
        "neither": ~has_fraud_verdict & ~has_fraud_label,
    }
    counts = labeled_reviews.groupBy(F.lower(stripped("analyst")).alias("analyst")).agg(
        *[F.count_if(condition).alias(name) for name, condition in cases.items()]
    )
    return counts.withColumn("kappa", cohens_kappa(*cases))


def compute_review_backlog(sheet: DataFrame) -> DataFrame:
    """Compute opened, closed and backlog counts per calendar day, with the mean wait time of closed rows.

    Rows whose review was declined are excluded, and rows with a blank `reviewed` value stay open. If the
    review date is unparseable or precedes the open date, the row closes on the day it opened.
    """
    opened_on = F.to_date("added_at")
    closed_on = F.when(
        F.col("reviewed") != "",
        F.greatest(opened_on, F.to_date(parse_time("date_reviewed"))),
    )
    review_intervals = (
        get_dated_rows(sheet)
        .where(~is_review_declined())
        .select(opened_on.alias("opened_on"), closed_on.alias("closed_on"))
    )
    is_close_event = F.col("end") == 1
    active_days = (
        review_intervals.select(
            "opened_on",
            F.posexplode(F.array("opened_on", "closed_on")).alias("end", "active_day"),
        )
        .where(F.isnotnull("active_day"))
        .groupBy("active_day")
        .agg(
            F.count_if(~is_close_event).alias("opened"),
            F.count_if(is_close_event).alias("closed"),
            F.avg(F.when(is_close_event, F.datediff("active_day", "opened_on"))).alias(
                "mean_wait_days"
            ),
        )
    )
    net_change = F.col("opened") - F.col("closed")
    cumulative = RangePartitionedRows.of(active_days, [], ["active_day"]).look_back(
        {"waiting": net_change}, {"previous": "active_day"}
    )
    date_range = F.sequence(
        F.coalesce(F.date_add("previous", 1), "active_day"), "active_day"
    )

    def fill_inactive_days(metric: Column, default: int | None = 0) -> Column:
        return F.when(F.col("day") == F.col("active_day"), metric).otherwise(default)

    return cumulative.rows.withColumn("day", F.explode(date_range)).select(
        "day",
        fill_inactive_days(F.col("opened")).alias("opened"),
        fill_inactive_days(F.col("closed")).alias("closed"),
        (F.col("waiting") + fill_inactive_days(net_change)).alias("backlog"),
        fill_inactive_days(F.col("mean_wait_days"), None).alias("mean_wait_days"),
    )


def draw_audit_sample(pairs: DataFrame, samples_per_stratum: int) -> DataFrame:
    """Draw a deterministic payment sample stratified by alert and fraud tag, with weights summing to the stratum size.

    Rows are ranked by a hash of alert and payment id. Spark keeps only the top-ranked rows of each input
    partition before the shuffle, so a large stratum does not overload a single task.
    """
    stratum_cols = ["alert", "is_fraud"]
    population = pairs.groupBy("alert", "payment_id").agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    by_hash = Window.partitionBy(*stratum_cols).orderBy(
        F.sha2(F.concat_ws("|", "alert", "payment_id"), 256)
    )
    sampled = population.withColumn("draw_no", F.row_number().over(by_hash)).where(
        F.col("draw_no") <= samples_per_stratum
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(samples_per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        "alert",
        "payment_id",
        "is_fraud",
        "draw_no",
        "stratum_size",
        weight.alias("weight"),
    )
