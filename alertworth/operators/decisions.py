"""Transformations on the existing decision system's log.

The log has at-least-once delivery and can be heavily skewed by a payment stuck in a loop. Every
operator here therefore pre-aggregates it before the shuffle or uses range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.text import or_unknown
from alertworth.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.labels import add_fraud_label_flag
from alertworth.operators.ordered import (
    RangePartitionedRows,
    as_of_join,
    compute_exact_medians,
)

# Decision subcategories that are unrelated to fraud.
NON_FRAUD_SUBCATEGORIES = ("policy", "compliance")

_FIRST_DECISION_ORDER = ("created_at", "decision", "source", "subcategory")


def attach_codes(decisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Add each decision's `subcategory`, using null for unknown codes and the minimum for duplicate codes."""
    return lookup_join(
        decisions,
        codes.groupBy("code_id").agg(F.min("subcategory").alias("subcategory")),
        "code_id",
    )


def earliest_per_entity(coded: DataFrame, *more_keys: str) -> DataFrame:
    """Return each entity's earliest decision, breaking ties by decision, source and subcategory (nulls last)."""
    earliest = coded.groupBy("entity_id", *more_keys).agg(
        _earliest_decision().alias("first")
    )
    return earliest.select(
        "entity_id", *more_keys, *[f"first.{name}" for name in _FIRST_DECISION_ORDER]
    )


def get_running_first_decisions(coded: DataFrame, date_col: str) -> DataFrame:
    """Return each entity's earliest decision as of each date on which it has rows.

    Rows are pre-aggregated per entity and date, so the number of dates bounds each window partition.
    """
    running_window = (
        Window.partitionBy("entity_id")
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earliest = earliest_per_entity(coded, date_col).withColumn(
        "first", _earliest_decision().over(running_window)
    )
    return earliest.select(
        "entity_id", date_col, *[f"first.{name}" for name in _FIRST_DECISION_ORDER]
    )


def mark_incremental(earliest_decisions: DataFrame) -> DataFrame:
    """Add `incremental`, true if the entity was auto-approved or decided for a non-fraud reason."""
    auto_approved = (F.col("source") == "system") & (F.col("decision") == "approve")
    return earliest_decisions.withColumn(
        "incremental",
        is_true(F.col("subcategory").isin(*NON_FRAUD_SUBCATEGORIES) | auto_approved),
    )


def first_decisions(decisions: DataFrame, codes: DataFrame) -> DataFrame:
    return mark_incremental(earliest_per_entity(attach_codes(decisions, codes)))


def filter_decisions_by_payment(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep the decisions whose `entity_id` matches a `payment_id` in `payments`."""
    payment_ids = payments.select(F.col("payment_id").alias("entity_id")).distinct()
    return lookup_join(decisions, payment_ids, "entity_id", "left_semi")


def get_first_decision_times(decisions: DataFrame) -> DataFrame:
    """Return `first_decided_at` for each `payment_id` that has a timestamped decision."""
    timestamped = decisions.where(F.col("created_at").isNotNull())
    return timestamped.groupBy(F.col("entity_id").alias("payment_id")).agg(
        F.min("created_at").alias("first_decided_at")
    )


def get_decision_at_flag_time(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """For each cleaned sheet row, return the payment's decision count and latest decision as of the flag time."""
    flags = flags.select("source_file", "row_no", "payment_id", "added_at")
    events = (
        filter_decisions_by_payment(
            decisions.where(F.col("created_at").isNotNull()), flags
        )
        .select(
            F.col("entity_id").alias("payment_id"),
            "decision_id",
            "created_at",
            "decision",
            "source",
        )
        .distinct()
    )
    return as_of_join(
        flags, events, "payment_id", F.col("added_at"), F.col("created_at")
    ).select(
        *flags.columns,
        F.col("earlier_events").alias("earlier_decisions"),
        "latest_event.decision_id",
        F.col("latest_event.created_at").alias("decided_at"),
        "latest_event.decision",
        "latest_event.source",
    )


def build_decision_periods(decisions: DataFrame) -> DataFrame:
    """Collapse each entity's consecutive identical decisions into periods, each starting at decision `first_id`.

    `decisions` must be deduplicated, with non-null entity_id, created_at, decision_id and decision.
    A period is emitted by the row that ends it, so a sentinel row is appended for each entity.
    """
    sentinels = (
        decisions.select("entity_id").distinct().withColumn("closing", F.lit(True))
    )
    with_sentinels = union_by_name(
        decisions.withColumn("closing", F.lit(False)), sentinels
    )
    decision_cols = ("created_at", "decision_id", "decision")
    boundaries = (
        RangePartitionedRows.of(
            with_sentinels, ["entity_id"], ["closing", "created_at", "decision_id"]
        )
        .look_back(
            sums={"seen": F.lit(1)}, maxima={"previous": F.struct(*decision_cols)}
        )
        .where(~F.col("decision").eqNullSafe(F.col("previous.decision")))
        .look_back(
            sums={"period_no": F.lit(1)},
            maxima={"opening": F.struct(*decision_cols, "seen")},
        )
    )
    return boundaries.rows.where(F.col("opening").isNotNull()).select(
        "entity_id",
        "period_no",
        "opening.decision",
        F.col("opening.created_at").alias("valid_from"),
        F.col("created_at").alias("valid_to"),
        (F.col("seen") - F.col("opening.seen")).alias("decisions"),
        F.col("opening.decision_id").alias("first_id"),
    )


def summarise_overturns(
    decisions: DataFrame, payments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the payment count, fraud count and median duration of each first-to-last decision transition."""
    decision_struct = F.struct("created_at", "decision_id", "source", "decision")
    first_and_last = (
        decisions.where(F.col("created_at").isNotNull())
        .groupBy(F.col("entity_id").alias("payment_id"))
        .agg(
            F.min(decision_struct).alias("first"), F.max(decision_struct).alias("last")
        )
        .join(payments.select("payment_id"), "payment_id")
    )
    transition_cols = {
        "first_source": or_unknown("first.source"),
        "first_decision": or_unknown("first.decision"),
        "last_decision": or_unknown("last.decision"),
    }
    durations = (
        add_fraud_label_flag(first_and_last, labels)
        .withColumns(
            {
                **transition_cols,
                "micros": micros_between("first.created_at", "last.created_at"),
            }
        )
        .groupBy(*transition_cols, "micros")
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("fraud_payments"),
        )
    )
    return compute_exact_medians(
        durations, list(transition_cols), "micros", "payments", ["fraud_payments"]
    ).select(
        *transition_cols,
        "payments",
        "fraud_payments",
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
    )


def count_decisions_by_hour(decisions: DataFrame) -> DataFrame:
    """Count total and late-arriving decisions (sync lag over an hour) per hour, source and outcome."""
    hour = F.date_trunc("hour", F.coalesce("created_at", "synced_at")).alias(
        "hour_start"
    )
    return decisions.groupBy(
        hour,
        or_unknown("source").alias("source"),
        or_unknown("decision").alias("decision"),
    ).agg(
        F.count("*").alias("decisions"),
        F.count_if(micros_between("created_at", "synced_at") > MICROS_PER_HOUR).alias(
            "late_decisions"
        ),
    )


def _earliest_decision() -> Column:
    nulls_last_keys = [
        key
        for name in _FIRST_DECISION_ORDER
        for key in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    return F.min(F.struct(*nulls_last_keys))
