"""Point-in-time backfill of the escalation gate, using only the data available on each run date.

The decision log and labels are read once for all dates, and aggregated per payment and first run date
on which they were available. Each payment row is valid for run dates in [`since`, `until`).
Only the subtotals per alert and validity interval are exploded by run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.times import first_run_date_at_or_after
from alertworth.operators import decisions, incremental
from alertworth.operators.alerts import explode_alerts
from alertworth.operators.labels import aggregate_labels
from alertworth.operators.precision import meets_precision_threshold
from alertworth.settings import Settings

# Number of days per week on which the daily run is scheduled, starting on Monday.
RUN_DAYS_PER_WEEK = 6
_REFERENCE_MONDAY = date(1, 1, 1)


def scheduled_dates(start_date: date, end_date: date) -> list[date]:
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    return [day for day in days if day.weekday() < RUN_DAYS_PER_WEEK]


def get_point_in_time_outcomes(
    flagged: DataFrame,
    coded_decisions: DataFrame,
    labels: DataFrame,
    run_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Join flagged rows to their label totals for each label arrival date.

    Each validity interval is clipped to the runs where the labels were available and the payment counted as unblocked.
    """

    def with_known_from(df: DataFrame, arrival_col: str) -> DataFrame:
        known_from = F.greatest(
            first_run_date_at_or_after(F.col(arrival_col), settings),
            F.lit(min(run_dates)),
        )
        return df.withColumn("known_from", known_from).where(
            F.col("known_from") <= max(run_dates)
        )

    earliest_decisions = decisions.mark_incremental(
        decisions.get_running_first_decisions(
            with_known_from(coded_decisions, "synced_at"), "known_from"
        )
    )
    next_arrival = F.lead("known_from").over(
        Window.partitionBy("entity_id").orderBy("known_from")
    )
    unblocked_intervals = (
        earliest_decisions.withColumn("first_until", next_arrival)
        .where("incremental")
        .select(
            F.col("entity_id").alias("payment_id"),
            F.col("known_from").alias("first_since"),
            "first_until",
        )
    )
    return (
        flagged.join(unblocked_intervals, "payment_id")
        .join(
            aggregate_labels(with_known_from(labels, "labeled_at"), "known_from"),
            "payment_id",
        )
        .withColumn("since", F.greatest("since", "first_since", "known_from"))
        .withColumn("until", F.least("until", "first_until"))
        .where(F.col("since") < F.col("until"))
        .select(*flagged.columns, "label_rows", "fraud_rows", "fraud_tpv")
    )


def compute_gate_results(
    outcomes: DataFrame,
    statuses: DataFrame,
    reports: DataFrame,
    run_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Compute gated metrics per run date, alert and timeframe, with that date's `qualified` and `escalated` flags."""
    daily_keys = ["run_date", "alert_name"]
    metric_keys = ["run_date", "alert_name", "timeframe"]
    jobs = statuses.withColumn(
        "run_date", F.explode(F.lit(list(run_dates)))
    ).withColumn(
        "timeframe",
        F.explode(F.lit([timeframe.name for timeframe in settings.timeframes])),
    )
    run_subtotals = (
        incremental.compute_subtotals(
            explode_alerts(outcomes), "alert_name", "timeframe", "since", "until"
        )
        .withColumn("run_date", F.explode(F.lit(list(run_dates))))
        .where(
            (F.col("since") <= F.col("run_date")) & (F.col("run_date") < F.col("until"))
        )
    )
    metrics = incremental.fill_with_zeros(
        jobs, incremental.aggregate_metrics(run_subtotals, metric_keys), metric_keys
    )
    qualified_flags = reports.groupBy(
        "run_date", F.col("alert").alias("alert_name")
    ).agg(F.bool_or(meets_precision_threshold(settings)).alias("qualified"))
    passes_any_timeframe = F.bool_or("passes_threshold").over(
        Window.partitionBy(*daily_keys)
    )
    return (
        incremental.apply_gate(metrics, settings)
        .join(qualified_flags, daily_keys, "left")
        .withColumn("qualified", is_true("qualified"))
        .withColumn("escalated", F.col("qualified") & passes_any_timeframe)
    )


def with_streaks(history: DataFrame) -> DataFrame:
    """Add `streak`, the count of consecutive escalations ending at each row. A missing scheduled date resets it."""
    days = F.datediff("run_date", F.lit(_REFERENCE_MONDAY.isoformat()).cast("date"))
    run_index = F.floor(days / 7) * RUN_DAYS_PER_WEEK + days % 7
    partition_cols = ["alert_name", "timeframe", "escalated"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("run_date")
    )
    streak_groups = history.withColumn("stretch", run_index - row_number)
    streak_length = F.row_number().over(
        Window.partitionBy(*partition_cols, "stretch").orderBy("run_date")
    )
    return streak_groups.withColumn(
        "streak", F.when(F.col("escalated"), streak_length).otherwise(0)
    ).drop("stretch")
