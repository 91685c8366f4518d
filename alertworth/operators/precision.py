"""Alert precision: the share of an alert's reviewed payments that were fraud.

Counts are over (sheet row, alert name) pairs, one per name in the alert cell. Pairs are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.numbers import precision_pct, sum_or_zero, wilson_bounds
from alertworth.functions.times import (
    first_run_date_at_or_after,
    window_position,
    windows_containing,
)
from alertworth.operators.joins import lookup_join
from alertworth.operators.labels import FRAUD_VERDICTS, add_fraud_tags
from alertworth.operators.ordered import add_row_numbers
from alertworth.operators.queue import explode_alerts, filter_reviewed
from alertworth.settings import Settings
from alertworth.sources.tables import create_local_dataframe


def get_reviewed_pairs(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter cleaned sheet rows to reviewed ones, add fraud tags, and explode into (row, alert) pairs."""
    return explode_alerts(add_fraud_tags(filter_reviewed(rows), labels))


def assign_windows(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Explode each pair into one row per `time_window` that contains its `added_at`."""
    return pairs.withColumn(
        "time_window", F.explode(windows_containing(F.col("added_at"), settings))
    )


def with_precision(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "precision_pct", precision_pct("fraud_payments", "total_payments")
    )


def count_pairs(pairs: DataFrame, *keys: Column | str) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("total_payments"),
        F.count_if("is_fraud").alias("fraud_payments"),
    )


def alert_precision(
    queue: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Build the precision report, with one row per window and alert that has reviewed pairs."""
    windowed = assign_windows(get_reviewed_pairs(queue, labels), settings)
    return with_precision(count_pairs(windowed, "time_window", "alert"))


def sort_report(report: DataFrame, settings: Settings) -> DataFrame:
    return report.orderBy(window_position("time_window", settings), "alert")


def meets_precision_threshold(settings: Settings) -> Column:
    return F.col("precision_pct") >= settings.min_precision_pct


def get_qualifying_alerts(report: DataFrame, settings: Settings) -> DataFrame:
    """Return the alerts that meet the precision threshold in any window, regardless of sample size."""
    ranking_key = F.struct("precision_pct", -window_position("time_window", settings))
    return (
        report.where(meets_precision_threshold(settings))
        .groupBy("alert")
        .agg(
            F.max("precision_pct").alias("best_precision_pct"),
            F.max_by("time_window", ranking_key).alias("best_window"),
            F.count("*").cast("int").alias("windows_passed"),
        )
    )


def build_leaderboard(qualifying_alerts: DataFrame) -> DataFrame:
    ranked = add_row_numbers(
        qualifying_alerts, [-F.col("best_precision_pct"), "alert"], "position", "int"
    )
    return ranked.select(
        "alert", "position", "best_precision_pct", "best_window", "windows_passed"
    )


def add_confidence_intervals(
    report: DataFrame, z_score: float, settings: Settings
) -> DataFrame:
    """Add Wilson intervals for precision and classify each against the threshold: 'above', 'below' or 'unsure'."""
    lower, upper = wilson_bounds(
        F.col("fraud_payments"), F.col("total_payments"), z_score
    )
    verdict = (
        F.when(F.col("lower_pct") >= settings.min_precision_pct, "above")
        .when(F.col("upper_pct") < settings.min_precision_pct, "below")
        .otherwise("unsure")
    )
    with_bounds = report.drop("precision_pct").withColumns(
        {"lower_pct": 100 * lower, "upper_pct": 100 * upper}
    )
    return with_bounds.withColumn("verdict", verdict)


def compute_window_coverage(queue: DataFrame, settings: Settings) -> DataFrame:
    """Count the alerts, pairs and distinct payments in each window, filling empty windows with zeros."""
    counts = (
        assign_windows(explode_alerts(filter_reviewed(queue)), settings)
        .groupBy("time_window")
        .agg(
            F.count_distinct("alert").alias("alerts"),
            F.count("*").alias("pairs"),
            F.count_distinct("payment_id").alias("payments"),
        )
    )
    window_rows = [(window.name, window.days) for window in settings.windows]
    all_windows = create_local_dataframe(
        queue.sparkSession, window_rows, "time_window string, window_days int"
    )
    return all_windows.join(counts, "time_window", "left").fillna(0)


def compute_precision_trend(pairs: DataFrame) -> DataFrame:
    """Compute daily counts and rolling 7-day counts and precision per alert, filling date gaps.

    The window functions run on one row per alert and day, so partition size is bounded by the number of days.
    """
    by_day = Window.partitionBy("alert").orderBy("day")
    rolling_week = by_day.rowsBetween(-6, 0)
    gap_start = F.coalesce(F.date_add(F.lag("day").over(by_day), 1), "day")
    daily_counts = count_pairs(
        pairs, "alert", F.to_date("added_at").alias("day")
    ).withColumn("since", gap_start)
    is_active = F.col("day") == F.col("active_day")
    return (
        daily_counts.withColumnRenamed("day", "active_day")
        .withColumn("day", F.explode(F.sequence("since", "active_day")))
        .select(
            "alert",
            "day",
            F.when(is_active, F.col("total_payments")).otherwise(0).alias("day_total"),
            F.when(is_active, F.col("fraud_payments")).otherwise(0).alias("day_fraud"),
        )
        .withColumns(
            {
                "week_total": F.sum("day_total").over(rolling_week),
                "week_fraud": F.sum("day_fraud").over(rolling_week),
            }
        )
        .withColumn("week_precision_pct", precision_pct("week_fraud", "week_total"))
    )


def compute_point_in_time_precision(
    rows: DataFrame, labels: DataFrame, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the precision report for each run date, using only the cleaned rows and labels available at that time.

    Each run uses the time of day of `settings.as_of`. The inputs are read once for all dates: pairs
    are pre-aggregated by the run dates on which they become visible and are tagged as fraud, and only
    those counts are exploded per run date and window.
    """
    run_time = F.lit(settings.as_of - settings.today)
    first_run, last_run = (
        datetime.combine(day, settings.as_of.timetz())
        for day in (min(run_dates), max(run_dates))
    )
    first_run_date = F.lit(first_run.date())

    def floor_to_run_date(timestamp: Column) -> Column:
        return F.to_date(timestamp - run_time)

    fraud_label_dates = (
        labels.where("is_fraud")
        .groupBy("payment_id")
        .agg(
            F.min(
                F.coalesce(
                    first_run_date_at_or_after(F.col("labeled_at"), settings),
                    first_run_date,
                )
            ).alias("labelled_from")
        )
    )
    added_at = F.col("added_at")
    in_scope_rows = filter_reviewed(rows).where(
        added_at.between(first_run - timedelta(days=settings.scope_days), last_run)
    )
    has_fraud_verdict = F.col("risk_status_enum").isin(*FRAUD_VERDICTS)
    cohorts = (
        explode_alerts(lookup_join(in_scope_rows, fraud_label_dates, "payment_id"))
        .groupBy(
            "alert",
            first_run_date_at_or_after(added_at, settings).alias("visible_from"),
            floor_to_run_date(added_at).alias("ageing_from"),
            F.when(has_fraud_verdict, first_run_date)
            .otherwise(F.col("labelled_from"))
            .alias("fraud_from"),
        )
        .agg(F.count("*").alias("pairs"))
    )
    lookback_windows = [
        F.struct(
            F.lit(window.name).alias("time_window"),
            F.lit(min(window.days, settings.scope_days)).alias("reach"),
        )
        for window in settings.windows
    ]
    run_date = F.col("run_date")
    counts = (
        cohorts.withColumn("run_date", F.explode(F.lit(sorted(set(run_dates)))))
        .select("*", F.inline(F.array(*lookback_windows)))
        .where(
            run_date.between(F.col("visible_from"), F.date_add("ageing_from", "reach"))
        )
        .groupBy("run_date", "time_window", "alert")
        .agg(
            F.sum("pairs").alias("total_payments"),
            sum_or_zero(F.when(run_date >= F.col("fraud_from"), F.col("pairs"))).alias(
                "fraud_payments"
            ),
        )
    )
    return with_precision(counts)


def compare_precision_reports(
    before: DataFrame, after: DataFrame, settings: Settings
) -> DataFrame:
    """Compare two reports over the same pairs, setting `crossed` where precision newly meets the threshold."""
    baseline = before.select(
        "time_window",
        "alert",
        F.col("fraud_payments").alias("fraud_before"),
        meets_precision_threshold(settings).alias("passed"),
    )
    return after.join(baseline, ["time_window", "alert"]).select(
        "time_window",
        "alert",
        "total_payments",
        "fraud_before",
        F.col("fraud_payments").alias("fraud_after"),
        (meets_precision_threshold(settings) & ~F.col("passed")).alias("crossed"),
    )
