"""Incremental value: the fraud an alert detects among payments the decision system did not block for fraud.

Review load and fraud are counted in label rows, so unlabelled payments are excluded and a payment with
two labels counts twice. Monetary amounts remain exact decimals until `cast_for_report`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.numbers import bad_rate_pct, sum_money, or_zero, per_month
from alertworth.operators.alerts import AlertRegistry, explode_alerts
from alertworth.operators.decisions import NON_FRAUD_SUBCATEGORIES
from alertworth.operators.joins import lookup_join
from alertworth.settings import Gate, Settings
from alertworth.sources.tables import create_local_dataframe

METRICS = ("manual_review_load", "fraud_count", "bad_rate_pct", "fraud_tpv")


def get_unblocked_payments(earliest_decisions: DataFrame) -> DataFrame:
    """Return the payments whose first decision did not block them for fraud, with the `reason`."""
    subcategory = F.col("subcategory")
    reason = F.when(subcategory.isin(*NON_FRAUD_SUBCATEGORIES), subcategory).otherwise(
        "auto_approved"
    )
    return earliest_decisions.where("incremental").select(
        F.col("entity_id").alias("payment_id"), reason.alias("reason")
    )


def attach_outcomes(
    df: DataFrame, earliest_decisions: DataFrame, label_totals: DataFrame
) -> DataFrame:
    """Filter to unblocked, labelled payments and add their label totals.

    All three inputs have a bounded number of rows per payment, so the joins share one partitioning.
    """
    return df.join(get_unblocked_payments(earliest_decisions), "payment_id").join(
        label_totals, "payment_id"
    )


def build_metric_details(
    flagged: DataFrame, earliest_decisions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the metrics' detail rows: one per alert, timeframe and label row of an unblocked payment."""
    labelled = lookup_join(
        labels,
        flagged.join(get_unblocked_payments(earliest_decisions), "payment_id"),
        "payment_id",
        "inner",
    )
    return explode_alerts(labelled).select(
        "alert_name", "timeframe", "payment_id", "reason", "amount", "is_fraud"
    )


def metric_sums(weight: Column | None = None) -> list[Column]:
    """Return aggregate expressions that sum the label totals, optionally multiplying each row by `weight`."""

    def apply_weight(name: str) -> Column:
        return F.col(name) if weight is None else F.col(name) * weight

    return [
        F.sum(apply_weight("label_rows")).alias("manual_review_load"),
        F.sum(apply_weight("fraud_rows")).alias("fraud_count"),
        sum_money(apply_weight("fraud_tpv")).alias("fraud_tpv"),
    ]


def compute_subtotals(
    outcomes: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum label totals per key, keeping the column names so the result can be re-aggregated."""
    sums = [F.sum(name).alias(name) for name in ("label_rows", "fraud_rows")]
    return outcomes.groupBy(*keys).agg(
        *sums, sum_money("fraud_tpv").alias("fraud_tpv"), *also
    )


def with_bad_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "bad_rate_pct", bad_rate_pct("fraud_count", "manual_review_load")
    )


def aggregate_metrics(
    outcomes: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute the four `METRICS` per key."""
    return with_bad_rate(outcomes.groupBy(*keys).agg(*metric_sums(weight))).select(
        *keys, *METRICS
    )


def fill_with_zeros(
    jobs: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join metrics onto jobs, defaulting to 0 for jobs that had no matches or did not run."""
    return jobs.join(metrics, list(keys), "left").withColumns(
        {name: or_zero(name) for name in METRICS}
    )


def get_alert_statuses(spark: SparkSession, book: AlertRegistry) -> DataFrame:
    """Return the status of each defined alert: 'ok', or 'failed' with its error."""
    rows = [(name, "ok", None) for name in book.trees] + [
        (name, "failed", error) for name, error in book.broken.items()
    ]
    return create_local_dataframe(
        spark, rows, "alert_name string, status string, error string"
    )


def compute_alert_metrics(
    outcomes: DataFrame, statuses: DataFrame, settings: Settings
) -> DataFrame:
    """Compute metrics per timeframe for every alert in `statuses`, keeping failures distinguishable from zero results."""
    keys = ["alert_name", "timeframe"]
    jobs = statuses.withColumn(
        "timeframe",
        F.explode(F.lit([timeframe.name for timeframe in settings.timeframes])),
    )
    return fill_with_zeros(
        jobs, aggregate_metrics(explode_alerts(outcomes), keys), keys
    ).select(*keys, "status", *METRICS, "error")


def timeframe_days(settings: Settings) -> Column:
    return F.when(
        F.col("timeframe") == settings.recent.name, settings.recent.days
    ).otherwise(settings.mature.days)


def to_monthly(metrics: DataFrame, days: Column) -> DataFrame:
    """Add the review load and fraud volume scaled from `days` to a month, so timeframes are comparable."""
    return metrics.withColumns(
        {
            "monthly_manual_review_load": per_month(
                F.col("manual_review_load"), days, 0
            ).cast("bigint"),
            "monthly_fraud_tpv": per_month(F.col("fraud_tpv"), days, 2),
        }
    )


def meets_gate_thresholds(gate: Gate) -> Column:
    """Return the escalation predicate on rounded monthly metrics. The gate's thresholds may also be columns."""
    bad_rate = F.col("bad_rate_pct")
    qualifies_by_volume = (bad_rate >= gate.reduced_rate) & (
        F.col("monthly_fraud_tpv") >= gate.min_tpv
    )
    return (F.col("monthly_manual_review_load") < gate.max_load) & (
        (bad_rate >= gate.min_rate) | qualifies_by_volume
    )


def apply_gate(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Add the monthly metrics and `passes_threshold`. Rows that do not pass are retained for auditing."""
    return to_monthly(metrics, timeframe_days(settings)).withColumn(
        "passes_threshold", meets_gate_thresholds(settings.gate)
    )


def cast_for_report(metrics: DataFrame) -> DataFrame:
    """Cast fraud volume columns to double. Call this only after all calculations on them are complete."""
    volume_cols = [name for name in metrics.columns if name.endswith("fraud_tpv")]
    return metrics.withColumns(
        {name: F.col(name).cast("double") for name in volume_cols}
    )


def select_escalations(gate_results: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per alert that passes the gate in at least one timeframe.

    The reported metrics come from the mature timeframe if it passes, because its labels are stable.
    """
    is_mature = (F.col("timeframe") == settings.mature.name).alias("is_mature")
    passing_metrics = F.sort_array(
        F.collect_list(
            F.struct(is_mature, "timeframe", "bad_rate_pct", "monthly_fraud_tpv")
        )
    )
    reported_metrics = F.element_at("passing", -1)
    return (
        gate_results.where("passes_threshold")
        .groupBy("alert_name")
        .agg(passing_metrics.alias("passing"))
        .select(
            "alert_name",
            F.col("passing.timeframe").alias("passing_timeframes"),
            reported_metrics["timeframe"].alias("stats_timeframe"),
            reported_metrics["bad_rate_pct"].alias("bad_rate_pct"),
            reported_metrics["monthly_fraud_tpv"].alias("monthly_fraud_tpv"),
        )
    )
