"""Jobs that backtest alerts and measure their incremental value over the existing decision system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.operators import alerts, facts, incremental, precision
from alertworth.plans import layout
from alertworth.plans.run import Run
from alertworth.plans.shared import (
    Hits,
    Replay,
    load_first_decisions,
    load_wide_payments,
)
from alertworth.plans.stages import read_escalated_alerts
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.tables import Location, Tables


def payment_facts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return one denormalised row per payment, with payer, payee and parsed model result fields.

    An unmatched payer or payee, malformed JSON or a type mismatch produces nulls; no payment is dropped.
    Leading zeros are restored in routing numbers.
    """
    return facts.select_published_facts(load_wide_payments(Tables(spark, data_dir)))


def alert_matches(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the payments that each alert flags as of the run date, one row per alert and payment.

    "Last N days" is relative to midnight on the run date. An alert with an unknown column or operator, or
    whose conditions do not form a single tree, is logged with the reason and produces no matches.
    """
    replay = Replay(Tables(spark, data_dir), settings)
    return alerts.match_alerts(replay.wide, replay.book, settings)


def alert_hits(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the payments that each alert would have flagged in the recent and mature timeframes.

    Recency filters on when the payment or payee was created or scheduled are replaced by the timeframe bounds.
    An alert without such a filter is bounded by payment creation time. Other date filters are unchanged.
    """
    return alerts.explode_alerts(Replay(Tables(spark, data_dir), settings).flagged())


def timeframe_audit(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how a replay rewrites each alert's date filters, one row per filter and timeframe.

    Each row has an `action` ('replaced', 'kept' or 'added') and the effective bounds. Replay metrics are only
    meaningful if these match the alert author's intent.
    """
    return alerts.audit_timeframes(
        Tables(spark, data_dir)["alert_conditions"], settings
    ).drop("reason")


def first_decisions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Deduplicate the decision log to each entity's earliest decision, which precedes any further review.

    A decision is `incremental` if it was an automatic approval or had a policy or compliance reason. In both
    cases the entity was not blocked for fraud.
    """
    return load_first_decisions(Tables(spark, data_dir))


def incremental_payments(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the detail rows behind the incremental metrics, with the `reason` each payment is incremental.

    There is one row per alert, timeframe and label row of a flagged payment whose first decision did not
    block it for fraud.
    """
    tables = Tables(spark, data_dir)
    hits = Hits(tables, Replay(tables, settings).flagged())
    return incremental.build_metric_details(
        hits.rows, hits.first_decisions(), hits.labels()
    )


def alert_metrics(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute incremental metrics per timeframe for every defined alert, regardless of its precision.

    The metrics are review load, fraud count, bad rate and fraud volume. They are zero for an alert with no
    hits. An invalid alert has zero metrics and the status 'failed'.
    """
    replay = Replay(Tables(spark, data_dir), settings)
    metrics = incremental.compute_alert_metrics(
        replay.outcomes(), replay.statuses(), settings
    )
    return incremental.cast_for_report(metrics).drop("error")


def incremental_value(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Determine which qualifying alerts to escalate, and write the metrics for all of them.

    Alerts that qualify on precision and whose SQL was fetched are replayed. Review load and fraud volume are
    normalised to a month and checked against the escalation thresholds. An alert without conditions is
    'skipped' and an invalid one is 'failed', both with zero metrics. With `resume`, completed stages in the
    output folder are reused.
    """
    folder = Run(Tables(spark, data_dir), output_dir, settings).through(
        "incremental_value", resume
    )
    return folder.read(layout.INCREMENTAL_VALUE)


def escalated_alerts(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Return the escalated alerts with their passing timeframes, URL and SQL.

    An alert is escalated if it meets the thresholds in at least one timeframe.
    """
    folder = Run(Tables(spark, data_dir), output_dir, settings).through(
        "incremental_value", resume
    )
    qualifying_alerts = precision.get_qualifying_alerts(
        folder.read(layout.PRECISION), settings
    )
    escalated = read_escalated_alerts(folder, settings).join(
        qualifying_alerts, F.col("alert_name") == F.col("alert")
    )
    return escalated.select(
        "alert_name", "passing_timeframes", "best_precision_pct", "url", "sql_text"
    )
