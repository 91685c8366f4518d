"""Backfill jobs that build each stream's tables from historical data before it processes live files.

Each job replays the input tables through the stream in several batches, stopping and restarting
the stream between them, and returns its final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.tables import Location, Tables
from alertworth.streaming import streams


def stream_review_intake(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Route incoming review sheet rows to an accepted table or a quarantine table that keeps their raw values.

    Returns every row with its status: 'accepted', 'no_id', 'bad_time' or 'no_alerts'.
    """
    return streams.ReviewIntake.replay(Tables(spark, data_dir), output_dir)


def stream_precision(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Compute each alert's daily precision from the review sheet and label streams.

    A fraud label is counted once, whether it arrives before or after the sheet row.
    """
    return streams.DailyPrecisionStream.replay(Tables(spark, data_dir), output_dir)


def stream_first_decisions(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the decision log into a table of each entity's first decision.

    The daily run can read that table instead of the log; see its `first_decisions_dir`.
    """
    return streams.FirstDecisionStream.replay(Tables(spark, data_dir), output_dir)


def stream_decision_counts(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Count incoming decisions by hour, source and outcome, deduplicating redelivered records.

    `late_decisions` counts those that took more than an hour to reach the warehouse.
    """
    return streams.DecisionCountStream.replay(Tables(spark, data_dir), output_dir)


def stream_alert_feed(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Append a review-queue entry for each flagged incoming payment, listing all its alerts.

    "Last N days" is relative to the start of the day on which the payment was created.
    """
    return streams.AlertFeed.replay(Tables(spark, data_dir), output_dir)


def stream_rule_decisions(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record the stored rules that match each incoming payment and the highest-priority match's decision.

    Decisions are not enforced, so a rule can be monitored before it goes live. Ties go to the lowest rule ID.
    """
    return streams.RuleDecisions.replay(Tables(spark, data_dir), output_dir, settings)


def stream_fraud_confirmations(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Join each flagged payment to its first fraud label in the 14 days after it was flagged.

    `lead_seconds` is the time from the alert to the label.
    """
    return streams.FraudConfirmationStream.replay(Tables(spark, data_dir), output_dir)


def stream_undecided_payments(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Track payments that had no decision within an hour of creation.

    A payment that is never decided is silently excluded from incremental value. A decision made within the
    hour removes its payment from the result, even if the record arrives late.
    """
    return streams.UndecidedPaymentStream.replay(Tables(spark, data_dir), output_dir)


def stream_payment_bursts(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Detect payment bursts: three or more payments by one payer, each within 30 minutes of the previous one.

    Returns one row per burst with its time span, amount and distinct payees. Late data can extend or merge bursts.
    """
    return streams.PaymentBurstStream.replay(Tables(spark, data_dir), output_dir)
