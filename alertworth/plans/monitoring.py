"""Data quality and monitoring jobs for the source tables, labels, reviews and decision log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.times import in_any_timeframe
from alertworth.operators import (
    decisions,
    definitions,
    labels,
    precision,
    queue,
    reconciliation,
    reviews,
    sketches,
)
from alertworth.operators.drift import compute_stability_indexes
from alertworth.plans import layout
from alertworth.plans.shared import Hits, Replay, load_wide_payments
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.tables import Location, Tables


def source_reconciliation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reconcile payment ids across sources, returning one row per id and issue.

    An id can be missing from the payments table, lack a label or decision, or have labels that are duplicated,
    conflicting or mismatched on amount. Each of these silently distorts the metrics.
    """
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile(
        tables["payments"],
        tables["payment_labels"],
        tables["decisions"],
        tables["review_sheet"],
    )


def fraud_coverage(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute known fraud to its detection source, by timeframe and delivery type.

    Precision does not measure missed fraud. The outcome is 'system', 'alert' (flagged only in the review
    sheet), 'undecided' or 'missed'.
    """
    tables = Tables(spark, data_dir)
    payments_df = tables["payments"].select(
        "payment_id", "amount", "delivery_type", "created_at"
    )
    in_timeframes_df = payments_df.where(
        in_any_timeframe(F.col("created_at"), settings)
    )
    fraud_hits = Hits(
        tables,
        in_timeframes_df.join(
            labels.get_known_frauds(tables["payment_labels"]), "payment_id", "left_semi"
        ),
    )
    return reconciliation.compute_fraud_coverage(
        fraud_hits.rows, fraud_hits.first_decisions(), tables["review_sheet"], settings
    )


def fact_drift(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure distribution drift between the mature and recent timeframes for each fact that rules read.

    `psi` is the population stability index over the fact's bins, or null if a timeframe has no payments. Above
    about 0.25, thresholds tuned on mature payments are stale; a spike in nulls suggests an upstream feed failure.
    """
    tables = Tables(spark, data_dir)
    return compute_stability_indexes(
        load_wide_payments(tables), tables["feature_catalog"], settings
    )


def label_audit(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row summary of the queue's fraud tag sources and review coverage.

    Many unlabelled ids, or many rows tagged as fraud only by analyst verdict, suggest a lagging label feed.
    """
    tables = Tables(spark, data_dir)
    return reviews.audit_labels(
        queue.build_review_queue(tables["review_sheet"], settings),
        tables["payment_labels"],
    )


def label_maturity(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = (
        1,
        3,
        7,
        14,
        30,
        60,
    ),
) -> DataFrame:
    """Compute the share of fraud labelled within each horizon, by payment creation week.

    Use this to choose the cutoff for the mature timeframe. A result is `complete` once its horizon has
    elapsed for the entire week.
    """
    tables = Tables(spark, data_dir)
    return labels.compute_label_maturity(
        tables["payments"], tables["payment_labels"], horizons, settings
    )


def analyst_agreement(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute a confusion matrix and Cohen's kappa for each analyst's verdicts against the fraud labels.

    Precision counts either signal as fraud, so disagreement between an analyst and the labels affects it.
    Only payments with a definite label are included.
    """
    tables = Tables(spark, data_dir)
    return reviews.compute_analyst_agreement(
        tables["review_sheet"], tables["payment_labels"]
    )


def review_backlog(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute opened, closed and outstanding review counts and the mean wait time for each calendar day.

    A growing backlog means that alert volume already exceeds the team's review capacity.
    """
    return reviews.compute_review_backlog(Tables(spark, data_dir)["review_sheet"])


def review_audit_sample(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    per_stratum: int = 20,
) -> DataFrame:
    """Draw a stratified sample for a second review, with up to `per_stratum` payments per alert and fraud tag.

    Sampling is deterministic, depending only on alert and payment. Use `weight` to extrapolate a finding to
    its stratum.
    """
    tables = Tables(spark, data_dir)
    pairs_df = precision.get_reviewed_pairs(
        queue.build_review_queue(tables["review_sheet"], settings),
        tables["payment_labels"],
    )
    return reviews.draw_audit_sample(pairs_df, per_stratum)


def decision_at_flag_time(spark: SparkSession, data_dir: Location) -> DataFrame:
    """As-of join each dated sheet row to the decision in effect when the row was added.

    An alert that fires on payments already held or declined adds no new signal. `earlier_decisions` counts all
    decisions up to that time.
    """
    tables = Tables(spark, data_dir)
    return decisions.get_decision_at_flag_time(
        queue.get_dated_rows(tables["review_sheet"]), tables["decisions"]
    )


def decision_overturns(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count payments and fraud by first and last decision, with the exact median time between the two.

    Incremental value uses only first decisions; this job quantifies the later changes it ignores.
    """
    tables = Tables(spark, data_dir)
    return decisions.summarise_overturns(
        tables["decisions"], tables["payments"], tables["payment_labels"]
    )


def alert_name_variants(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find names in the queue that differ only in case, spacing or punctuation and so split an alert's precision."""
    queue_df = queue.build_review_queue(
        Tables(spark, data_dir)["review_sheet"], settings
    )
    return definitions.find_name_variants(queue.count_rows_per_alert(queue_df))


def alert_link_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find alerts whose link is broken, unconfirmed or conflicting, or points to a query with a different name."""
    tables = Tables(spark, data_dir)
    return definitions.find_link_issues(tables["review_sheet"], tables["saved_queries"])


def alert_definition_drift(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each alert's stored conditions flag the recent payments that the sheet lists under its name.

    Precision is computed from the sheet and incremental value from the conditions. If they diverge,
    the daily run evaluates two different alerts as if they were one.
    """
    tables = Tables(spark, data_dir)
    replay = Replay(tables, settings)
    recent_df = replay.wide.where(
        F.col("p_created_at") >= settings.cutoff(settings.scope_days)
    )
    return definitions.compute_definition_drift(
        recent_df, replay.book, tables["review_sheet"]
    )


def approx_alert_reach(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per alert and week, and use the sketches to estimate distinct flagged payments.

    Each alert has one row per week and an 'all' rollup row. Small counts are exact; large counts have a
    standard error below 1%.
    """
    folder = RunFolder(spark, output_dir)
    pairs_df = queue.explode_alerts(
        queue.get_dated_rows(Tables(spark, data_dir)["review_sheet"])
    )
    folder.write(layout.REACH_SKETCHES, sketches.build_weekly_reach_sketches(pairs_df))
    return sketches.estimate_reach(folder.read(layout.REACH_SKETCHES))


def approx_decision_latency(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate p50, p90 and p99 latency, in seconds, from payment creation to first decision.

    The result has one row per creation week and delivery type. A decision timestamped before its payment
    has negative latency.
    """
    tables = Tables(spark, data_dir)
    return sketches.estimate_decision_latency(tables["payments"], tables["decisions"])


def approx_heavy_keys(
    spark: SparkSession, data_dir: Location, min_share: float = 0.01
) -> DataFrame:
    """Find the decision entities, payers, accounts and banks with roughly `min_share` or more of their table's rows.

    These heavy hitters, such as stuck payments and high-volume billers, skew both metrics and joins. They are
    found with a single-pass sketch, so counts are approximate.
    """
    tables = Tables(spark, data_dir)
    delivery_methods_df = tables["delivery_methods"]
    key_dfs = {
        "entity": tables["decisions"].select("entity_id"),
        "payer": tables["payments"].select("org_id"),
        "account": delivery_methods_df.select("account_ref"),
        "routing": delivery_methods_df.select("routing_number"),
    }
    return sketches.find_heavy_hitters(key_dfs, min_share)
