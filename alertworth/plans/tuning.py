"""Jobs for selecting, tuning and retiring alerts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.times import in_timeframe
from alertworth.operators import (
    alert_sets,
    alerts,
    conversion,
    incremental,
    labels,
    tuning,
)
from alertworth.plans.shared import Hits, Replay
from alertworth.settings import DEFAULTS, Gate, Settings
from alertworth.sources.tables import Location, Tables, create_local_dataframe

_PORTFOLIO_SCHEMA = """
    step int, alert_name string, new_payments bigint, new_fraud bigint, total_payments bigint, total_fraud bigint"""


def alert_overlap(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the pairwise overlap of alerts that share a payment in a timeframe, to find redundant alerts.

    A `jaccard` near 1 means the alerts are near-duplicates. A `containment` near 1 means one is almost a
    subset of the other.
    """
    tables = Tables(spark, data_dir)
    return alert_sets.compute_overlap(
        labels.add_fraud_label_flag(
            Replay(tables, settings).flagged(), tables["payment_labels"]
        )
    )


def alert_unique_catch(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each alert's unique contribution per timeframe.

    The `sole_` metrics show what retiring the alert would lose. `credited_amount` splits each fraud amount
    equally among the alerts that caught it, so the credits sum to the total fraud caught.
    """
    return alert_sets.attribute_fraud_to_alerts(
        Replay(Tables(spark, data_dir), settings).outcomes()
    )


def alert_portfolio(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Greedily select complementary alerts, returning one row per selected alert with running totals.

    Each step selects the alert that catches the most mature fraud among payments not yet covered, provided
    those payments meet the gate's minimum bad rate.
    """
    mature_outcomes = (
        Replay(Tables(spark, data_dir), settings)
        .outcomes()
        .where(F.col("timeframe") == settings.mature.name)
    )
    set_counts = alert_sets.count_sets(
        mature_outcomes.withColumn("is_fraud", F.col("fraud_rows") > 0), "alerts"
    )
    steps, total_payments, total_fraud = [], 0, 0
    for step, pick in enumerate(
        alert_sets.select_portfolio(set_counts, "alerts", settings.gate.min_rate),
        start=1,
    ):
        total_payments = total_payments + pick.new_payments
        total_fraud = total_fraud + pick.new_fraud
        steps.append(
            (
                step,
                pick.member,
                pick.new_payments,
                pick.new_fraud,
                total_payments,
                total_fraud,
            )
        )
    return create_local_dataframe(spark, steps, _PORTFOLIO_SCHEMA)


def gate_sensitivity(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    min_rates: Sequence[int] = (4, 8, 12, 20),
    min_tpvs: Sequence[int] = (7_000, 14_000, 28_000),
    max_loads: Sequence[int] = (300, 600, 6_000, 600_000),
) -> DataFrame:
    """Evaluate a grid of gates, reporting passing alerts and their distinct payments and fraud per timeframe.

    Every candidate keeps the configured gate's gap between `min_rate` and `reduced_rate`.
    """
    rate_gap = settings.gate.min_rate - settings.gate.reduced_rate
    gates = [
        Gate(rate, rate - rate_gap, tpv, load)
        for rate, tpv, load in product(min_rates, min_tpvs, max_loads)
    ]
    sensitivity = tuning.compute_gate_sensitivity(
        Replay(Tables(spark, data_dir), settings).outcomes(), gates, settings
    )
    thresholds = [
        F.col(name).cast("int") for name in ("min_rate", "min_tpv", "max_load")
    ]
    return sensitivity.select(
        "timeframe", *thresholds, "alerts_passing", "payments", "fraud_payments"
    )


def gate_stability(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    resamples: int = 512,
) -> DataFrame:
    """Bootstrap each alert's gate result over payers; a `pass_probability` far from 0 and 1 means it is unstable.

    The estimate is deterministic, and with 512 resamples its standard error is at most 0.023.
    """
    return tuning.compute_gate_stability(
        Replay(Tables(spark, data_dir), settings).outcomes(["p_org_id"]),
        resamples,
        settings,
    )


def alert_segment_metrics(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each alert's incremental metrics by delivery type, by origin, by both and overall.

    An alert that fails the gate overall may pass when restricted to the segments where its fraud is concentrated.
    """
    outcomes = Replay(Tables(spark, data_dir), settings).outcomes(
        ["p_delivery_type", "p_create_origin"]
    )
    return incremental.cast_for_report(tuning.compute_segment_metrics(outcomes))


def amount_threshold_curve(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate an `amount >= threshold` alert per delivery type, using each observed amount as a threshold.

    Each row has the mature timeframe's incremental metrics and gate result, so the lowest passing threshold
    can be identified.
    """
    tables = Tables(spark, data_dir)
    mature_payments = tables["payments"].where(
        in_timeframe(F.col("created_at"), settings.mature, settings)
    )
    hits = Hits(
        tables, mature_payments.select("payment_id", "amount", "delivery_type").dropna()
    )
    return incremental.cast_for_report(
        tuning.compute_threshold_curve(hits.outcomes(), settings)
    )


def condition_ablation(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay each alert with one condition removed at a time, returning one row per removed leaf and timeframe.

    Metrics and gate results describe the ablated alert, and deltas are relative to the original. If removing an
    'unmapped' leaf changes the gate result, its feature is worth building; a leaf with no effect can be dropped.
    Recency filters shifted by the replay are never removed. All variants are evaluated in a single replay.
    """
    tables = Tables(spark, data_dir)
    replay = Replay(tables, settings)
    variants = [(name, None, tree) for name, tree in replay.book.trees.items()]
    for name, tree in replay.book.trees.items():
        variants += [
            (name, leaf.node_id, ablated_tree)
            for leaf, ablated_tree in alerts.iter_leaf_ablations(tree)
        ]
    registry = alerts.AlertRegistry(
        {str(index): tree for index, (_, _, tree) in enumerate(variants)}, {}
    )
    variant_rows = [
        (str(index), name, node_id) for index, (name, node_id, _) in enumerate(variants)
    ]

    outcomes = Hits(
        tables, alerts.replay_alerts(replay.wide, registry, settings)
    ).outcomes()
    metrics = incremental.compute_alert_metrics(
        outcomes, incremental.get_alert_statuses(spark, registry), settings
    )
    gate_results = incremental.apply_gate(metrics, settings).withColumnRenamed(
        "alert_name", "variant"
    )
    variant_results = gate_results.join(
        create_local_dataframe(
            spark, variant_rows, "variant string, alert_name string, node_id bigint"
        ),
        "variant",
    )
    mapped_conditions = conversion.map_conditions(
        tables["alert_conditions"], tables["feature_catalog"], settings
    )
    return incremental.cast_for_report(
        tuning.compute_ablation_effects(
            variant_results, conversion.get_leaf_statuses(mapped_conditions)
        )
    )
