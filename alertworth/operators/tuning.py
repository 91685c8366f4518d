"""Sensitivity analysis of incremental value across gates, segments, thresholds and payer resamples.

`outcomes` has one row per timeframe and flagged payment that was not blocked, with its `alerts` and
label totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.numbers import MONEY, poisson_weight, sum_or_zero
from alertworth.functions.text import or_unknown
from alertworth.operators import incremental
from alertworth.operators.alerts import explode_alerts
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.ordered import RangePartitionedRows
from alertworth.settings import Gate, Settings
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import create_local_dataframe

_SCENARIOS_SCHEMA = "timeframe string, scenario int, min_rate double, reduced_rate double, min_tpv double, max_load bigint"


def compute_gate_sensitivity(
    outcomes: DataFrame, gates: Sequence[Gate], settings: Settings
) -> DataFrame:
    """Count the passing alerts and the distinct payments and frauds they flag, per timeframe and gate."""
    count_exprs = [
        F.count("*").alias("payments"),
        F.count_if(F.col("fraud_rows") > 0).alias("fraud_payments"),
    ]
    alert_sets = checkpoint(
        incremental.compute_subtotals(outcomes, "timeframe", "alerts", also=count_exprs)
    )
    rows = [
        (timeframe.name, i, *astuple(gate))
        for timeframe in settings.timeframes
        for i, gate in enumerate(gates)
    ]
    scenarios = create_local_dataframe(outcomes.sparkSession, rows, _SCENARIOS_SCHEMA)

    metrics = incremental.aggregate_metrics(
        explode_alerts(alert_sets), ["alert_name", "timeframe"]
    )
    scenario_gate = Gate(
        *map(F.col, ("min_rate", "reduced_rate", "min_tpv", "max_load"))
    )
    passing_alerts = (
        incremental.to_monthly(metrics, incremental.timeframe_days(settings))
        .join(scenarios, "timeframe")
        .where(incremental.meets_gate_thresholds(scenario_gate))
        .select("timeframe", "alert_name", "scenario")
    )
    matched_sets = (
        lookup_join(
            alert_sets.withColumn("alert_name", F.explode("alerts")),
            passing_alerts,
            ["timeframe", "alert_name"],
            "inner",
        )
        .select("timeframe", "scenario", "alerts", "payments", "fraud_payments")
        .distinct()
    )
    scenario_totals = (
        union_by_name(passing_alerts, matched_sets)
        .groupBy("timeframe", "scenario")
        .agg(
            F.count("alert_name").alias("alerts_passing"),
            sum_or_zero("payments").alias("payments"),
            sum_or_zero("fraud_payments").alias("fraud_payments"),
        )
    )
    return (
        scenarios.join(scenario_totals, ["timeframe", "scenario"], "left")
        .drop("scenario")
        .fillna(0)
    )


def compute_segment_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute metrics per alert and timeframe by delivery type and origin, with subtotals labeled '(all)'."""
    dims = ["delivery_type", "create_origin"]
    segment_totals = incremental.compute_subtotals(
        explode_alerts(outcomes),
        "alert_name",
        "timeframe",
        *[or_unknown(f"p_{name}").alias(name) for name in dims],
    )
    grouping_sets = {
        "both": dims,
        "delivery_type": dims[:1],
        "create_origin": dims[1:],
        "total": [],
    }
    grouping_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                name if name in group_cols else F.lit("(all)").alias(name)
                for name in dims
            ],
        )
        for level, group_cols in grouping_sets.items()
    ]
    passthrough_cols = [name for name in segment_totals.columns if name not in dims]
    expanded = segment_totals.select(
        *passthrough_cols, F.inline(F.array(*grouping_structs))
    )
    metrics = expanded.groupBy("alert_name", "timeframe", "level", *dims).agg(
        *incremental.metric_sums()
    )
    return incremental.with_bad_rate(metrics)


def compute_threshold_curve(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Compute mature-timeframe metrics and gate results for `amount >= threshold`, per delivery type and threshold."""
    amount_totals = incremental.compute_subtotals(
        outcomes, "delivery_type", F.col("amount").alias("threshold")
    )
    running_totals = RangePartitionedRows.of(
        amount_totals, ["delivery_type"], [-F.col("threshold")]
    ).look_back(
        {
            "load_above": "label_rows",
            "fraud_above": "fraud_rows",
            "tpv_above": "fraud_tpv",
        }
    )
    curve = incremental.with_bad_rate(
        running_totals.rows.select(
            "delivery_type",
            "threshold",
            (F.col("load_above") + F.col("label_rows")).alias("manual_review_load"),
            (F.col("fraud_above") + F.col("fraud_rows")).alias("fraud_count"),
            (F.col("tpv_above") + F.col("fraud_tpv")).cast(MONEY).alias("fraud_tpv"),
        )
    )
    monthly = incremental.to_monthly(curve, F.lit(settings.mature.days))
    return monthly.select(
        *curve.columns,
        incremental.meets_gate_thresholds(settings.gate).alias("passes_threshold"),
    )


def compute_gate_stability(
    outcomes: DataFrame, num_resamples: int, settings: Settings
) -> DataFrame:
    """Compute the share of payer-level Poisson bootstrap resamples that pass the gate, per alert and timeframe.

    Rows are pre-aggregated by payer, then exploded per resample and partially aggregated in the same task,
    so the shuffle carries one row per resample and alert, not per payer. Volume is summed as whole cents
    in doubles, which is exact at any realistic volume and much faster than high-precision decimals.
    """
    group_keys = ["alert_name", "timeframe"]
    num_partitions = outcomes.sparkSession.sparkContext.defaultParallelism
    payer_totals = (
        incremental.compute_subtotals(explode_alerts(outcomes), *group_keys, "p_org_id")
        .withColumn("cents", (F.col("fraud_tpv") * 100).cast("double"))
        .repartition(num_partitions, *group_keys, "p_org_id")
    )
    weight = F.col("weight")
    resampled = (
        payer_totals.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
        )
        .withColumn("weight", poisson_weight("p_org_id", "resample"))
        .groupBy(*group_keys, "resample")
        .agg(
            F.count("*").alias("payers"),
            F.sum(weight * F.col("label_rows")).alias("manual_review_load"),
            F.sum(weight * F.col("fraud_rows")).alias("fraud_count"),
            (F.sum(weight * F.col("cents")) / 100).alias("fraud_tpv"),
        )
    )
    gate_results = incremental.apply_gate(
        incremental.with_bad_rate(resampled), settings
    )
    return gate_results.groupBy(*group_keys).agg(
        F.max("payers").alias("payers"),
        (F.count_if("passes_threshold") / num_resamples).alias("pass_probability"),
    )


def compute_ablation_effects(variants: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compare each variant's metrics and gate result with those of its baseline alert.

    A variant omits the leaf identified by `node_id`. The baseline is the full alert, with a null `node_id`.
    """

    def get_baseline(col_name: str) -> Column:
        return F.max(F.when(F.isnull("node_id"), F.col(col_name))).over(
            Window.partitionBy("alert_name", "timeframe")
        )

    deltas = variants.withColumns(
        {
            "load_change": F.col("manual_review_load")
            - get_baseline("manual_review_load"),
            "fraud_change": F.col("fraud_count") - get_baseline("fraud_count"),
            "gate_changed": F.col("passes_threshold")
            != get_baseline("passes_threshold"),
        }
    )
    return deltas.join(
        leaves.withColumnRenamed("status", "mapping_status"), ["node_id", "alert_name"]
    ).select(
        *("node_id", "timeframe", "alert_name", "field", "mapping_status"),
        *incremental.METRICS,
        *("load_change", "fraud_change", "passes_threshold", "gate_changed"),
    )
