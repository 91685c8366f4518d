"""Jobs that convert alerts into candidate decision rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertworth.operators import comparison, conversion
from alertworth.plans import layout
from alertworth.plans.run import Run
from alertworth.plans.shared import Replay
from alertworth.plans.stages import read_escalated_alerts
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.tables import Location, Tables


def condition_mapping(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mapping status and rule fact name for each alert's leaf conditions.

    The status is 'mapped', 'skipped' (already covered by the decision system), 'flagged' (compares
    against a fixed date), or 'unmapped' (no feature exists for the column).
    """
    return conversion.get_leaf_statuses(
        _load_mapped_conditions(Tables(spark, data_dir), settings)
    )


def rule_leaves(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each mapped leaf to a rule operator and a JSON operand.

    BETWEEN becomes two conditions, LIKE a case-insensitive pattern and "last N days" a day offset. Quoted
    numbers and booleans are unquoted, and routing numbers become nine-digit strings.
    """
    return conversion.build_rule_leaves(
        _load_mapped_conditions(Tables(spark, data_dir), settings)
    )


def rule_trees(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each alert's conditions to nested all/any rule JSON, with its leaf count and nesting depth.

    Leaves that are not mapped are pruned, along with any groups left empty. If no leaves remain, the
    result is a skeleton tree.
    """
    return conversion.build_rule_trees(
        _load_mapped_conditions(Tables(spark, data_dir), settings)
    )


def missing_features(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """List features missing from the feature store, one row per field used by alerts but unavailable to rules.

    `sole_blocker_of` counts the alerts that are missing only this feature, to help prioritize development.
    """
    return conversion.find_missing_features(
        _load_mapped_conditions(Tables(spark, data_dir), settings)
    )


def rule_candidates(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Write one complete JSON rule file per escalated alert for an analyst to finalize.

    Each candidate is a low-priority rule that holds payments for review. Its notes include the alert's
    link, its key metrics and all omitted conditions.
    """
    folder = Run(
        Tables(spark, data_dir), output_dir, settings, needs_rules=True
    ).through("rule_candidates", resume)
    return folder.read(layout.RULE_CANDIDATES)


def conversion_report(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Count each alert's leaves by mapping status, and rank the escalated alerts for activation.

    Alerts are ranked with complete conversions first, then by monthly fraud volume, descending. The results
    and the missing features are also written to a Markdown report for analysts.
    """
    run = Run(Tables(spark, data_dir), output_dir, settings, needs_rules=True)
    escalated = read_escalated_alerts(run.through("rule_candidates", resume), settings)
    ranked = conversion.rank_for_activation(
        conversion.compute_conversion_coverage(run.mapped_conditions), escalated
    )
    return ranked.select(
        "alert_name",
        *conversion.LEAF_STATUSES,
        "fully_mappable",
        "escalated",
        "activation_rank",
    )


def candidate_backtest(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each converted rule against its source alert on all payments, and count the mismatches.

    Dropped conditions and case-insensitive patterns change which payments are flagged. `fraud_lost` and
    `fraud_gained` measure the impact; a `faithful` rule has no mismatches.
    """
    tables = Tables(spark, data_dir)
    replay = Replay(tables, settings)
    trees = conversion.build_rule_trees(_load_mapped_conditions(tables, settings))
    return comparison.backtest(
        replay.wide,
        tables["payment_labels"],
        replay.book,
        trees,
        tables["feature_catalog"],
        settings,
    )


def _load_mapped_conditions(tables: Tables, settings: Settings) -> DataFrame:
    return conversion.map_conditions(
        tables["alert_conditions"], tables["feature_catalog"], settings
    )
