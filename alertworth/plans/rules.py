"""Jobs that validate and evaluate the decision system's stored JSON rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.operators import comparison, facts, rules
from alertworth.plans import layout
from alertworth.plans.shared import Replay, load_wide_payments
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.tables import Location, Tables, create_local_dataframe


def rule_validation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the validation errors for each stored rule. Only valid rules are ever evaluated.

    The error types are 'malformed', 'decision' (not allowed for the entity type), 'fact' (not available to
    the rule), 'mos' (unknown tag) and 'operator' (unknown operator).
    """
    tables = Tables(spark, data_dir)
    validated_rules = rules.validate_rules(
        tables["decision_rules"], tables["feature_catalog"]
    )
    return validated_rules.select("rule_id", "valid", "problems")


def rule_leaf_outcomes(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the payments for which each leaf of each valid payment rule evaluates to true, false or unknown.

    Counts are taken before any `not` is applied. A mostly unknown leaf suggests a missing feature or an
    operand type mismatch.
    """
    tables = Tables(spark, data_dir)
    wide_payments = load_wide_payments(tables)
    return rules.count_leaf_outcomes(
        wide_payments, _load_rule_set(tables, "payment", wide_payments, settings)
    )


def payment_rule_matches(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the stored payment rules, returning one row per payment and matching rule with the rule's event.

    All matches are returned, regardless of priority. Invalid rules are written to a separate table with their
    validation errors.
    """
    tables = Tables(spark, data_dir)
    wide_payments = load_wide_payments(tables)
    rule_set = _load_rule_set(tables, "payment", wide_payments, settings)
    invalid_rules = create_local_dataframe(
        spark, rule_set.invalid.items(), layout.INVALID_RULES.schema
    )
    RunFolder(spark, output_dir).write(layout.INVALID_RULES, invalid_rules)
    return rules.apply_rules(wide_payments, rule_set, "payment_id")


def organization_rule_matches(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the stored organization rules, returning one row per payer and matching rule.

    Each row includes the payer's payment count and amount to show the business impact of the decision.
    """
    tables = Tables(spark, data_dir)
    payers = facts.prefix_columns(tables["organizations"], "o")
    rule_set = _load_rule_set(tables, "organization", payers, settings)
    matches = rules.apply_rules(payers, rule_set, F.col("o_org_id").alias("org_id"))
    return rules.with_payment_volume(
        matches.drop("subcategory", "mos"), tables["payments"]
    )


def rule_performance(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the stored payment rules by the same criteria as alerts, one row per rule and timeframe.

    `matched` counts the payments a rule matches and `decided` those where it has the highest priority, each
    with a fraud count. This identifies rules that never decide a payment and rules that approve fraud.
    """
    tables = Tables(spark, data_dir)
    wide_payments = load_wide_payments(tables)
    return rules.compute_rule_performance(
        wide_payments,
        tables["payment_labels"],
        _load_rule_set(tables, "payment", wide_payments, settings),
        settings,
    )


def alert_gain_over_rules(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each alert's hits into those already held or declined by a stored rule and those that are new.

    An alert that detects little new fraud does not need its own rule; `closest_rule_id` identifies the rule
    to extend instead.
    """
    tables = Tables(spark, data_dir)
    replay = Replay(tables, settings)
    rule_set = _load_rule_set(tables, "payment", replay.wide, settings)
    return comparison.compute_gain_over_rules(
        replay.wide, tables["payment_labels"], replay.book, rule_set, settings
    )


def _load_rule_set(
    tables: Tables, entity_type: str, entities: DataFrame, settings: Settings
) -> rules.RuleSet:
    return rules.load_rules(
        tables["decision_rules"],
        tables["feature_catalog"],
        entity_type,
        entities.schema,
        settings,
    )
