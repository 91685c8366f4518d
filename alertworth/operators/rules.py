"""Validate stored JSON decision rules and evaluate them against a table in a single scan."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertworth.functions.json_values import list_at, parse_variant, text_at, value_at
from alertworth.functions.logic import is_true, keys_where
from alertworth.functions.numbers import MONEY, bad_rate_pct, sum_money, or_zero
from alertworth.functions.times import in_any_timeframe, timeframes_containing
from alertworth.operators import rule_logic
from alertworth.operators.labels import add_fraud_label_flag
from alertworth.operators.operands import load_json
from alertworth.settings import Settings
from alertworth.sources.tables import collect_definitions, create_local_dataframe

log = logging.getLogger(__name__)

# Allowed rule decisions by entity type.
PAYMENT_DECISIONS = ("approved", "pending", "declined")
ORGANIZATION_DECISIONS = ("block", "blockCompliance", "blockRisk", "accept", "reject")
HOLDING_DECISIONS = ("pending", "declined")

# Allowed fraud-pattern tags in a rule's `mos` field.
PATTERN_TAGS = (
    "SF",
    "ATO",
    "3ATO",
    "Policy",
    "Exposure",
    "Compliance",
    "Specific Payor",
    "Vendor-Side Fraud",
    "Sanctions",
    "SBB",
    "Abuse",
)

_EVENTS_SCHEMA = "rule_id bigint, priority int, decision string, subcategory string, mos array<string>"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    priority: int | None
    decision: str
    subcategory: str | None
    mos: list[str] | None
    conditions: dict


@dataclass(frozen=True)
class RuleSet:
    """Valid rules for one entity type, sorted by ID, and the validation errors of the invalid rules."""

    rules: list[Rule]
    invalid: dict[int, list[str]]
    facts: dict[str, rule_logic.Fact]
    today: datetime

    def only(self, predicate: Callable[[Rule], bool]) -> RuleSet:
        return replace(self, rules=[rule for rule in self.rules if predicate(rule)])

    def test_leaf(self, leaf: dict) -> Column:
        return rule_logic.evaluate_leaf(leaf, self.facts, self.today)

    def matching_ids(self) -> Column:
        """Return the IDs of the rules whose conditions evaluate to true, in ascending order."""
        outcomes = {
            rule.rule_id: rule_logic.evaluate(rule.conditions, self.test_leaf)
            for rule in self.rules
        }
        return keys_where(outcomes, "bigint")


def validate_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each stored rule with its event fields, validation errors (`problems`) and a `valid` flag.

    A structurally invalid rule has the single error 'malformed'. Otherwise the errors identify the
    invalid parts: its 'decision', a 'fact', a tag in 'mos', or an 'operator'.
    """
    document = F.col("document")
    is_payment = F.col("entity_type") == "payment"
    params = value_at(document, "$.event.params")
    parsed = rules.withColumn("document", parse_variant("rule_json")).select(
        "rule_id",
        "entity_type",
        "rule_json",
        F.try_variant_get(document, "$.priority", "int").alias("priority"),
        text_at(params, "$.decision").alias("decision"),
        text_at(params, "$.subcategory").alias("subcategory"),
        F.try_variant_get(params, "$.mos", "array<string>").alias("mos"),
        text_at(params, "$.mos").isNotNull().alias("has_mos"),
        F.explode_outer(
            _extract_leaves(value_at(document, "$.conditions"), F.col("rule_json"))
        ).alias("leaf"),
    )
    mapped_facts = catalog.where(F.col("status") == "mapped").select(
        "fact", "table_alias"
    )
    is_fact_available = F.col("table_alias").isNotNull() & (
        is_payment | (F.col("table_alias") == "o")
    )

    def any_leaf_matches(condition: Column) -> Column:
        return F.bool_or(F.isnotnull("leaf") & condition)

    rule_checks = (
        parsed.join(mapped_facts, F.col("leaf.fact") == F.col("fact"), "left")
        .groupBy(*parsed.columns[:-1])
        .agg(
            any_leaf_matches(F.isnull("leaf.fact") | F.isnull("leaf.operator")).alias(
                "shapeless"
            ),
            any_leaf_matches(~is_fact_available).alias("bad_fact"),
            any_leaf_matches(~F.col("leaf.operator").isin(*rule_logic.OPERATORS)).alias(
                "bad_operator"
            ),
        )
    )
    decision = F.col("decision")
    is_allowed = F.when(is_payment, decision.isin(*PAYMENT_DECISIONS)).otherwise(
        decision.isin(*ORGANIZATION_DECISIONS)
    )
    has_valid_tags = is_true(F.forall("mos", lambda tag: tag.isin(*PATTERN_TAGS)))
    error_conditions = {
        "decision": ~is_allowed,
        "fact": F.col("bad_fact"),
        "mos": F.col("has_mos") & ~has_valid_tags,
        "operator": F.col("bad_operator"),
    }
    errors = F.when(
        decision.isNull() | F.col("shapeless"), F.lit(["malformed"])
    ).otherwise(keys_where(error_conditions))
    return (
        rule_checks.withColumn("problems", errors)
        .withColumn("valid", F.size("problems") == 0)
        .drop("has_mos", "shapeless", "bad_fact", "bad_operator")
    )


def load_rules(
    rules: DataFrame,
    catalog: DataFrame,
    entity_type: str,
    schema: StructType,
    settings: Settings,
) -> RuleSet:
    """Validate the rules for one entity type and build a rule set for a table with the given schema."""
    rule_rows = collect_definitions(
        validate_rules(rules.where(F.col("entity_type") == entity_type), catalog)
    )
    book = RuleSet([], {}, rule_logic.load_facts(catalog, schema), settings.today)
    for row in sorted(rule_rows, key=lambda row: row.rule_id):
        conditions = _parse_conditions(row.rule_json) if row.valid else None
        if conditions is not None:
            book.rules.append(
                Rule(
                    row.rule_id,
                    row.priority,
                    row.decision,
                    row.subcategory,
                    row.mos,
                    conditions,
                )
            )
        else:
            book.invalid[row.rule_id] = row.problems or ["malformed"]
            log.warning(
                "Rule %d is set aside: %s",
                row.rule_id,
                ", ".join(book.invalid[row.rule_id]),
            )
    return book


def apply_rules(entities: DataFrame, book: RuleSet, key_col: Column | str) -> DataFrame:
    """Return one row per entity and matching rule, regardless of priority, with the rule's event fields."""
    matches = entities.select(key_col, F.explode(book.matching_ids()).alias("rule_id"))
    rows = [
        (rule.rule_id, rule.priority, rule.decision, rule.subcategory, rule.mos)
        for rule in book.rules
    ]
    # Safe to broadcast: one small row per rule, and the rule count was checked when the rules were loaded.
    events = F.broadcast(
        create_local_dataframe(entities.sparkSession, rows, _EVENTS_SCHEMA)
    )
    return matches.join(events, "rule_id").select(matches.columns[0], *events.columns)


def decide(wide: DataFrame, book: RuleSet, keep: Sequence[str] = ()) -> DataFrame:
    """Return every payment with its matching rule IDs and the decision of the highest-priority match."""
    ranked_rules = sorted(
        book.rules,
        key=lambda rule: (rule.priority is None, -(rule.priority or 0), rule.rule_id),
    )
    ranked_ids = F.lit([rule.rule_id for rule in ranked_rules]).cast("array<bigint>")
    decisions = F.map_from_arrays(
        ranked_ids,
        F.lit([rule.decision for rule in ranked_rules]).cast("array<string>"),
    )
    return (
        wide.select("payment_id", *keep, book.matching_ids().alias("rule_ids"))
        .withColumn("top_rule_id", F.get(F.array_intersect(ranked_ids, "rule_ids"), 0))
        .withColumn("decision", decisions[F.col("top_rule_id")])
    )


def compute_rule_performance(
    wide: DataFrame, labels: DataFrame, book: RuleSet, settings: Settings
) -> DataFrame:
    """Count the payments each rule matches and those it decides by priority, with fraud counts, per timeframe."""
    created_at = F.col("p_created_at")
    timeframe_payments = wide.where(in_any_timeframe(created_at, settings)).withColumn(
        "timeframe", F.explode(timeframes_containing(created_at, settings))
    )
    labeled_decisions = add_fraud_label_flag(
        decide(timeframe_payments, book, keep=["timeframe"]), labels
    )
    is_fraud = F.col("is_fraud")
    is_top_rule = F.col("rule_id") == F.col("top_rule_id")
    counts = (
        labeled_decisions.withColumn("rule_id", F.explode_outer("rule_ids"))
        .groupBy("rule_id", "timeframe")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(is_fraud).alias("matched_fraud"),
            F.count_if(is_top_rule).alias("decided"),
            F.count_if(is_top_rule & is_fraud).alias("decided_fraud"),
        )
    )
    rows = [
        (rule.rule_id, timeframe.name, rule.decision)
        for rule in book.rules
        for timeframe in settings.timeframes
    ]
    rule_timeframes = create_local_dataframe(
        wide.sparkSession, rows, "rule_id bigint, timeframe string, decision string"
    )
    metrics = rule_timeframes.join(counts, ["rule_id", "timeframe"], "left").fillna(0)
    return metrics.withColumn("bad_rate_pct", bad_rate_pct("matched_fraud", "matched"))


def count_leaf_outcomes(wide: DataFrame, book: RuleSet) -> DataFrame:
    """Count the payments for which each leaf is true, false or unknown, using one scan for all rules."""
    leaves = [
        (rule.rule_id, leaf_no, leaf)
        for rule in book.rules
        for leaf_no, leaf in enumerate(rule_logic.iter_leaves(rule.conditions), start=1)
    ]
    outcomes = F.array(*[book.test_leaf(leaf) for _, _, leaf in leaves]).cast(
        "array<boolean>"
    )
    outcome = F.col("outcome")
    counts = (
        wide.select(F.posexplode(outcomes).alias("slot", "outcome"))
        .groupBy("slot")
        .agg(
            F.count_if(outcome).alias("true_count"),
            F.count_if(~outcome).alias("false_count"),
            F.count_if(outcome.isNull()).alias("unknown_count"),
        )
    )
    rows = [
        (pos, rule_id, leaf_no, leaf["fact"], leaf["operator"])
        for pos, (rule_id, leaf_no, leaf) in enumerate(leaves)
    ]
    leaves_df = create_local_dataframe(
        wide.sparkSession,
        rows,
        "slot int, rule_id bigint, leaf_no int, fact string, operator string",
    )
    return leaves_df.join(counts, "slot", "left").drop("slot").fillna(0)


def with_payment_volume(matches: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment count and total payment amount for each row's organization."""
    volume = payments.groupBy("org_id").agg(
        F.count("*").alias("payments"), sum_money("amount").alias("payment_amount")
    )
    return matches.join(volume, "org_id", "left").withColumns(
        {
            "payments": or_zero("payments"),
            "payment_amount": or_zero("payment_amount").cast(MONEY),
        }
    )


def _parse_conditions(rule_json: str) -> dict | None:
    try:
        return load_json(rule_json)["conditions"]
    except (ValueError, RecursionError):
        return None


def _extract_leaves(conditions: Column, rule_json: Column) -> Column:
    """Extract the fact and operator of every leaf node, at any depth.

    Each iteration replaces groups with their children. The number of opening square brackets in the JSON
    is an upper bound on the tree depth.
    """

    def expand_groups(nodes: Column, _step: Column) -> Column:
        return F.flatten(
            F.transform(
                nodes,
                lambda node: F.coalesce(
                    list_at(node, "$.all"), list_at(node, "$.any"), F.array(node)
                ),
            )
        )

    steps = F.array_repeat(F.lit(True), F.regexp_count(rule_json, F.lit(r"\[")))
    return F.transform(
        F.aggregate(steps, F.array(conditions), expand_groups),
        lambda node: F.struct(
            text_at(node, "$.fact").alias("fact"),
            text_at(node, "$.operator").alias("operator"),
        ),
    )
