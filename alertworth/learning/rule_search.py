"""Learn short decision rules with beam search, in the decision system's rule format.

Candidate leaf conditions are derived from the fraud rows in the training set. Each search level extends
the current best rules with every leaf in a single aggregation, so payments are scanned once per level and
only the beam's candidate rules are collected. Leaves are evaluated by the same code as stored rules, so a
learned rule behaves in production exactly as it did during evaluation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType

from alertworth.functions.logic import keys_where
from alertworth.operators import rule_logic
from alertworth.operators.alert_sets import count_sets, select_portfolio
from alertworth.operators.rule_logic import Fact
from alertworth.settings import Settings
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import collect_definitions, create_local_dataframe

MAX_RULES = 10
MAX_LEAVES = 4
MIN_LOAD = 10

_BEAM_WIDTH = 16
_THRESHOLD_QUANTILES = (0.1, 0.25, 0.4, 0.6, 0.75, 0.9)
# A string value becomes a candidate leaf if it occurs in at least this fraction of the training fraud rows.
_MIN_VALUE_SHARE = 0.03

LeafIndices = tuple[int, ...]


def learn_rules(
    examples: DataFrame, facts: Mapping[str, Fact], settings: Settings
) -> DataFrame:
    """Learn up to `MAX_RULES` rules and return their train and test load and fraud counts, split by `training`.

    On the training set, every rule meets the gate's minimum bad rate, both on its own and on the
    payments not matched by an earlier rule.
    """
    examples = checkpoint(
        examples.select(
            "training", "is_fraud", *sorted({fact.field for fact in facts.values()})
        )
    )
    leaves = _generate_candidate_leaves(examples.where("training AND is_fraud"), facts)
    leaf_exprs = [
        rule_logic.evaluate_leaf(leaf, facts, settings.today) for leaf in leaves
    ]
    evaluated_df = checkpoint(
        examples.select(
            "training",
            "is_fraud",
            F.array(*leaf_exprs).cast("array<boolean>").alias("holds"),
        )
    )
    train_df = evaluated_df.where("training")

    candidates = _beam_search(train_df, leaves, settings.gate.min_rate)
    set_counts = count_sets(
        train_df.withColumn("rules", _matching_rule_indices(candidates)), "rules"
    )
    selected = [
        candidates[entry.member]
        for entry in select_portfolio(
            set_counts, "rules", settings.gate.min_rate, MAX_RULES
        )
    ]

    is_training = F.col("training")
    is_fraud = F.col("is_fraud")
    counts = (
        evaluated_df.withColumn("rule", F.explode(_matching_rule_indices(selected)))
        .groupBy((F.col("rule") + 1).alias("rule_no"))
        .agg(
            F.count_if(is_training).alias("train_load"),
            F.count_if(is_training & is_fraud).alias("train_fraud"),
            F.count_if(~is_training).alias("test_load"),
            F.count_if(~is_training & is_fraud).alias("test_fraud"),
        )
    )
    rows = [
        (rule_no, json.dumps({"all": [leaves[i] for i in rule]}))
        for rule_no, rule in enumerate(selected, start=1)
    ]
    return create_local_dataframe(
        examples.sparkSession, rows, "rule_no int, conditions_json string"
    ).join(counts, "rule_no")


def _generate_candidate_leaves(
    fraud_df: DataFrame, facts: Mapping[str, Fact]
) -> list[dict]:
    """Build leaves from the fraud rows' quantiles and frequent values. Dates are skipped as they do not generalise."""

    def facts_of_type(*types: type) -> list[str]:
        return [
            name for name, fact in facts.items() if isinstance(fact.data_type, types)
        ]

    predicates = [
        (name, "equal", value)
        for name in facts_of_type(BooleanType)
        for value in (True, False)
    ]

    numeric_df = fraud_df.select(
        *[facts[name].field for name in facts_of_type(NumericType)]
    )
    quantiles = numeric_df.approxQuantile(
        numeric_df.columns, _THRESHOLD_QUANTILES, 0.001
    )
    for name, thresholds in zip(facts_of_type(NumericType), quantiles):
        for threshold in sorted(
            {
                float(f"{threshold:.2g}")
                for threshold in thresholds
                if math.isfinite(threshold)
            }
        ):
            predicates += [
                (name, "greaterThanInclusive", threshold),
                (name, "lessThanInclusive", threshold),
            ]

    value_arrays = [F.array(facts[name].value) for name in facts_of_type(StringType)]
    value_arrays += [
        F.array_distinct(facts[name].value) for name in facts_of_type(ArrayType)
    ]
    fact_operators = [(name, "equal") for name in facts_of_type(StringType)] + [
        (name, "contains") for name in facts_of_type(ArrayType)
    ]
    frequent_values = (
        fraud_df.select(
            F.posexplode(F.array(*value_arrays).cast("array<array<string>>")).alias(
                "search", "items"
            )
        )
        .select("search", F.explode(F.array_compact("items")).alias("item"))
        .groupBy("search", "item")
        .count()
        .where(F.col("count") >= max(2, _MIN_VALUE_SHARE * fraud_df.count()))
    )
    predicates += [
        (*fact_operators[i], item)
        for i, item, _ in sorted(collect_definitions(frequent_values))
    ]
    return [
        {"fact": name, "path": "$.value", "operator": op, "value": value}
        for name, op, value in predicates
    ]


def _beam_search(
    train_df: DataFrame, leaves: Sequence[dict], min_rate_pct: float
) -> list[LeafIndices]:
    """Find candidate rules of one to `MAX_LEAVES` leaves that meet `MIN_LOAD` and the minimum bad rate.

    A rule's score (`merit`) measures its fraud count in excess of what the minimum bad rate requires for its load.
    The beam keeps one rule per combination of facts, so that it does not fill up with near-duplicates of the best.
    """
    beam: dict[LeafIndices, float] = {(): -math.inf}
    candidates: list[LeafIndices] = []
    for _ in range(MAX_LEAVES):
        parent_rules = list(beam)
        extensions = (
            train_df.withColumn("stem", F.explode(_matching_rule_indices(parent_rules)))
            .select("stem", "is_fraud", F.posexplode("holds").alias("leaf", "held"))
            .where("held")
            .groupBy("stem", "leaf")
            .agg(
                (100 * F.count_if("is_fraud") - min_rate_pct * F.count("*")).alias(
                    "merit"
                ),
                F.count("*").alias("load"),
            )
            .where(F.col("load") >= MIN_LOAD)
        )
        best_by_facts: dict[tuple[str, ...], tuple[LeafIndices, float]] = {}
        for parent_idx, leaf_idx, score, _load in sorted(
            collect_definitions(extensions), key=lambda row: (-row.merit, *row)
        ):
            rule = tuple(sorted((*parent_rules[parent_idx], leaf_idx)))
            if (
                score > beam[parent_rules[parent_idx]]
                and len(best_by_facts) < _BEAM_WIDTH
            ):
                best_by_facts.setdefault(
                    tuple(sorted(leaves[i]["fact"] for i in rule)), (rule, score)
                )
        beam = dict(best_by_facts.values())
        candidates += [rule for rule, score in beam.items() if score >= 0]
        if not beam:
            break
    return candidates


def _matching_rule_indices(rules: Sequence[LeafIndices]) -> Column:
    """Return the indices of the rules whose leaf conditions are all true."""
    conditions = [
        " AND ".join(f"holds[{leaf_idx}]" for leaf_idx in rule) or "true"
        for rule in rules
    ]
    return keys_where(dict(enumerate(map(F.expr, conditions))), "int")
