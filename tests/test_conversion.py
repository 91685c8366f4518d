"""Test rule conversion against a recursive Python reference implementation."""

import json
import re
from dataclasses import replace

import pytest

from alertworth.plans import conversion
from alertworth.settings import DEFAULTS
from tests.awkward import CATALOG
from tests.support import (
    make_alert_nodes,
    dicts,
    read_input_rows,
    make_leaf,
    collect_sorted_rows,
    make_rule,
    sql_over,
)

# Expected rule operator for each SQL operator.
RULE_OPERATORS = {
    "=": "equal",
    "<>": "notEqual",
    "!=": "notEqual",
    "<": "lessThan",
    "<=": "lessThanInclusive",
    ">": "greaterThan",
    ">=": "greaterThanInclusive",
    "IN": "in",
    "NOT IN": "notIn",
    "IS NULL": "isNull",
    "IS NOT NULL": "isNotNull",
    "LIKE": "regExpMatches",
    "LAST_DAYS": "isDateWithinRange",
}


class ReferenceConversion:
    def __init__(self, folder: str):
        self.nodes = sorted(
            read_input_rows(folder, "alert_conditions"),
            key=lambda node: (node["ordinal"], node["node_id"]),
        )
        self.mapping = {
            row["node_id"]: row
            for row in dicts(sql_over(folder).table("condition_mapping"))
        }
        self.types = {
            entry["fact"]: entry["value_type"]
            for entry in read_input_rows(folder, "feature_catalog")
        }

    def leaves(self, node: dict) -> list[dict]:
        if (
            node["kind"] != "leaf"
            or self.mapping[node["node_id"]]["status"] != "mapped"
        ):
            return []
        fact = self.mapping[node["node_id"]]["fact"]
        sql_op = node["sql_op"]
        value = json.loads(node["value_json"])
        if sql_op == "LAST_DAYS":
            value = {"daysOffset": -int(value), "inclusive": True}
        elif sql_op == "LIKE":
            pattern = (
                re.sub(r"[\\.^$*+?()\[\]{}|]", r"\\\g<0>", value)
                .replace("_", ".")
                .replace("%", ".*")
            )
            value = {
                "pattern": f"^{pattern}$".removeprefix("^.*").removesuffix(".*$"),
                "flags": "i",
            }
        else:
            value = self.typed(value, self.types[fact])
        if sql_op == "BETWEEN":
            return [
                make_leaf(fact, "greaterThanInclusive", value[0]),
                make_leaf(fact, "lessThanInclusive", value[1]),
            ]
        return [make_leaf(fact, RULE_OPERATORS[sql_op], value)]

    def typed(self, value: object, value_type: str) -> object:
        if isinstance(value, list):
            return [self.typed(item, value_type) for item in value]
        if value is not None and value_type == "routing":
            return str(value).zfill(9)
        return (
            json.loads(value)
            if isinstance(value, str) and value_type in ("number", "boolean")
            else value
        )

    def tree(self, node: dict) -> dict | None:
        children = [
            self.tree(child)
            for child in self.nodes
            if child["parent_id"] == node["node_id"]
        ]
        conditions = self.leaves(node) or [child for child in children if child]
        if not conditions:
            return None
        is_single_leaf = node["kind"] == "leaf" and len(conditions) == 1
        converted = (
            conditions[0]
            if is_single_leaf
            else {"any" if node["kind"] == "or" else "all": conditions}
        )
        return {**converted, "not": True} if node["negated"] else converted

    def trees(self) -> dict[str, dict]:
        return {
            node["alert_name"]: self.tree(node) or {"all": []}
            for node in self.nodes
            if node["depth"] == 0
        }


def get_leaf_depths(tree: dict) -> list[int]:
    children = tree.get("all", tree.get("any"))
    return (
        [0]
        if children is None
        else [depth + 1 for child in children for depth in get_leaf_depths(child)]
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_rule_leaves_match_reference(spark, folder):
    reference = ReferenceConversion(folder)
    actual = {
        (row["node_id"], row["piece"], row["alert_name"]): make_leaf(
            row["fact"], row["operator"], json.loads(row["value_json"])
        )
        for row in dicts(conversion.rule_leaves(spark, folder))
    }
    assert actual == {
        (node["node_id"], position, node["alert_name"]): leaf
        for node in reference.nodes
        for position, leaf in enumerate(reference.leaves(node), start=1)
    }


def test_rule_trees_match_reference(spark, folder):
    actual = {
        name: (json.loads(tree), *tree_stats)
        for name, tree, *tree_stats in collect_sorted_rows(
            conversion.rule_trees(spark, folder)
        )
    }
    assert actual == {
        name: (
            tree,
            len(get_leaf_depths(tree)),
            max(get_leaf_depths(tree), default=0),
            tree == {"all": []},
        )
        for name, tree in ReferenceConversion(folder).trees().items()
    }


def test_rule_candidates_and_json_files_match_reference(spark, folder, tmp_path):
    reference = ReferenceConversion(folder)
    sql = sql_over(folder)
    escalated = {row["alert_name"]: row for row in dicts(sql.table("escalated_alerts"))}
    metrics = {
        (row["alert_name"], row["timeframe"]): row
        for row in dicts(sql.table("gated_metrics"))
    }
    source_text_by_node = {
        node["node_id"]: node["source_text"] for node in reference.nodes
    }

    def get_source_texts(name: str, *statuses: str) -> list[str]:
        matching_rows = [
            row
            for row in reference.mapping.values()
            if row["alert_name"] == name and row["status"] in statuses
        ]
        return [
            source_text_by_node[node_id]
            for node_id in sorted(row["node_id"] for row in matching_rows)
        ]

    candidates = dicts(conversion.rule_candidates(spark, folder, str(tmp_path)))
    written_documents = [
        json.loads(path.read_text())
        for path in tmp_path.glob("rule_documents/*/*.json")
    ]
    assert (
        sorted(row["alert_name"] for row in candidates) == sorted(escalated)
        and len(written_documents) == len(escalated) > 0
    )
    for row in candidates:
        name, document = row["alert_name"], json.loads(row["rule_json"])
        assert document in written_documents
        assert row["stats_timeframe"] == escalated[name]["passing_timeframes"][-1]
        assert row["is_skeleton"] == (not get_source_texts(name, "mapped"))
        assert row["fully_mappable"] == (
            not row["is_skeleton"] and not get_source_texts(name, "unmapped", "flagged")
        )

        notes, stats = (
            document["_conversion_notes"].pop("analyst_notes"),
            metrics[name, row["stats_timeframe"]],
        )
        assert all(
            text in note
            for text, note in zip(
                get_source_texts(name, "skipped", "flagged"), notes, strict=True
            )
        )
        assert document == {
            "name": f"{name} — candidate",
            "priority": 10,
            "conditions": reference.trees()[name],
            "event": {
                "type": "decision",
                "params": {
                    "decision": "pending",
                    "mos": [],
                    "subcategory": "fraud",
                    "reason": name,
                },
            },
            "_conversion_notes": {
                "source_alert": name,
                "url": escalated[name]["url"],
                "alert_stats": {
                    metric: stats[metric]
                    for metric in ("bad_rate_pct", "monthly_fraud_tpv")
                },
                "unmapped_conditions": get_source_texts(name, "unmapped"),
            },
        }


def test_backtest_matches_stored_rule_evaluation(spark, folder, make_tables):
    def remove_payment_date_filters(tree: dict) -> dict:
        if (tree.get("fact"), tree.get("operator")) == (
            "payment.created_at",
            "isDateWithinRange",
        ):
            return {"all": [], "not": tree.get("not", False)}
        return {
            key: (
                [*map(remove_payment_date_filters, value)]
                if key in ("all", "any")
                else value
            )
            for key, value in tree.items()
        }

    sql = sql_over(folder)
    broken_alerts = {
        name for (name,) in collect_sorted_rows(sql.table("broken_alerts"))
    }
    trees = {
        name: tree
        for name, tree in ReferenceConversion(folder).trees().items()
        if get_leaf_depths(tree) and name not in broken_alerts
    }
    rules_input_dir = make_tables(
        decision_rules=[
            make_rule(i, remove_payment_date_filters(tree))
            for i, tree in enumerate(trees.values())
        ],
        **{
            name: read_input_rows(folder, name)
            for name in (
                "payments",
                "organizations",
                "delivery_methods",
                "feature_catalog",
            )
        },
    )
    rule_matches = collect_sorted_rows(
        sql_over(rules_input_dir).table("payment_rule_matches"), "rule_id payment_id"
    )
    alert_matches = collect_sorted_rows(
        sql.query(
            "SELECT alert_name, payment_id FROM alert_verdicts WHERE clock = 'all_history'",
            "alert_verdicts",
        )
    )
    fraud_ids = {
        payment_id
        for (payment_id,) in collect_sorted_rows(sql.table("fraud_ids"), "payment_id")
    }

    expected = []
    for i, name in enumerate(trees):
        alert_payments = {
            payment_id for alert, payment_id in alert_matches if alert == name
        }
        rule_payments = {
            payment_id for rule_id, payment_id in rule_matches if rule_id == i
        }
        alert_only = alert_payments - rule_payments
        rule_only = rule_payments - alert_payments
        counts = map(
            len,
            (
                alert_payments & rule_payments,
                alert_only,
                rule_only,
                alert_only & fraud_ids,
                rule_only & fraud_ids,
            ),
        )
        expected.append((name, *counts, alert_payments == rule_payments))
    assert collect_sorted_rows(conversion.candidate_backtest(spark, folder)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("policy", "statuses", "conditions"),
    [
        ("flag", ["flagged", "flagged"], []),
        ("skip", ["skipped", "skipped"], []),
        ("convert", ["mapped", "flagged"], [{"daysOffset": -10, "inclusive": False}]),
    ],
)
def test_fixed_date_policies(spark, make_tables, policy, statuses, conditions):
    alert = (
        "and",
        ("o.created_at", ">", "2024-01-21"),
        ("o.created_at", "<", "2024-01-25"),
    )
    tables = make_tables(
        alert_conditions=make_alert_nodes({"Dated": alert}), feature_catalog=CATALOG
    )
    settings = replace(DEFAULTS, fixed_dates=policy)
    mapping_df = conversion.condition_mapping(spark, tables, settings)
    assert [
        status for _, status in collect_sorted_rows(mapping_df, "node_id status")
    ] == statuses
    tree = json.loads(
        conversion.rule_trees(spark, tables, settings).first().conditions_json
    )
    assert tree == {
        "all": [
            make_leaf("organization.created_at", "isDateWithinRange", value)
            for value in conditions
        ]
    }
