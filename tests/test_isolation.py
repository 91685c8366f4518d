"""An invalid or extreme definition is handled correctly without affecting other definitions."""

import pytest
from pyspark.sql import functions as F

from alertworth import Tables
from alertworth.operators.alerts import Group, Leaf, build_predicate
from alertworth.plans import intake, precision, replay, rules
from alertworth.sources.tables import InputError, create_local_dataframe
from tests.support import (
    make_alert_nodes,
    make_leaf,
    make_records,
    collect_sorted_rows,
    make_rule,
    make_sheet_rows,
)

CATALOG = make_records(
    "table_alias column_name fact value_type status",
    ("p", "amount", "amount", "number", "mapped"),
    ("p", "created_at", "created", "timestamp", "mapped"),
)
PAYMENTS = make_records(
    "payment_id amount delivery_type created_at",
    *[(str(amount), amount, "card", "2024-01-30") for amount in (1, 7, 150, 300)],
)


def test_json_parsing_requires_exactly_one_value(spark, make_tables):
    # The malformed JSON is synthetic test data.
    malformed_json = [
        '{"score":0.9},"features":{"ip_is_proxy":true}',
        '{"score":0.9}}]} junk',
        '{"score":0.9}]} junk',
        '{"score":0.9},{"score":0.8}',
        '{"score":0.9}],"x":[1',
        '{"score":0.9',
        "",
    ]
    valid_rule = make_rule(1, {"all": [make_leaf("amount", "greaterThan", 0)]})
    malformed_rule = {
        **valid_rule,
        "rule_id": 2,
        "rule_json": valid_rule["rule_json"] + ', "priority": 5',
    }
    payloads = enumerate([' {"score":0.5} ', *malformed_json])
    tables = make_tables(
        payments=[
            {"payment_id": str(i), "amount": 1 - i, "model_result": payload}
            for i, payload in payloads
        ],
        decision_rules=[valid_rule, malformed_rule],
        feature_catalog=CATALOG,
    )
    assert collect_sorted_rows(
        replay.payment_facts(spark, tables).dropna(subset="score"), "payment_id score"
    ) == [("0", 0.5)]
    assert collect_sorted_rows(rules.rule_validation(spark, tables)) == [
        (1, True, []),
        (2, False, ["malformed"]),
    ]
    assert collect_sorted_rows(
        rules.payment_rule_matches(spark, tables), "payment_id rule_id"
    ) == [("0", 1)]


def test_deep_trees_and_extreme_lookbacks_run_alongside_simple_conditions(
    spark, make_tables
):
    alert = ("p.amount", "=", 7)
    conditions = make_leaf("amount", "equal", 7)
    for level in range(200):
        alert = (
            "and",
            ("p.amount", "<>", 300),
            ("or", ("p.amount", "=", 140 + level), alert),
        )
        any_group = {"any": [make_leaf("amount", "equal", 140 + level), conditions]}
        conditions = {"all": [make_leaf("amount", "notEqual", 300), any_group]}
    extreme_lookback = make_leaf(
        "created", "isDateWithinRange", {"daysOffset": -(10**12), "inclusive": True}
    )
    tables = make_tables(
        payments=PAYMENTS,
        alert_conditions=make_alert_nodes(
            {
                "Deep": alert,
                "Ever": (
                    "and",
                    ("p.created_at", "LAST_DAYS", 999_999),
                    ("p.amount", "<", 5),
                ),
            }
        ),
        decision_rules=[
            make_rule(1, conditions),
            make_rule(
                2, {"all": [extreme_lookback, make_leaf("amount", "lessThan", 5)]}
            ),
        ],
        feature_catalog=CATALOG,
    )
    expected_matches = [("Deep", "150"), ("Deep", "7"), ("Ever", "1")]
    assert collect_sorted_rows(replay.alert_matches(spark, tables)) == expected_matches
    assert (
        collect_sorted_rows(replay.alert_hits(spark, tables), "alert_name payment_id")
        == expected_matches
    )
    assert collect_sorted_rows(
        rules.payment_rule_matches(spark, tables), "rule_id payment_id"
    ) == [(1, "150"), (1, "7"), (2, "1")]


def test_deep_trees_preserve_three_valued_logic_under_negation(spark):
    truth_encoding = {0: -1, None: 0, 1: 1}
    rows = [
        (a, b, c)
        for a in truth_encoding
        for b in truth_encoding
        for c in truth_encoding
    ]
    tree, values, predicates, expected = (
        Leaf("a", "=", 1),
        [truth_encoding[row[0]] for row in rows],
        [],
        [],
    )
    for level in range(1, 31):
        kind, negated, column_index = ("and", "or")[level % 2], level % 5 < 2, level % 3
        tree = Group(kind, (tree, Leaf("abc"[column_index], "=", 1)), negated)
        combine, sign = (min if kind == "and" else max), (-1 if negated else 1)
        values = [
            sign * combine(value, truth_encoding[row[column_index]])
            for value, row in zip(values, rows)
        ]
        if level % 3 == 0:
            predicates.append(build_predicate(tree, None).eqNullSafe(True))
            expected.append([value == 1 for value in values])
    actual = (
        create_local_dataframe(spark, rows, "a int, b int, c int")
        .select(*predicates)
        .collect()
    )
    assert [list(column) for column in zip(*actual)] == expected


def test_alert_fails_when_conditions_do_not_form_a_single_tree(spark, make_tables):
    tree = ("and", ("p.amount", ">", 5), ("p.delivery_type", "=", "ach"))
    nodes = make_alert_nodes(
        dict.fromkeys(("Two roots", "Dangling", "Own parent", "Whole"), tree)
    )
    for node, parent_id in zip(nodes[2::3], (None, 999, nodes[8]["node_id"])):
        node["parent_id"] = parent_id
    metrics_df = replay.alert_metrics(
        spark, make_tables(payments=PAYMENTS, alert_conditions=nodes)
    )
    assert dict(collect_sorted_rows(metrics_df, "alert_name status")) == {
        "Two roots": "failed",
        "Dangling": "failed",
        "Own parent": "failed",
        "Whole": "ok",
    }


def test_renamed_column_raises_input_error(spark, empty_dir):
    renamed_df = Tables(spark, empty_dir)["payment_labels"].withColumnRenamed(
        "is_fraud", "fraudulent"
    )
    with pytest.raises(InputError, match="payment_labels lacks column is_fraud"):
        precision.precision_report(
            spark, Tables(spark, empty_dir, payment_labels=renamed_df)
        )


def test_fetched_flag_is_independent_of_query_text(spark, make_tables):
    tables = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at", ("1", "Found, Lost", "2024-01-30")
        ),
        saved_queries=make_records(
            "url name sql_text", ("u", "Found", "Fail to fetch")
        ),
    )
    catalog_df = intake.alert_catalog(spark, tables).where(
        F.col("sql_text") == "Fail to fetch"
    )
    assert collect_sorted_rows(catalog_df, "alert_name fetched") == [
        ("Found", True),
        ("Lost", False),
    ]
