"""Tests for alert replay and gating against hand-computed results."""

from decimal import Decimal
from functools import reduce

import pytest

from alertworth import Tables
from alertworth.operators import incremental
from alertworth.plans import conversion, replay
from alertworth.plans.shared import Replay
from alertworth.settings import DEFAULTS
from alertworth.sources.tables import create_local_dataframe
from tests.awkward import CATALOG
from tests.support import (
    make_alert_nodes,
    assert_same_rows,
    make_records,
    collect_sorted_rows,
    sql_over,
)

EARLY = "2024-01-20 10:00"
LATE = "2024-01-20 11:00"


def test_metrics_count_only_labelled_unblocked_payments(spark, make_tables):
    decisions = make_records(
        "entity_id created_at decision source code_id",
        ("approved", EARLY, "approve", "system", None),
        ("approved", LATE, "decline", "analyst", 3),
        ("policy", EARLY, "decline", "system", 1),
        ("caught", EARLY, "decline", "system", 3),
        ("caught", LATE, "approve", "system", None),
        ("compliance", EARLY, "approve", "analyst", 2),
        ("unlabelled", EARLY, "approve", "system", None),
        ("untimed", None, "approve", "system", None),
        ("untimed", EARLY, "pending", "analyst", None),
        ("tied", EARLY, "approve", "system", None),
        ("tied", EARLY, "decline", "analyst", 3),
    )
    labels = make_records(
        "payment_id amount is_fraud",
        *[("approved", 100, True)] * 2,
        *[("policy", 50, False), ("compliance", 70, None), ("tied", 25.5, True)],
        *[(payment_id, 900, True) for payment_id in ("caught", "undecided", "untimed")],
    )
    payment_ids = {row["payment_id"] for row in labels} | {"unlabelled"}
    tables = make_tables(
        payments=[
            {"payment_id": payment_id, "created_at": EARLY, "amount": 1}
            for payment_id in payment_ids
        ],
        decisions=decisions,
        decision_codes=make_records(
            "code_id subcategory", (1, "policy"), (2, "compliance"), (3, "fraud")
        ),
        payment_labels=labels,
        alert_conditions=make_alert_nodes({"All": ("and", ("p.amount", ">", 0))}),
    )
    assert collect_sorted_rows(replay.alert_metrics(spark, tables)) == [
        ("All", "last_2w", "ok", 5, 3, 60.0, 225.5),
        ("All", "mature_90_30", "ok", 0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("timeframe", "load", "rate", "tpv", "monthly_load", "monthly_tpv", "passes"),
    [
        ("mature_90_30", 100, 8.00, "0", 50, "0", True),
        ("mature_90_30", 100, 7.99, "27999.98", 50, "13999.99", False),
        ("mature_90_30", 100, 6.00, "27999.99", 50, "14000", True),
        ("mature_90_30", 100, 5.99, "1000000", 50, "500000", False),
        ("mature_90_30", 1197, 50.0, "0.05", 598, "0.02", True),
        ("mature_90_30", 1199, 50.0, "0", 600, "0", False),
        ("last_2w", 279, 50.0, "225.50", 598, "483.21", True),
        ("last_2w", 280, 50.0, "0", 600, "0", False),
    ],
)
def test_gate_boundaries(
    spark, timeframe, load, rate, tpv, monthly_load, monthly_tpv, passes
):
    schema = "timeframe string, manual_review_load bigint, bad_rate_pct double, fraud_tpv decimal(28,2)"
    gated_df = incremental.apply_gate(
        create_local_dataframe(spark, [(timeframe, load, rate, Decimal(tpv))], schema),
        DEFAULTS,
    )
    assert gated_df.first()[-3:] == (monthly_load, Decimal(monthly_tpv), passes)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_incremental_value_matches_reference_sql_and_reports_errors(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    result_df = replay.incremental_value(spark, data_dir)
    assert_same_rows(result_df.drop("error"), sql_over(data_dir).table("gated_metrics"))
    assert {
        (status, error is None)
        for status, error in collect_sorted_rows(result_df, "status error")
    } == {
        ("ok", True),
        ("skipped", True),
        ("failed", False),
    }


def test_invalid_alerts_are_excluded_with_error_messages(spark, make_tables):
    trees = {
        "sound": ("and", ("p.amount", ">", "5")),
        "column": ("and", ("p.Amount", ">", 5)),
        "alias": ("and", ("x.amount", ">", 5)),
        "operator": ("and", ("or", ("p.memo", "ILIKE", "a"))),
        "operand": ("and", ("p.amount", ">", "plenty")),
        "bounds": ("and", ("p.amount", "BETWEEN", [1])),
    }
    parsed_alerts = Replay(
        Tables(spark, make_tables(alert_conditions=make_alert_nodes(trees))), DEFAULTS
    ).book
    assert list(parsed_alerts.trees) == ["sound"]
    assert parsed_alerts.broken == {
        "column": "unknown column p.Amount",
        "alias": "unknown column x.amount",
        "operator": "unknown operator 'ILIKE'",
        "operand": "bad operand for p.amount: 'plenty' does not fit a decimal(18,2) column",
        "bounds": "bad operand for p.amount: BETWEEN needs two bounds",
    }


def test_deeply_nested_alert_runs_and_converts(spark, make_tables):
    def add_level(subtree: tuple, level: int) -> tuple:
        return (
            ("and", ("p.amount", "<>", level), subtree)
            if level % 2 == 0
            else ("or", ("p.amount", "=", level), subtree)
        )

    tables = make_tables(
        alert_conditions=make_alert_nodes(
            {"Deep": reduce(add_level, range(1, 121), ("p.amount", ">", 1000))}
        ),
        feature_catalog=CATALOG,
        payments=[
            {"payment_id": str(amount), "amount": amount}
            for amount in (1, 2, 119, 120, 500, 1001)
        ],
    )
    assert collect_sorted_rows(replay.alert_matches(spark, tables), "payment_id") == [
        ("1",),
        ("1001",),
        ("119",),
    ]
    assert collect_sorted_rows(
        conversion.rule_trees(spark, tables), "leaf_count nesting"
    ) == [(121, 120)]
    assert collect_sorted_rows(conversion.candidate_backtest(spark, tables)) == [
        ("Deep", 3, 0, 0, 0, 0, True)
    ]
