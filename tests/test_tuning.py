"""Tests for the jobs that select, tune and audit alerts and rules, with hand-computed expected results.

The fixture has four approved payments created at the inclusive end of the mature timeframe. The two largest are fraud.
"""

import pytest

from alertworth.plans import monitoring, rules, tuning
from tests.support import (
    make_alert_nodes,
    make_leaf,
    make_records,
    collect_sorted_rows,
    make_rule,
    make_sheet_rows,
    write_tables,
)

PAYMENTS = [("1", 100, "ach"), ("2", 200, "card"), ("3", 300, "ach"), ("4", 400, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    def make_amount_condition(threshold: int) -> dict:
        return {"all": [make_leaf("amount", "greaterThan", threshold)]}

    return write_tables(
        tmp_path_factory.mktemp("tuning"),
        payments=make_records(
            "payment_id amount delivery_type created_at",
            *[(*row, "2024-01-01") for row in PAYMENTS]
        ),
        decisions=make_records(
            "entity_id source decision",
            *[(row[0], "system", "approve") for row in PAYMENTS]
        ),
        payment_labels=make_records(
            "payment_id amount is_fraud",
            *[(*row[:2], row[1] >= 300) for row in PAYMENTS]
        ),
        alert_conditions=make_alert_nodes(
            {
                "Ach": ("and", ("p.delivery_type", "=", "ach")),
                "Exact": ("and", ("p.amount", "=", 300)),
                "Top": ("and", ("p.amount", ">", 300)),
            }
        ),
        review_sheet=make_sheet_rows("payment_id alert_codes", (" 3 ", "Ach")),
        feature_catalog=make_records(
            "table_alias column_name fact status", ("p", "amount", "amount", "mapped")
        ),
        decision_rules=[
            make_rule(1, make_amount_condition(100)),
            make_rule(2, make_amount_condition(300), priority=20, decision="approved"),
        ],
    )


def test_alert_overlap(spark, tables):
    assert collect_sorted_rows(tuning.alert_overlap(spark, tables)) == [
        ("mature_90_30", "Ach", "Exact", 2, 1, 1, 1, 0.5, 1.0)
    ]


def test_shared_fraud_is_attributed_equally_across_alerts(spark, tables):
    assert collect_sorted_rows(
        tuning.alert_unique_catch(spark, tables).drop("timeframe")
    ) == [
        ("Ach", 2, 1, 1, 0, 0, 150.0),
        ("Exact", 1, 1, 0, 0, 0, 150.0),
        ("Top", 1, 1, 1, 1, 400, 400.0),
    ]


def test_portfolio_breaks_ties_by_fewest_payments_then_name(spark, tables):
    assert collect_sorted_rows(tuning.alert_portfolio(spark, tables)) == [
        (1, "Exact", 1, 1, 1, 1),
        (2, "Top", 1, 1, 2, 2),
    ]


def test_gate_thresholds_are_inclusive_for_rate_and_volume_but_exclusive_for_load(
    spark, tables
):
    sensitivity_df = tuning.gate_sensitivity(
        spark, tables, min_rates=(50, 52, 53), min_tpvs=(150, 151), max_loads=(1, 2)
    )
    assert collect_sorted_rows(
        sensitivity_df.where("alerts_passing = 3").drop("timeframe", "alerts_passing")
    ) == [
        (50, 150, 2, 3, 2),
        (50, 151, 2, 3, 2),
        (52, 150, 2, 3, 2),
    ]


def test_segments_report_null_delivery_type_as_unknown(spark, tables):
    segments_df = tuning.alert_segment_metrics(spark, tables).where(
        "level = 'delivery_type'"
    )
    assert collect_sorted_rows(
        segments_df, "alert_name delivery_type create_origin bad_rate_pct"
    ) == [
        ("Ach", "ach", "(all)", 50.0),
        ("Exact", "ach", "(all)", 100.0),
        ("Top", "unknown", "(all)", 100.0),
    ]


def test_amount_threshold_is_inclusive(spark, tables):
    assert collect_sorted_rows(tuning.amount_threshold_curve(spark, tables)) == [
        ("ach", 100, 2, 1, 300.0, 50.0, True),
        ("ach", 300, 1, 1, 300.0, 100.0, True),
        ("card", 200, 1, 0, 0.0, 0.0, False),
    ]


def test_fraud_absent_from_review_sheet_counts_as_missed(spark, tables):
    assert collect_sorted_rows(
        monitoring.fraud_coverage(spark, tables).drop("timeframe")
    ) == [
        ("ach", "alert", 1, 300, 1.0),
        ("unknown", "missed", 1, 400, 1.0),
    ]


def test_highest_priority_matching_rule_determines_decision(spark, tables):
    assert collect_sorted_rows(
        rules.rule_performance(spark, tables).where("matched > 0").drop("timeframe")
    ) == [
        (1, "pending", 3, 2, 2, 1, 66.67),
        (2, "approved", 1, 1, 1, 1, 100.0),
    ]


def test_detects_alert_name_variants_link_issues_and_definition_drift(
    spark, make_tables
):
    tables = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at alert_url",
            ("1", "Big Wire", "2024-01-30", "old"),
            ("2", "Big Wire", "2024-01-30", "new"),
            ("3", "big-wire, Other", "2024-01-30", "gone"),
        ),
        saved_queries=make_records("url name sql_text", ("new", "Renamed", "SELECT 1")),
        payments=make_records(
            "payment_id amount created_at",
            *[
                (payment_id, 9 * (payment_id != "2"), "2024-01-29")
                for payment_id in "1234"
            ]
        ),
        alert_conditions=make_alert_nodes({"Big Wire": ("and", ("p.amount", ">", 5))}),
    )
    assert collect_sorted_rows(monitoring.alert_name_variants(spark, tables)) == [
        ("big-wire", 1, "Big Wire", 2)
    ]
    assert collect_sorted_rows(
        monitoring.alert_link_audit(spark, tables).where("alert_name <> 'big-wire'")
    ) == [
        ("Big Wire", "new", "contested"),
        ("Big Wire", "new", "other_name"),
        ("Other", "gone", "dead"),
        ("Other", "gone", "guessed"),
    ]
    assert collect_sorted_rows(monitoring.alert_definition_drift(spark, tables)) == [
        ("Big Wire", 1, 1, 2, 0.25)
    ]
