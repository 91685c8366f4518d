"""Hand-computed boundary cases for the jobs that audit reviews, labels, decisions and alert and rule definitions."""

from datetime import date

import pytest

from alertworth.plans import conversion, monitoring, precision, replay, rules
from tests.support import (
    make_alert_nodes,
    make_leaf,
    make_records,
    collect_sorted_rows,
    make_rule,
    make_sheet_rows,
    parse_utc,
)

REVIEW_COLUMNS = "payment_id alert_codes added_at reviewed risk_status_enum"
DECISION_COLUMNS = "decision_id entity_id created_at decision source"
FEATURE_COLUMNS = "table_alias column_name fact value_type status note"


def make_reviews(
    alert_codes: str,
    fraud_count: int,
    non_fraud_count: int,
    added_at: str = "2024-01-30 12:00:00",
) -> list[tuple]:
    return [
        ("1", alert_codes, added_at, "Yes", verdict)
        for verdict in ["Bad Payment"] * fraud_count
        + ["Good Payment"] * non_fraud_count
    ]


@pytest.fixture
def mixed_queue(make_tables):
    return make_tables(
        review_sheet=make_sheet_rows(
            REVIEW_COLUMNS,
            ("1", "A, ,B,A", "2024-01-30 02:00:00", "Yes", None),
            ("2", "A", "2024-01-30 01:59:59", "N/A", " bad payment "),
            ("3", "B", "2024-01-01 02:00:00", "yes", "BAD PAYMENT"),
            ("4", "A", "2024-01-30 12:00:00", " NO ", "Bad Payment"),
            ("5", "A", "2024-01-30 12:00:00", None, None),
            ("6", "C", "2024-01-01 01:59:59", "Yes", None),
            ("1", " , ", "2024-01-30 12:00:00", "Yes", "Bad Payment"),
        ),
        payment_labels=make_records(
            "payment_id is_fraud", ("1", False), ("1", True), ("3", None)
        ),
    )


def test_window_includes_pair_added_at_cutoff(spark, mixed_queue):
    pairs_df = precision.tagged_alert_pairs(spark, mixed_queue)
    assert collect_sorted_rows(
        pairs_df, "row_no piece_no alert label_fraud verdict_fraud shortest_window"
    ) == [
        (2, 1, "A", True, False, "1d"),
        (2, 2, "B", True, False, "1d"),
        (2, 3, "A", True, False, "1d"),
        (3, 1, "A", False, True, "3d"),
        (4, 1, "B", False, False, "1m"),
    ]


def test_window_coverage_counts_duplicate_pairs_but_distinct_alerts_and_payments(
    spark, mixed_queue
):
    assert collect_sorted_rows(
        precision.window_coverage(spark, mixed_queue),
        "window_days alerts pairs payments",
    ) == [
        (1, 2, 3, 1),
        (3, 2, 4, 2),
        (7, 2, 4, 2),
        (14, 2, 4, 2),
        (30, 2, 5, 3),
    ]


def test_label_audit_counts_tags_before_review_filter(spark, mixed_queue):
    assert monitoring.label_audit(spark, mixed_queue).first().asDict() == {
        "queue_rows": 6,
        "distinct_ids": 5,
        "ids_without_label": 3,
        "label_fraud_rows": 2,
        "verdict_only_rows": 2,
        "blank_rows": 1,
        "no_rows": 1,
        "reviewed_rows": 4,
    }


def test_leaderboard_requires_ten_percent_precision_and_breaks_ties_by_code_point(
    spark, make_tables
):
    rows = (
        make_reviews("Tenth", 1, 9)
        + make_reviews("Eleventh", 1, 10)
        + make_reviews("a,B", 1, 0, "2024-01-26 12:00:00")
    )
    leaderboard_df = precision.precision_leaderboard(
        spark, make_tables(review_sheet=make_sheet_rows(REVIEW_COLUMNS, *rows))
    )
    assert collect_sorted_rows(
        leaderboard_df, "position alert best_precision_pct best_window windows_passed"
    ) == [
        (1, "B", 100.0, "1w", 3),
        (2, "a", 100.0, "1w", 3),
        (3, "Tenth", 10.0, "1d", 5),
    ]


def test_rolling_week_excludes_pair_on_eighth_day(spark, make_tables):
    daily_counts = [
        (1, 0, "2023-06-01 23:59:59"),
        (0, 1, "2023-06-07 00:00:00"),
        (0, 1, "2023-06-15 00:00:00"),
    ]
    input_dir = make_tables(
        review_sheet=make_sheet_rows(
            REVIEW_COLUMNS,
            *(row for day in daily_counts for row in make_reviews("A", *day))
        )
    )
    expected_metrics = (
        [(1, 100.0)] * 6 + [(2, 50.0)] + [(1, 0.0)] * 6 + [(0, None), (1, 0.0)]
    )
    assert collect_sorted_rows(
        precision.precision_trend(spark, input_dir), "day week_total week_precision_pct"
    ) == [
        (date(2023, 6, day), *metrics)
        for day, metrics in enumerate(expected_metrics, start=1)
    ]


@pytest.mark.parametrize(
    "all_rows, is_listed", [(5, True), (2500, True), (2501, False)]
)
def test_alert_combinations_require_min_count_and_min_support(
    spark, make_tables, all_rows, is_listed
):
    rows = (
        make_reviews("A,B,C", 1, 3)
        + make_reviews("B,A,A", 0, 1)
        + make_reviews("", 0, all_rows - 5)
    )
    combinations_df = precision.alert_combinations(
        spark, make_tables(review_sheet=make_sheet_rows(REVIEW_COLUMNS, *rows))
    )
    assert collect_sorted_rows(combinations_df) == (
        [("A, B", 2, 5, 1, 20.0)] if is_listed else []
    )


def test_analyst_agreement_computes_cohens_kappa_on_labelled_payments(
    spark, make_tables
):
    bad, good = "Bad Payment", "Good Payment"
    verdicts = (
        [("1", bad)] * 2
        + [("2", bad), ("1", good), ("3", bad), ("4", bad)]
        + [("2", good)] * 4
    )
    rows = [
        (*verdict, ("Ada", " ADA ")[i % 2], "Yes") for i, verdict in enumerate(verdicts)
    ]
    input_dir = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id risk_status_enum analyst reviewed",
            *rows,
            ("2", good, None, "Yes")
        ),
        payment_labels=make_records(
            "payment_id is_fraud", ("1", True), ("1", False), ("2", False), ("3", None)
        ),
    )
    assert collect_sorted_rows(monitoring.analyst_agreement(spark, input_dir)) == [
        ("", 0, 0, 0, 1, None),
        ("ada", 2, 1, 1, 4, pytest.approx(14 / 30)),
    ]


def test_review_with_invalid_date_closes_on_date_added(spark, make_tables):
    rows = make_sheet_rows(
        "payment_id added_at reviewed date_reviewed",
        ("1", "2024-01-01 23:00:00", "Yes", "2024-01-04 00:00:00"),
        ("2", "2024-01-01 10:00:00", None, "2024-01-02 10:00:00"),
        ("3", "2024-01-02 10:00:00", "Yes", "2023-12-31 10:00:00"),
        ("4", "2024-01-04 10:00:00", "Yes", "soon"),
        ("5", "2023-12-01 10:00:00", "No", None),
    )
    assert collect_sorted_rows(
        monitoring.review_backlog(spark, make_tables(review_sheet=rows))
    ) == [
        (date(2024, 1, 1), 2, 0, 2, None),
        (date(2024, 1, 2), 1, 1, 2, 0.0),
        (date(2024, 1, 3), 0, 0, 2, None),
        (date(2024, 1, 4), 1, 2, 1, 1.5),
    ]


def test_label_maturity_includes_fraud_labelled_exactly_at_horizon(spark, make_tables):
    monday = "2024-01-15 00:00:00"
    sunday = "2024-01-21 23:59:59"
    input_dir = make_tables(
        payments=make_records(
            "payment_id created_at",
            ("1", monday),
            ("2", monday),
            ("3", sunday),
            ("4", sunday),
        ),
        payment_labels=make_records(
            "payment_id is_fraud labeled_at",
            ("1", True, "2024-01-16 00:00:00"),
            ("1", True, "2024-01-29 00:00:00"),
            ("2", False, monday),
            ("2", True, "2024-01-18 00:00:01"),
            ("3", True, None),
        ),
    )
    horizons = [
        (1, 1, True),
        (3, 1, True),
        (7, 2, True),
        (14, 2, False),
        (30, 2, False),
        (60, 2, False),
    ]
    assert collect_sorted_rows(monitoring.label_maturity(spark, input_dir)) == [
        (date(2024, 1, 15), days, 4, 3, fraud_count, fraud_count / 3, is_complete)
        for days, fraud_count, is_complete in horizons
    ]


def test_as_of_lookup_includes_decision_made_exactly_at_flag_time(spark, make_tables):
    noon = "2024-01-10 12:00:00"
    just_before = "2024-01-10 11:59:59"
    just_after = "2024-01-10 12:00:01"
    pending_decision = (7, "1", noon, "pending", "analyst")
    input_dir = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id added_at", ("1", noon), ("1", just_before), ("2", noon)
        ),
        decisions=make_records(
            DECISION_COLUMNS,
            (5, "1", noon, "approve", "system"),
            pending_decision,
            pending_decision,
            (9, "1", just_after, "decline", "system"),
        ),
    )
    assert collect_sorted_rows(
        monitoring.decision_at_flag_time(spark, input_dir),
        "row_no earlier_decisions decision",
    ) == [
        (2, 2, "pending"),
        (3, 0, None),
        (4, 0, None),
    ]


def test_overturns_compare_earliest_and_latest_decisions(spark, make_tables):
    input_dir = make_tables(
        payments=make_records("payment_id", ("1",), ("2",), ("3",), ("4",)),
        payment_labels=make_records("payment_id is_fraud", ("1", True), ("1", True)),
        decisions=make_records(
            DECISION_COLUMNS,
            (9, "1", "2024-01-10 12:00:00", "approve", "system"),
            (1, "1", "2024-01-10 12:00:05", "decline", "analyst"),
            (2, "2", "2024-01-10 12:00:00", "approve", "system"),
            (3, "2", "2024-01-10 12:00:00", "decline", "analyst"),
            (4, "3", "2024-01-10 12:00:00", None, None),
            (5, "4", None, "approve", "system"),
            (6, "org-1", "2024-01-10 12:00:00", "approve", "system"),
        ),
    )
    assert collect_sorted_rows(monitoring.decision_overturns(spark, input_dir)) == [
        ("system", "approve", "decline", 2, 1, 2.5),
        ("unknown", "unknown", "unknown", 1, 0, 0.0),
    ]


def test_date_filter_is_added_when_alert_has_no_replaceable_filter(spark, make_tables):
    alert_nodes = make_alert_nodes(
        {
            "New Payee": (
                "and",
                ("dm.created_at", "LAST_DAYS", 3),
                ("p.amount", ">", 5),
            ),
            "New Payer": ("and", ("o.created_at", "LAST_DAYS", 3)),
        }
    )
    mature_df = replay.timeframe_audit(
        spark, make_tables(alert_conditions=alert_nodes)
    ).where("timeframe = 'mature_90_30'")
    assert collect_sorted_rows(
        mature_df, "alert_name field action lower_bound upper_bound"
    ) == [
        (
            "New Payee",
            "dm.created_at",
            "replaced",
            parse_utc("2023-11-02"),
            parse_utc("2024-01-01"),
        ),
        ("New Payer", "o.created_at", "kept", None, None),
        (
            "New Payer",
            "p.created_at",
            "added",
            parse_utc("2023-11-02"),
            parse_utc("2024-01-01"),
        ),
    ]


def test_sole_blocker_count_excludes_alerts_missing_other_features(spark, make_tables):
    memo = ("p.memo", "=", "x")
    status = ("p.status", "=", "x")
    partner = ("p.partner_name", "=", "x")
    input_dir = make_tables(
        alert_conditions=make_alert_nodes(
            {"b": ("and", memo, memo, status), "C": ("and", memo, partner)}
        ),
        feature_catalog=make_records(
            FEATURE_COLUMNS,
            ("p", "memo", None, "text", "missing", "planned"),
            ("p", "status", None, "text", "skipped", None),
        ),
    )
    assert collect_sorted_rows(conversion.missing_features(spark, input_dir)) == [
        ("p.memo", 3, ["C", "b"], 1, True, "planned"),
        ("p.partner_name", 1, ["C"], 0, False, None),
    ]


def test_each_matching_organization_rule_aggregates_all_organization_payments(
    spark, make_tables
):
    ssn_condition = {"all": [make_leaf("tax_id_type", "equal", "SSN")]}
    input_dir = make_tables(
        feature_catalog=make_records(
            FEATURE_COLUMNS, ("o", "tax_id_type", "tax_id_type", "text", "mapped", None)
        ),
        decision_rules=[
            make_rule(1, ssn_condition, "organization", priority=5, decision="block"),
            make_rule(2, ssn_condition, "organization", priority=9, decision="reject"),
            make_rule(
                3, {**ssn_condition, "not": True}, "organization", decision="accept"
            ),
        ],
        organizations=make_records(
            "org_id tax_id_type", (1, "SSN"), (2, "EIN"), (3, None)
        ),
        payments=make_records(
            "payment_id org_id amount", ("1", 1, 7), ("2", 1, None), ("3", 3, 9)
        ),
    )
    assert collect_sorted_rows(
        rules.organization_rule_matches(spark, input_dir),
        "org_id rule_id payments payment_amount",
    ) == [
        (1, 1, 2, 7),
        (1, 2, 2, 7),
        (2, 3, 0, 0),
    ]
