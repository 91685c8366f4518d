"""Boundary tests for the behavioural alerts and their streaming jobs, with hand-computed expected results."""

from alertworth.plans import signals
from alertworth.streaming import replays
from tests.support import (
    make_alert_nodes,
    make_leaf,
    make_records,
    collect_sorted_rows,
    make_rule,
    make_sheet_rows,
    parse_utc,
)


def test_payer_is_idle_after_exactly_45_days(spark, make_tables):
    payments = make_records(
        "payment_id org_id created_at",
        ("a", 1, "2023-09-01 12:00"),
        ("b", 1, "2023-10-16 12:00"),
        ("c", 1, "2023-10-16 12:00"),
        ("d", 2, "2023-09-01 12:00"),
        ("e", 2, "2023-10-16 11:59:59.999999"),
    )
    idle_df = signals.idle_org_alert(spark, make_tables(payments=payments))
    assert collect_sorted_rows(idle_df, "payment_id idle_days") == [
        ("b", 45),
        ("c", 45),
    ]


def test_volume_spike_requires_5x_baseline_and_3_active_days_in_last_30(
    spark, make_tables
):
    payers = {1: ("2023-09-01", 50), 2: ("2023-09-01", 49.99), 3: ("2023-08-31", 50)}
    payments = [
        (f"{org_id} {day}", org_id, amount, day)
        for org_id, (first_day, spike_amount) in payers.items()
        for day, amount in (
            (first_day, 10),
            ("2023-09-10", 10),
            ("2023-09-30", 10),
            ("2023-10-01", spike_amount),
        )
    ]
    tables = make_tables(
        payments=make_records("payment_id org_id amount created_at", *payments)
    )
    assert collect_sorted_rows(
        signals.volume_spike_alert(spark, tables), "org_id prior_days prior_amount"
    ) == [(1, 3, 30)]


def test_domain_is_new_for_less_than_7_days(spark, make_tables):
    tables = make_tables(
        delivery_methods=make_records(
            "delivery_method_id contact_email created_at",
            (1, "a@New.test ", "2024-01-03"),
            (2, "b@new.test", "2024-01-01"),
        ),
        payments=make_records(
            "payment_id delivery_method_id created_at",
            ("before", 1, "2023-12-31 23:59"),
            ("first", 1, "2024-01-01"),
            ("last", 1, "2024-01-07 23:59:59"),
            ("after", 1, "2024-01-08"),
        ),
    )
    flagged_df = signals.unseen_domain_alert(spark, tables)
    assert collect_sorted_rows(flagged_df, "payment_id domain") == [
        ("first", "new.test"),
        ("last", "new.test"),
    ]


def test_linked_account_is_flagged_only_after_fraud_is_labeled(spark, make_tables):
    tables = make_tables(
        delivery_methods=make_records(
            "delivery_method_id account_ref", (1, "x"), (2, "x")
        ),
        payments=make_records(
            "payment_id delivery_method_id created_at",
            ("fraud", 1, "2024-01-09"),
            ("same instant", 2, "2024-01-05"),
            ("later", 2, "2024-01-05 00:00:01"),
        ),
        payment_labels=make_records(
            "payment_id is_fraud labeled_at", *[("fraud", True, "2024-01-05")] * 2
        ),
    )
    assert collect_sorted_rows(signals.linked_account_alert(spark, tables)) == [
        ("later", "x", 1, parse_utc("2024-01-05"), False)
    ]


def test_takeover_hits_are_deduplicated_per_payer_by_max_numeric_payment_id(
    spark, make_tables
):
    scores = {"9999": 0.9, "10000": 0.8, "10001": 0.79}
    tables = make_tables(
        payments=make_records(
            "payment_id org_id created_at",
            *[(payment_id, 1, "2024-01-17") for payment_id in scores],
        ),
        decisions=make_records(
            "entity_id takeover_score synced_at",
            *[(*score, "2024-01-17") for score in scores.items()],
        ),
    )
    assert collect_sorted_rows(signals.takeover_hits_per_org(spark, tables)) == [
        ("last_2w", 1, "10000", 2, 0.9)
    ]


def test_routing_number_risk_uses_payers_from_last_180_days(spark, make_tables):
    tables = make_tables(
        delivery_methods=make_records(
            "delivery_method_id routing_number", (1, "12"), (2, "000000012")
        ),
        payments=make_records(
            "payment_id org_id delivery_method_id created_at",
            ("a", 1, 1, "2023-08-04"),
            ("elsewhere", 1, None, "2024-01-01"),
            ("b", 2, 2, "2024-01-31 02:00"),
            ("too old", 2, 2, "2023-08-03 23:59"),
        ),
        payment_labels=make_records(
            "payment_id is_fraud", ("elsewhere", True), ("too old", True)
        ),
    )
    assert collect_sorted_rows(signals.routing_number_risk(spark, tables)) == [
        ("000000012", 2, 2, 1, 0.5)
    ]


def test_label_confirms_flag_within_14_days_inclusive(spark, make_tables):
    label_timestamps = {
        "1": "2024-01-01",
        "2": "2024-01-15",
        "3": "2024-01-15 00:00:00.000001",
        "4": "2023-12-31 23:59",
    }
    tables = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id added_at",
            *[(payment_id, "2024-01-01") for payment_id in label_timestamps],
        ),
        payment_labels=make_records(
            "payment_id labeled_at is_fraud",
            *[(*label, True) for label in label_timestamps.items()],
        ),
    )
    confirmed_df = replays.stream_fraud_confirmations(spark, tables)
    assert collect_sorted_rows(confirmed_df, "payment_id lead_seconds") == [
        ("1", 0),
        ("2", 14 * 86_400),
    ]


def test_decision_at_exactly_one_hour_meets_deadline(spark, make_tables):
    tables = make_tables(
        payments=make_records(
            "payment_id created_at",
            *[(payment_id, "2024-01-01") for payment_id in "123"],
        ),
        decisions=make_records(
            "entity_id created_at synced_at",
            ("1", "2024-01-01 01:00", "2024-01-20"),
            ("2", "2024-01-01 01:00:01", "2024-01-02"),
        ),
    )
    undecided_df = replays.stream_undecided_payments(spark, tables)
    assert collect_sorted_rows(undecided_df, "payment_id first_decided_at") == [
        ("2", parse_utc("2024-01-01 01:00:01")),
        ("3", None),
    ]


def test_streams_evaluate_alerts_as_of_payment_date_and_rules_by_priority(
    spark, make_tables
):
    amount_over_five = {"all": [make_leaf("amount", "greaterThan", 5)]}
    tables = make_tables(
        payments=make_records(
            "payment_id amount delivery_method_id created_at",
            ("1", 6, 1, "2023-06-03 23:00"),
            ("2", 5, 1, "2023-06-04"),
        ),
        delivery_methods=make_records(
            "delivery_method_id created_at", (1, "2023-06-01")
        ),
        alert_conditions=make_alert_nodes(
            {"New payee": ("and", ("dm.created_at", "LAST_DAYS", 2))}
        ),
        feature_catalog=make_records(
            "table_alias column_name fact status", ("p", "amount", "amount", "mapped")
        ),
        decision_rules=[
            make_rule(1, amount_over_five, priority=None),
            make_rule(2, amount_over_five, decision="declined"),
            make_rule(3, amount_over_five),
        ],
    )
    assert collect_sorted_rows(
        replays.stream_alert_feed(spark, tables), "payment_id alert_codes"
    ) == [("1", "New payee")]
    decisions_df = replays.stream_rule_decisions(spark, tables)
    assert collect_sorted_rows(decisions_df) == [
        ("1", [1, 2, 3], 2, "declined"),
        ("2", [], None, None),
    ]
