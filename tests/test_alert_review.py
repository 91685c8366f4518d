"""Hand-computed test cases for the alert review jobs: saved SQL, escalation history, ablation and feature drift."""

import math
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from alertworth.operators import alerts, decisions, gate_history
from alertworth.plans import history, layout, monitoring, saved_sql, stages, tuning
from alertworth.plans.shared import Replay
from alertworth.settings import DEFAULTS, Settings, Timeframe
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.scratch import get_shared_folder
from alertworth.sources.tables import Tables
from tests.support import (
    make_alert_nodes,
    get_executed_plan,
    make_records,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)


def make_approved_payment_tables(*payments: tuple) -> dict[str, list[dict]]:
    """Build tables of approved, labelled payments dated 20 January from (id, amount, delivery type, is_fraud) tuples."""
    return {
        "payments": make_records(
            "payment_id amount delivery_type created_at",
            *[(*p[:3], "2024-01-20") for p in payments],
        ),
        "decisions": make_records(
            "entity_id source decision",
            *[(p[0], "system", "approve") for p in payments],
        ),
        "payment_labels": make_records(
            "payment_id amount is_fraud", *[(*p[:2], p[3]) for p in payments]
        ),
    }


def make_saved_queries(**sql_by_name: str) -> list[dict]:
    return [
        {"url": f"u/{name}", "name": name, "sql_text": sql_text}
        for name, sql_text in sql_by_name.items()
    ]


THREE_PAYMENT_TABLES = make_approved_payment_tables(
    ("1", 700, "ach", True), ("2", 700, "card", False), ("3", 5, "ach", False)
)
DATE_RANGE_QUERY = (
    "SELECT payment_id FROM payments WHERE created_at BETWEEN :start_at AND :end_at"
)


def test_alert_without_conditions_escalates_using_saved_sql(
    spark, make_tables, tmp_path, caplog
):
    caplog.set_level("INFO", "alertworth")
    tables = make_tables(
        **THREE_PAYMENT_TABLES,
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at reviewed",
            ("1", "Large, Typo, Unsaved", "2024-01-30", "Yes"),
            ("3", "Imprecise", "2024-01-30", "Yes"),
        ),
        saved_queries=make_saved_queries(
            Large=f"{DATE_RANGE_QUERY} AND amount > 100; /* end */",
            Typo="SELEKT 1",
            Imprecise=DATE_RANGE_QUERY,
        ),
    )
    results_df = saved_sql.saved_sql_escalation(spark, tables, str(tmp_path))
    assert [
        (*row[:-1], bool(row[-1]))
        for row in collect_sorted_rows(results_df.drop("url"))
    ] == [
        ("Large", "last_2w", "ok", 2, 1, 50.0, 700.0, 4, 1500.0, True, True, False),
        ("Large", "mature_90_30", "ok", 0, 0, 0.0, 0.0, 0, 0.0, False, True, False),
        ("Typo", "last_2w", "failed", 0, 0, 0.0, 0.0, 0, 0.0, False, False, True),
        ("Typo", "mature_90_30", "failed", 0, 0, 0.0, 0.0, 0, 0.0, False, False, True),
    ]
    assert "2 saved query jobs succeeded and 2 failed" in caplog.text
    report = (tmp_path / layout.SAVED_SQL_REPORT).read_text()
    assert (
        "amount > 100" in report
        and "| 1w | 1 | 1 | 100.0% |" in report
        and "Typo" not in report
    )


@pytest.mark.parametrize(
    ("text", "reported"),
    [
        (DATE_RANGE_QUERY, "Recommended alert: Any"),
        (None, "No alert met the escalation threshold"),
    ],
)
def test_escalation_report_does_not_recompute_joins(
    spark, make_tables, tmp_path, monkeypatch, text, reported
):
    tables = make_tables(
        **THREE_PAYMENT_TABLES,
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at reviewed",
            ("1", "Any", "2024-01-30", "Yes"),
        ),
        saved_queries=make_saved_queries(Any=text),
    )
    bodies_spy = Mock(wraps=stages.bodies)
    monkeypatch.setattr(stages, "bodies", bodies_spy)
    saved_sql.saved_sql_escalation(spark, tables, str(tmp_path))
    assert reported in (tmp_path / layout.SAVED_SQL_REPORT).read_text()
    (sections_df,) = bodies_spy.call_args.args
    assert "Join" not in get_executed_plan(sections_df)


def test_sql_and_conditions_are_compared_per_payment(spark, make_tables, tmp_path):
    large_tree = ("and", ("p.amount", ">", 100))
    broken_tree = ("and", ("p.gone", "=", 1))
    ach_query = f"{DATE_RANGE_QUERY} AND delivery_type = 'ach'"
    tables = make_tables(
        **THREE_PAYMENT_TABLES,
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at",
            ("1", "Drifted, Typo, Broken", "2024-01-30"),
        ),
        alert_conditions=make_alert_nodes(
            {
                "Drifted": large_tree,
                "Typo": broken_tree,
                "Broken": broken_tree,
                "Unseen": large_tree,
            }
        ),
        saved_queries=make_saved_queries(
            Drifted=f"{ach_query} UNION ALL {ach_query} UNION ALL SELECT NULL",
            Typo="?",
            Broken=ach_query,
            Unseen=ach_query,
        ),
    )
    results = collect_sorted_rows(
        saved_sql.saved_sql_agreement(spark, tables, str(tmp_path))
    )
    null_counts = [None] * 5
    assert results[::2] == [
        ("Broken", "last_2w", "tree_broken", *null_counts),
        ("Drifted", "last_2w", "differs", 1, 1, 1, 0, 0),
        ("Typo", "last_2w", "sql_failed", *null_counts),
        ("Unseen", "last_2w", "no_sql", *null_counts),
    ]
    assert results[3] == ("Drifted", "mature_90_30", "agrees", 0, 0, 0, 0, 0)
    disagreements_df = RunFolder(spark, str(tmp_path)).read(layout.DISAGREEMENTS)
    assert collect_sorted_rows(disagreements_df, "alert_name payment_id side") == [
        ("Drifted", "2", "tree"),
        ("Drifted", "3", "sql"),
    ]


def test_payments_flagged_by_both_sql_and_tree_are_counted_but_not_stored(
    spark, make_tables, tmp_path
):
    large_tree = ("and", ("p.amount", ">", 100))
    any_amount_tree = ("and", ("p.amount", ">", 0))
    large_query = f"{DATE_RANGE_QUERY} AND amount > 100"
    tables = make_tables(
        **THREE_PAYMENT_TABLES,
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at alert_url",
            ("1", "Same, Wider", "2024-01-30", "u/Same"),
            ("1", "Nulls", "2024-01-30", None),
        ),
        alert_conditions=make_alert_nodes(
            {"Same": large_tree, "Wider": any_amount_tree, "Nulls": large_tree}
        ),
        saved_queries=make_saved_queries(
            Same=f"{large_query} UNION ALL {large_query} UNION ALL SELECT NULL",
            Nulls="SELECT NULL AS payment_id",
        ),
    )
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(scratch_dir.rglob("*.parquet"))
    results = collect_sorted_rows(
        saved_sql.saved_sql_agreement(spark, tables, str(tmp_path))
    )
    assert results[::2] == [
        ("Nulls", "last_2w", "differs", 0, 0, 2, 0, 1),
        ("Same", "last_2w", "agrees", 2, 0, 0, 0, 0),
        ("Wider", "last_2w", "differs", 2, 0, 1, 0, 0),
    ]
    assert {row[2:] for row in results[1::2]} == {("agrees", 0, 0, 0, 0, 0)}
    new_files = {
        *scratch_dir.rglob("*.parquet"),
        *tmp_path.rglob("*.parquet"),
    } - existing_files
    assert [
        row["side"]
        for file in new_files
        for row in pq.read_table(file).to_pylist()
        if "side" in row
    ] == ["tree"] * 3


def test_escalation_history_uses_point_in_time_data(spark, make_tables, tmp_path):
    tables = make_tables(
        alert_conditions=make_alert_nodes({"Any": ("and", ("p.amount", ">", 0))}),
        review_sheet=make_sheet_rows(
            "payment_id alert_codes added_at reviewed",
            ("1", "Any", "2024-01-12 03:00", "Yes"),
        ),
        payments=make_records(
            "payment_id amount created_at",
            ("1", 10, "2024-01-10"),
            ("2", 10, "2024-01-13 02:00:01"),
        ),
        decisions=make_records(
            "entity_id source decision created_at synced_at",
            ("1", "system", "approve", "2024-01-10 12:00", "2024-01-10 12:00"),
            ("1", "system", "decline", "2024-01-10 11:00", "2024-01-16 02:00"),
            ("2", "system", "approve", None, None),
        ),
        payment_labels=make_records(
            "payment_id is_fraud labeled_at",
            ("1", True, "2024-01-12 02:00"),
            ("2", False, None),
        ),
    )
    history.escalation_history(
        spark,
        tables,
        str(tmp_path),
        first_date=date(2024, 1, 11),
        last_date=date(2024, 1, 15),
    )
    history_df = history.escalation_history(
        spark,
        tables,
        str(tmp_path),
        first_date=date(2024, 1, 15),
        last_date=date(2024, 1, 16),
    )
    columns = "run_date manual_review_load passes_threshold qualified escalated streak"
    assert [
        (run_date.day, *rest)
        for run_date, *rest in collect_sorted_rows(
            history_df.where("timeframe = 'last_2w'"), columns
        )
    ] == [
        (11, 0, False, False, False, 0),
        (12, 1, True, False, False, 0),
        (13, 1, True, True, True, 1),
        (15, 2, True, True, True, 2),
        (16, 1, False, True, False, 0),
    ]
    assert (
        "Any escalated on 2 of 5 run dates"
        in (tmp_path / layout.HISTORY_REPORT).read_text()
    )


def test_payment_rows_are_not_duplicated_per_run_date(spark, make_tables):
    alert_nodes = make_alert_nodes({"Any": ("and", ("p.amount", ">", 0))})
    tables = Tables(
        spark,
        make_tables(
            **make_approved_payment_tables(("1", 10, "ach", True)),
            alert_conditions=alert_nodes,
        ),
    )
    replay = Replay(tables, DEFAULTS)
    run_dates = gate_history.scheduled_dates(date(2024, 1, 1), date(2024, 4, 30))
    flagged_df = alerts.replay_on_dates(replay.wide, replay.book, run_dates, DEFAULTS)
    coded_decisions_df = decisions.attach_codes(
        tables["decisions"], tables["decision_codes"]
    )
    outcomes_df = gate_history.get_point_in_time_outcomes(
        flagged_df, coded_decisions_df, tables["payment_labels"], run_dates, DEFAULTS
    )
    assert flagged_df.count() == 2
    assert collect_sorted_rows(outcomes_df, "timeframe since until label_rows") == [
        ("last_2w", date(2024, 1, 20), date(2024, 2, 4), 1),
        ("mature_90_30", date(2024, 2, 19), date(2024, 4, 20), 1),
    ]


def test_run_date_intervals_match_daily_replay(spark, make_tables):
    settings = Settings(
        recent=Timeframe("recent", "Recent", 2),
        mature=Timeframe("mature", "Mature", 4, 2),
    )
    boundary_offsets = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (0, 2, 12)
        for micros in (-1, 0, 1)
    ]
    timestamps = [
        None,
        *(
            parse_utc("2024-01-06") + timedelta(days=days) + offset
            for days in range(11)
            for offset in boundary_offsets
        ),
    ]
    payments = [
        (str(i), i * 7 % 100, i * 13 % 100, timestamp, timestamps[i * 31 % 100])
        for i, timestamp in enumerate(timestamps)
    ]
    input_dir = make_tables(
        payments=make_records(
            "payment_id org_id delivery_method_id created_at scheduled_at", *payments
        ),
        organizations=make_records("org_id reviewed_at", *enumerate(timestamps)),
        delivery_methods=make_records(
            "delivery_method_id created_at", *enumerate(reversed(timestamps))
        ),
        alert_conditions=make_alert_nodes(
            {
                "Either": (
                    "or",
                    ("p.created_at", "LAST_DAYS", 1),
                    ("not", ("p.scheduled_at", "LAST_DAYS", 1)),
                ),
                "New payee": ("and", ("dm.created_at", "LAST_DAYS", 1)),
                "Reviewed": (
                    "or",
                    ("o.reviewed_at", "LAST_DAYS", 3),
                    ("o.reviewed_at", "LAST_DAYS", None),
                ),
            }
        ),
    )
    replay = Replay(Tables(spark, input_dir), settings)
    run_dates = gate_history.scheduled_dates(date(2024, 1, 11), date(2024, 1, 15))
    intervals = collect_sorted_rows(
        alerts.replay_on_dates(replay.wide, replay.book, run_dates, settings)
    )
    assert {name for *_, names in intervals for name in names} == {
        "Either",
        "New payee",
        "Reviewed",
    }
    for run_date in run_dates:
        run_settings = replace(settings, as_of=parse_utc(f"{run_date} 02:00"))
        as_of_df = replay.wide.where(
            replay.wide.p_created_at.isNull()
            | (replay.wide.p_created_at <= run_settings.as_of)
        )
        active_hits = sorted(
            tuple(hit) for since, until, *hit in intervals if since <= run_date < until
        )
        assert active_hits == collect_sorted_rows(
            alerts.replay_alerts(as_of_df, replay.book, run_settings)
        )


def test_condition_ablation_prunes_empty_groups(spark, make_tables):
    not_card = ("not", ("or", ("p.delivery_type", "=", "card")))
    small_payments = [(f"3{i}", 5, "ach", False) for i in range(19)]
    tables = make_tables(
        **make_approved_payment_tables(
            ("1", 700, "ach", True), ("2", 700, "card", False), *small_payments
        ),
        alert_conditions=make_alert_nodes(
            {
                "Both": (
                    "and",
                    ("p.created_at", "LAST_DAYS", 1),
                    ("p.amount", ">", 100),
                    not_card,
                ),
                "Never": ("and", ("p.amount", "<", 0)),
                "Broken": ("and", ("p.gone", "=", 1)),
            }
        ),
        feature_catalog=make_records(
            "table_alias column_name fact status", ("p", "amount", "a", "mapped")
        ),
    )
    recent_df = (
        tuning.condition_ablation(spark, tables)
        .where("timeframe = 'last_2w'")
        .drop("timeframe")
    )
    assert collect_sorted_rows(recent_df) == [
        (3, "Both", "p.amount", "mapped", 20, 1, 5.0, 700.0, 19, 0, False, True),
        (
            5,
            "Both",
            "p.delivery_type",
            "unmapped",
            2,
            1,
            50.0,
            700.0,
            1,
            0,
            True,
            False,
        ),
        (7, "Never", "p.amount", "mapped", 21, 1, 4.76, 700.0, 21, 1, False, False),
    ]


def test_drift_bins_by_mature_deciles_and_frequent_values(spark, make_tables):
    delivery_types = {1: "rare", 2: "usual", 3: "usual"}
    mature_rows = [
        (amount, delivery_types.get(amount, "ach"), "2024-01-01")
        for amount in range(1, 201)
    ]
    recent_rows = [(20, "rare", "2024-01-17"), (20.01, "new", "2024-01-20")]
    recent_rows += [(999, "ach", "2024-01-20"), (None, "ach", "2024-02-02")]
    payments = [
        (str(i), *row)
        for i, row in enumerate(
            [*mature_rows, *recent_rows, (1, "between", "2024-01-16")]
        )
    ]
    tables = make_tables(
        payments=make_records("payment_id amount delivery_type created_at", *payments),
        feature_catalog=make_records(
            "table_alias column_name value_type status",
            ("p", "amount", "number", "mapped"),
            ("p", "delivery_type", "text", "mapped"),
            ("p", "memo", "text", "missing"),
            ("p", "tags", "list", "mapped"),
        ),
    )

    def approx_psi(bins: list[tuple[int, int]]):
        proportions = [
            (
                (mature + 0.5) / (200 + len(bins) / 2),
                (recent + 0.5) / (4 + len(bins) / 2),
            )
            for mature, recent in bins
        ]
        return pytest.approx(
            sum(
                (recent - mature) * math.log(recent / mature)
                for mature, recent in proportions
            )
        )

    assert collect_sorted_rows(monitoring.fact_drift(spark, tables)) == [
        (
            "p.amount",
            200,
            4,
            0,
            1,
            11,
            approx_psi([(20, 1)] * 3 + [(20, 0)] * 7 + [(0, 1)]),
        ),
        ("p.delivery_type", 200, 4, 0, 0, 3, approx_psi([(197, 2), (2, 0), (1, 2)])),
    ]
