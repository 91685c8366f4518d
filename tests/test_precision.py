"""Tests for intake and precision on a small review sheet with hand-computed results."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from alertworth.plans import history, intake, precision
from alertworth.settings import DEFAULTS
from tests.support import make_records, collect_sorted_rows, make_sheet_rows, parse_utc

SHEET_ROWS = make_sheet_rows(
    "payment_id alert_codes alert_url added_at reviewed risk_status_enum",
    ("p1", "A", "u1", "2024-01-30 02:00:00", "Yes", "Good Payment"),
    (" p2 ", "A, B", "u2", "2024-01-30 01:59:59", "Yes", "Bad Payment"),
    ("p3", "B,,B", "u3", "2024-01-25 00:00:00", "Maybe", "BAD PAYMENT"),
    ("p4", "A", "u4", "2024-01-30 12:00:00", " NO ", "Bad Payment"),
    ("p5", "C", None, "2024-01-30 12:00:00", None, "Bad Payment"),
    ("p6", "A", None, "2024-01-01 02:00:00", "Yes", "bad payment"),
    ("p7", "D", "u5", "2024-01-01 01:59:59", "Yes", "Bad Payment"),
    (None, "A", "u6", "2024-01-30 12:00:00", "Yes", "Good Payment"),
    ("p8", "A", None, "soon", "Yes", "Good Payment"),
    ("p9", "B", None, "2024-02-05 00:00:00", "Yes", "Escalated"),
)
LABELS = make_records("payment_id is_fraud", ("p1", True), ("p2", False), ("p6", None))


@pytest.fixture
def tables(make_tables) -> str:
    return make_tables(review_sheet=SHEET_ROWS, payment_labels=LABELS)


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_report_is_written_shortest_window_first(spark, tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "alertworth")
    precision.precision_report(spark, tables, str(tmp_path))
    assert read_output_lines(tmp_path / "precision") == [
        "time_window,alert,total_payments,fraud_payments,precision_pct",
        *(
            "1d,A,1,1,100.0",
            "1d,B,1,0,0.0",
            "3d,A,2,2,100.0",
            "3d,B,2,1,50.0",
            "1w,A,2,2,100.0",
            "1w,B,4,1,25.0",
        ),
        *("2w,A,2,2,100.0", "2w,B,4,1,25.0", "1m,A,3,3,100.0", "1m,B,4,1,25.0"),
    ]
    assert "7 rows, of which 5 remain" in caplog.text
    assert "'B' qualifies with 50.00% in window 3d" in caplog.text


def test_alert_links_use_all_rows_and_prefer_single_alert_rows(spark, tables):
    assert collect_sorted_rows(intake.alert_links(spark, tables)) == [
        ("A", "u6", True),
        ("B", "u2", False),
        ("D", "u5", True),
    ]


def test_ingest_funnel_accounts_for_every_row(spark, tables):
    assert collect_sorted_rows(intake.ingest_funnel(spark, tables)) == [
        (10, 1, 1, 1, 7, 3, 1, 2, 1)
    ]


def test_empty_queue_overwrites_previous_output(spark, tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "alertworth")
    assert intake.review_queue(spark, tables, str(tmp_path)).count() == 7
    assert read_output_lines(tmp_path / "alert_names") == [
        f'{{"alert_name":"{name}"}}' for name in "ABC"
    ]
    assert "Kept 7 of 10 sheet rows; 1 have no id" in caplog.text

    next_year_settings = replace(DEFAULTS, as_of=parse_utc("2025-01-31"))
    assert (
        intake.review_queue(spark, tables, str(tmp_path), next_year_settings).count()
        == 0
    )
    assert read_output_lines(tmp_path / "alert_names") == []


def test_label_lookup_uses_stored_queue_on_resume(spark, tables, tmp_path):
    intake.review_queue(spark, tables, str(tmp_path), replace(DEFAULTS, scope_days=1))
    flags_df = intake.label_lookup(spark, tables, str(tmp_path), resume=True)
    assert collect_sorted_rows(flags_df) == [
        ("p1", True, False, True),
        *[(payment_id, False, False, False) for payment_id in ("p4", "p5", "p9")],
    ]
    assert (
        read_output_lines(tmp_path / "queue_labels")[0] == "payment_id,is_fraud,is_bad"
    )


def test_backfill_overwrites_only_requested_dates_even_when_empty(
    spark, tables, make_tables, tmp_path
):
    before = collect_sorted_rows(
        history.precision_backfill(spark, tables, str(tmp_path))
    )
    day = date(2024, 1, 30)
    after = collect_sorted_rows(
        history.precision_backfill(
            spark, make_tables(), str(tmp_path), first_date=day, last_date=day
        )
    )
    assert after == [row for row in before if row[0] != day] != before
