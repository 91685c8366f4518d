"""End-to-end tests for the daily run: reporting, failure handling, reruns and chat delivery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from alertworth import Gate
from alertworth.operators import conversion, precision
from alertworth.plans import daily, layout, stages
from alertworth.plans.conversion import rule_candidates
from alertworth.plans.run import STAGES
from alertworth.settings import DEFAULTS
from alertworth.sources.chat import OutboxChannel
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.tables import InputError
from alertworth.streaming import replays
from tests.awkward import CATALOG
from tests.support import (
    make_alert_nodes,
    dicts,
    make_records,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)

SQL = '-- "Large", 100%\r\nSELECT payment_id\nFROM payments'
ALERT_NAMES = ("Large", "Financed", "Broken", "Undefined")

INPUTS = {
    "review_sheet": make_sheet_rows(
        "payment_id alert_codes added_at reviewed",
        ("1", ", ".join([*ALERT_NAMES, "Unsaved"]), "2024-01-20", "Yes"),
        ("2", "Large, Imprecise", "2024-01-29", "Yes"),
    ),
    "saved_queries": [
        {"url": f"u/{name}", "name": name, "sql_text": SQL} for name in ALERT_NAMES
    ],
    "alert_conditions": make_alert_nodes(
        {
            "Large": ("and", ("p.amount", ">", 1000), ("p.status", "<>", "canceled")),
            "Financed": ("and", ("p.is_financed", "=", True)),
            "Broken": ("and", ("p.gone", "=", 1)),
        }
    ),
    "feature_catalog": CATALOG,
    "payments": make_records(
        "payment_id amount status is_financed created_at",
        *[
            (payment_id, 2000, "paid", payment_id == "1", "2024-01-20")
            for payment_id in "123"
        ],
    ),
    "decisions": make_records(
        "entity_id source decision",
        *[(payment_id, "system", "approve") for payment_id in "123"],
    ),
    "payment_labels": make_records(
        "payment_id amount is_fraud",
        *[(payment_id, 2000, payment_id == "1") for payment_id in "123"],
    ),
}


@pytest.fixture
def tables(make_tables) -> str:
    return make_tables(**INPUTS)


def read_report(root: Path) -> str:
    return (root / "20240131" / layout.REPORT).read_bytes().decode()


def read_outbox_text(outbox: Path) -> str:
    return "\n".join(
        json.loads(path.read_text())["text"] for path in outbox.glob("*.json")
    )


def read_stage_rows(spark, root: Path, run_date: str = "20240131") -> dict[str, list]:
    run_folder = RunFolder(spark, f"{root}/{run_date}")
    return {
        stage: collect_sorted_rows(run_folder.read(stage_tables[0]))
        for stage, stage_tables in STAGES.items()
    }


def fail(*_arguments):
    raise RuntimeError("out of order")


def test_run_reports_escalations_and_failures(spark, tables, tmp_path):
    assert collect_sorted_rows(daily.daily_run(spark, tables, str(tmp_path))) == [
        ("20240131", "complete", 6, 5, 4, 1, 1, 2, 2, 1)
    ]

    run_folder = RunFolder(spark, f"{tmp_path}/20240131")
    financed, large = dicts(
        run_folder.read(layout.RECOMMENDATIONS).orderBy("alert_name")
    )
    assert (financed["rule_status"], large["rule_status"], large["sql_text"]) == (
        "skeleton",
        "full",
        SQL,
    )
    assert [tuple(window.values()) for window in large["windows"]] == [
        ("2w", 2, 1, "50.0%"),
        ("1m", 2, 1, "50.0%"),
    ]
    assert [tuple(timeframe.values()) for timeframe in large["timeframes"]] == [
        ("Last 2 weeks", 6, "33.3%", "$4,286", True),
        ("Mature (90→30 days)", 0, "0.0%", "$0", False),
    ]

    sections = collect_sorted_rows(run_folder.read(layout.REPORT_SECTIONS))
    expected_sections = list(enumerate(("summary", "sql", "rule", "notes"), start=1))
    assert [row[:3] for row in sections] == [
        (name, *section)
        for name in ("Financed", "Large")
        for section in expected_sections
    ]
    summary, sql, rule, notes = (body for *_, body in sections[4:])
    assert all(
        text in summary
        for text in (
            "Large",
            "2024-01-31",
            "| 2w | 2 | 1 | 50.0% |",
            "$4,286 | ✅",
            "$0 | ❌",
        )
    )
    assert (
        SQL in sql and large["rule_json"] in rule and "p.status <> 'canceled'" in notes
    )
    assert "p.is_financed = True" in sections[3][3]

    assert "\n\n".join(body for *_, body in sections) in read_report(tmp_path)
    assert "Broken could not be replayed: unknown column p.gone" in read_report(
        tmp_path
    )
    headings = [
        line
        for line in run_folder.read_text(layout.CONVERSION_REPORT).splitlines()
        if line.startswith(("## ", "- `"))
    ]
    assert headings == [
        "## 1. Large",
        "## 2. Financed",
        "## Missing features",
        "- `p.gone`, needed by Broken",
        "- `p.is_financed`, needed by Financed",
    ]
    assert run_folder.read(layout.TIMEFRAME_AUDIT).count() == 6


def test_rerun_overwrites_only_its_own_run_date(spark, tables, make_tables, tmp_path):
    daily.daily_run(
        spark,
        tables,
        str(tmp_path),
        replace(DEFAULTS, as_of=parse_utc("2024-01-30 02:00")),
    )
    daily.daily_run(spark, tables, str(tmp_path))
    previous_day_rows = read_stage_rows(spark, tmp_path, "20240130")

    assert collect_sorted_rows(
        daily.daily_run(spark, make_tables(), str(tmp_path))
    ) == [("20240131", "no_payments", *[0] * 8)]
    assert not any(read_stage_rows(spark, tmp_path).values())
    assert not list(tmp_path.glob("20240131/rule_documents/*/*.json"))
    assert "No reviewed payments are in scope" in read_report(tmp_path)
    assert read_stage_rows(spark, tmp_path, "20240130") == previous_day_rows and all(
        previous_day_rows.values()
    )


def test_run_without_escalations_reports_nothing_escalated(spark, tables, tmp_path):
    strict_settings = replace(DEFAULTS, gate=Gate(max_load=1))
    assert (
        daily.daily_run(spark, tables, str(tmp_path), strict_settings).first().status
        == "nothing_escalated"
    )
    ((name, position, section, body),) = read_stage_rows(spark, tmp_path)["report"]
    assert (name, position, section) == ("", 1, "none") and "2024-01-31" in body


def test_run_reads_first_decisions_from_streaming_output(
    spark, tables, make_tables, tmp_path
):
    tables_without_decisions = make_tables(**{**INPUTS, "decisions": []})
    with pytest.raises(InputError, match="no first decisions"):
        daily.daily_run(
            spark, tables_without_decisions, first_decisions_dir=str(tmp_path)
        )
    replays.stream_first_decisions(spark, tables, str(tmp_path))
    assert (
        daily.daily_run(
            spark, tables_without_decisions, first_decisions_dir=str(tmp_path)
        )
        .first()
        .alerts_escalated
        == 2
    )


def test_inputs_are_validated_before_writing_output(spark, tmp_path):
    with pytest.raises(InputError, match="review_sheet cannot be read"):
        daily.daily_run(spark, str(tmp_path), str(tmp_path / "runs"))
    assert not (tmp_path / "runs").exists()


def test_precision_failure_writes_notice_and_aborts_run(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(precision, "alert_precision", fail)
    with pytest.raises(RuntimeError):
        daily.daily_run(spark, tables, str(tmp_path))
    assert "failed at the precision stage" in read_report(tmp_path)
    assert not (tmp_path / "20240131" / layout.INCREMENTAL_VALUE.name).exists()


def test_failed_rerun_marks_summary_failed_and_removes_stale_rules(
    spark, tables, tmp_path, monkeypatch
):
    daily.daily_run(spark, tables, str(tmp_path))
    monkeypatch.setattr(precision, "alert_precision", fail)
    with pytest.raises(RuntimeError):
        daily.daily_run(spark, tables, str(tmp_path))
    summary_df = RunFolder(spark, f"{tmp_path}/20240131").read(layout.RUN_SUMMARY)
    assert collect_sorted_rows(summary_df, "status alerts_escalated") == [
        ("failed", None)
    ]
    assert not list(tmp_path.glob("20240131/rule_documents/*/*.json"))


def test_notices_list_alerts_per_stage_and_failed_deliveries(spark, tables, tmp_path):
    class PartiallyFailingOutbox(OutboxChannel):
        def post(self, message):
            if "Recommended alert: Financed" in message.text:
                raise ConnectionError("rate limited")
            return super().post(message)

    notices_df = daily.run_notices(
        spark,
        tables,
        str(tmp_path),
        channel=PartiallyFailingOutbox(f"{tmp_path}/posted"),
    )
    assert dict(collect_sorted_rows(notices_df, "kind alerts")) == {
        "evaluated": sorted([*ALERT_NAMES, "Unsaved", "Imprecise"]),
        "qualified": sorted([*ALERT_NAMES, "Unsaved"]),
        "not_fetched": ["Unsaved"],
        "alert_failed": ["Broken"],
        "alert_skipped": ["Undefined"],
        "escalated": ["Financed", "Large"],
        "sent": ["Large"],
        "send_failed": ["Financed"],
    }
    assert "Run of 2024-01-31. Threads sent: 1 (Large)." in read_outbox_text(
        tmp_path / "posted"
    )
    assert "Alerts evaluated: 6. Qualified: 5. Escalated: 2." in read_report(tmp_path)


def test_empty_input_and_failed_run_post_notices_to_channel(
    spark, empty_dir, tmp_path, monkeypatch
):
    assert collect_sorted_rows(
        daily.run_notices(spark, empty_dir, f"{tmp_path}/a"), "kind alerts"
    ) == [("no_payments", [])]
    assert "No payments are in scope" in read_outbox_text(
        tmp_path / "a/20240131/outbox"
    )

    monkeypatch.setattr(precision, "alert_precision", fail)
    assert collect_sorted_rows(
        daily.run_notices(spark, empty_dir, f"{tmp_path}/b"), "kind"
    ) == [("precision_failed",)]
    with pytest.raises(RuntimeError):
        daily.chat_delivery(spark, empty_dir, f"{tmp_path}/c")
    assert all(
        "Precision could not" in read_outbox_text(tmp_path / run / "20240131/outbox")
        for run in "bc"
    )


def test_failed_conversion_is_reported_and_retried_on_resume(
    spark, tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(conversion, "rule_candidates", fail)
        summary = daily.daily_run(spark, tables, str(tmp_path)).first()
        with pytest.raises(RuntimeError):
            rule_candidates(spark, tables)
    assert (summary.status, summary.alerts_escalated, summary.rules_written) == (
        "complete",
        2,
        0,
    )
    assert {row[2] for row in read_stage_rows(spark, tmp_path)["report"]} == {
        "summary",
        "sql",
    }
    assert "Rule conversion failed" in read_report(tmp_path)

    resumed_df = daily.daily_run_resume(spark, tables, str(tmp_path))
    assert collect_sorted_rows(resumed_df.where("NOT reused"), "stage row_count") == [
        ("report", 8),
        ("rule_candidates", 2),
    ]


def test_empty_catalog_produces_skeleton_rules(spark, make_tables):
    recommendations_df = daily.recommendations(
        spark, make_tables(**{**INPUTS, "feature_catalog": []})
    )
    assert [
        (status, json.loads(rule)["conditions"])
        for status, rule in collect_sorted_rows(
            recommendations_df, "rule_status rule_json"
        )
    ] == [("skeleton", {"all": []})] * 2


def test_resume_reuses_completed_stages_and_overwrites_partial_output(
    spark, tables, tmp_path, monkeypatch
):
    complete_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    daily.daily_run(spark, tables, str(complete_dir))
    run_folder = daily.open_run(spark, tables, str(interrupted_dir), DEFAULTS).through(
        "alert_queries"
    )
    # Simulate a partially written file next to a stale _SUCCESS marker from an earlier run.
    run_folder.write_text(
        "incremental_value/part-0.csv", "alert_name,timeframe\nLarge,la"
    )
    run_folder.write_text("incremental_value/_SUCCESS", "")

    monkeypatch.setattr(precision, "alert_precision", fail)
    resumed_df = daily.daily_run_resume(spark, tables, str(interrupted_dir))
    assert collect_sorted_rows(resumed_df.where("reused"), "stage") == [
        ("alert_queries",),
        ("precision",),
    ]
    assert read_stage_rows(spark, interrupted_dir) == read_stage_rows(
        spark, complete_dir
    )


def test_stages_are_not_reused_with_changed_settings_or_corrupt_progress_file(
    spark, tables, tmp_path
):
    def resume_and_get_reused_stages(settings) -> list[str]:
        run = daily.open_run(spark, tables, str(tmp_path), settings)
        run.through("precision", resume=True)
        return run.reused

    assert (
        resume_and_get_reused_stages(DEFAULTS),
        resume_and_get_reused_stages(DEFAULTS),
    ) == ([], ["precision"])
    RunFolder(spark, f"{tmp_path}/20240131").write_text(layout.PROGRESS, '{"comp')
    assert (
        resume_and_get_reused_stages(DEFAULTS),
        resume_and_get_reused_stages(replace(DEFAULTS, scope_days=7)),
    ) == ([], [])


def test_recommendations_handle_missing_rule_output(spark, tables):
    run_folder = daily.open_run(spark, tables, None, DEFAULTS).through(
        "incremental_value"
    )
    stages.store_recommendations(run_folder, DEFAULTS)
    rows = collect_sorted_rows(
        run_folder.read(layout.RECOMMENDATIONS), "alert_name rule_status rule_json"
    )
    assert rows == [("Financed", None, None), ("Large", None, None)]


def test_delivery_continues_after_failures_and_retries_only_unsent_messages(
    spark, tables, tmp_path, caplog
):
    class FlakyChannel:
        def post(self, message):
            if (
                "Recommended alert: Financed" in message.text
                or "Alert SQL" in message.text
            ):
                raise ConnectionError("rate limited")
            return f"first try {message.key}"

    receipts = daily.chat_delivery(spark, tables, str(tmp_path), channel=FlakyChannel())
    statuses = [
        status
        for *_, status in collect_sorted_rows(receipts, "alert_name position status")
    ]
    assert statuses == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
        "sent",
        "failed",
        "sent",
        "sent",
    ]
    assert (
        "The sql of 'Large' was not delivered: ConnectionError: rate limited"
        in caplog.text
    )

    retry_receipts_df = daily.chat_delivery(
        spark, tables, str(tmp_path), channel=OutboxChannel(f"{tmp_path}/second")
    )
    receipts = dicts(retry_receipts_df.orderBy("alert_name", "position"))
    assert {receipt["status"] for receipt in receipts} == {"sent"}
    first_thread_id = receipts[0]["message_id"]
    second_thread_id = receipts[4]["message_id"]
    assert [receipt["thread_id"] for receipt in receipts] == [first_thread_id] * 4 + [
        second_thread_id
    ] * 4
    posted_messages = [
        json.loads(path.read_text()) for path in tmp_path.glob("second/*.json")
    ]
    assert (
        len(posted_messages) == 5
        and sum(
            message["thread_id"] == receipts[4]["message_id"]
            for message in posted_messages
        )
        == 1
    )
