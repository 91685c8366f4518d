"""Stored tables reach the same state regardless of how input is batched, ordered or redelivered."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth import Tables
from alertworth.ledgers.decisions import DecisionCounts, DecisionHistory
from alertworth.ledgers.labels import CurrentLabels
from alertworth.ledgers.payments import PaymentBursts
from alertworth.ledgers.reviews import ReviewRecords
from alertworth.plans import history
from alertworth.sources.batches import split_into_batches
from alertworth.sources.merge_store import (
    MergedTable,
    MergeStore,
    build_key_pushdown_filter,
)
from alertworth.sources.tables import InputError
from alertworth.streaming import replays, streams
from tests.support import (
    make_alert_nodes,
    make_arrow_table,
    assert_same_rows,
    read_input_rows,
    make_records,
    collect_sorted_rows,
    count_scanned_rows,
    make_sheet_rows,
    sql_over,
    parse_utc,
)


def make_batches_with_replay(df: DataFrame) -> list[DataFrame]:
    """Split `df` into two batches by row hash and repeat the first to simulate redelivery."""
    in_first_batch = F.hash(*df.columns) > 0
    return [
        df.where(in_first_batch),
        df.where(~in_first_batch),
        df.where(in_first_batch),
    ]


def append_batch(landing_dir: Path, table: str, rows: list[dict]) -> None:
    (landing_dir / table).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / table / f"{len(list((landing_dir / table).iterdir()))}.parquet",
    )


@pytest.fixture
def follow(spark, awkward_dir, tmp_path):
    """Return a helper that creates a stream on the landing directory, processes available input and returns the stream."""

    def run_stream(stream_class):
        stream = stream_class(
            Tables(spark, awkward_dir), str(tmp_path), str(tmp_path / "stored")
        )
        stream.catch_up()
        return stream

    return run_stream


@pytest.mark.parametrize(
    ("ledger_class", "table", "statement"),
    [
        (CurrentLabels, "payment_labels", "label_upsert"),
        (DecisionHistory, "decisions", "decision_history"),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path, ledger_class, table, statement
):
    for batch_df in make_batches_with_replay(Tables(spark, awkward_dir)[table]):
        ledger_class(spark, tmp_path).merge(batch_df)
    assert_same_rows(
        ledger_class(spark, tmp_path).result(), sql_over(awkward_dir).table(statement)
    )


def test_redelivered_exports_are_deduplicated(spark, awkward_dir, tmp_path):
    exports_df = Tables(spark, awkward_dir)["review_sheet"]
    for batch_df in (exports_df.where("source_file > 'b'"), exports_df, exports_df):
        ReviewRecords(spark, tmp_path).merge(batch_df)
    assert_same_rows(
        ReviewRecords(spark, tmp_path).result(),
        sql_over(awkward_dir).table("review_sheet_merge"),
    )


def test_late_label_restatement_is_idempotent(spark, awkward_dir, tmp_path):
    history.late_label_restatement(spark, awkward_dir, str(tmp_path))
    rerun_df = history.late_label_restatement(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, sql_over(awkward_dir).table("late_label_restatement"))


def test_stream_crash_after_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, follow
):
    class CrashingLedger(streams.DailyPrecisionStream.ledger):
        def commit(self, changes):
            super().commit(changes)
            raise OSError("the process is gone")

    class CrashingStream(streams.DailyPrecisionStream):
        ledger = CrashingLedger

    append_batch(tmp_path, "review_sheet", read_input_rows(awkward_dir, "review_sheet"))
    append_batch(tmp_path, "payment_labels", [])
    with pytest.raises(StreamingQueryException):
        follow(CrashingStream)
    append_batch(
        tmp_path, "payment_labels", read_input_rows(awkward_dir, "payment_labels")
    )
    assert_same_rows(
        follow(streams.DailyPrecisionStream).result(),
        sql_over(awkward_dir).table("stream_precision"),
    )


def test_redelivered_decisions_are_deduplicated_across_batches(
    spark, awkward_dir, tmp_path
):
    for batch_df in make_batches_with_replay(Tables(spark, awkward_dir)["decisions"]):
        DecisionCounts(spark, tmp_path).merge(batch_df)
    assert_same_rows(
        DecisionCounts(spark, tmp_path).result(),
        sql_over(awkward_dir).table("stream_decision_counts"),
    )


def test_bursts_are_correct_after_out_of_order_batches_and_compaction(
    spark, awkward_dir, tmp_path
):
    ledger = PaymentBursts(spark, tmp_path)
    for batch_df in split_into_batches(
        Tables(spark, awkward_dir)["payments"], F.hash("payment_id"), 9
    ):
        ledger.merge(batch_df)
    assert_same_rows(
        ledger.result(), sql_over(awkward_dir).table("stream_payment_bursts")
    )


def test_late_payment_merges_two_bursts(tmp_path, follow):
    noon = parse_utc("2024-01-30 12:00")

    def ingest_and_get_bursts(*minute_offsets: int) -> list[tuple]:
        payments = [
            {
                "org_id": 1,
                "created_at": noon + timedelta(minutes=offset),
                "delivery_method_id": offset % 2,
            }
            for offset in minute_offsets
        ]
        append_batch(tmp_path, "payments", payments)
        return collect_sorted_rows(
            follow(streams.PaymentBurstStream).result(), "first_at payments payees"
        )

    assert ingest_and_get_bursts(0, 0, 30, 90, 91, 92) == [
        (noon, 3, 1),
        (noon + timedelta(minutes=90), 3, 2),
    ]
    assert ingest_and_get_bursts(60) == [(noon, 7, 2)]
    assert ingest_and_get_bursts(-30, -61) == [(noon - timedelta(minutes=30), 8, 2)]


def test_quarantine_preserves_raw_values(tmp_path, follow):
    append_batch(
        tmp_path,
        "review_sheet",
        make_sheet_rows(
            "payment_id added_at alert_codes",
            (" 1 ", "soon", "A"),
            ("2", "2024-01-30", "A"),
        ),
    )
    intake = follow(streams.ReviewIntake)
    quarantined_df = intake.output.read(intake.QUARANTINE).select(
        "status", "raw.payment_id", "raw.added_at"
    )
    assert collect_sorted_rows(quarantined_df) == [("bad_time", " 1 ", "soon")]
    assert collect_sorted_rows(intake.output.read(intake.ACCEPTED), "payment_id") == [
        ("2",)
    ]


def test_replay_is_idempotent_and_rejects_changed_input(spark, awkward_dir, tmp_path):
    replays.stream_review_intake(spark, awkward_dir, str(tmp_path))
    rerun_df = replays.stream_review_intake(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, sql_over(awkward_dir).table("stream_review_intake"))

    sheet_df = Tables(spark, awkward_dir)["review_sheet"]
    with pytest.raises(InputError, match="review_sheet .* has changed"):
        replays.stream_review_intake(
            spark,
            Tables(spark, awkward_dir, review_sheet=sheet_df.union(sheet_df)),
            str(tmp_path),
        )


def test_backfilled_ledger_accepts_first_stream_batch(spark, tmp_path, follow):
    history_df = spark.createDataFrame(
        make_arrow_table("decisions", [{"entity_id": "old"}])
    )
    ledger = streams.FirstDecisionStream.ledger_in(spark, str(tmp_path / "stored"))
    ledger.merge(history_df.withColumn("subcategory", F.lit("routine")))
    append_batch(tmp_path, "decisions", [{"entity_id": "new"}])
    assert collect_sorted_rows(
        follow(streams.FirstDecisionStream).result(), "entity_id"
    ) == [("new",), ("old",)]


def test_running_stream_picks_up_new_payees(spark, make_tables, tmp_path):
    def append_payee_and_payment(payee_id: int) -> None:
        append_batch(
            tmp_path,
            "delivery_methods",
            make_records("delivery_method_id is_verified", (payee_id, False)),
        )
        append_batch(
            tmp_path,
            "payments",
            make_records("payment_id delivery_method_id", (str(payee_id), payee_id)),
        )

    append_payee_and_payment(1)
    definitions_dir = make_tables(
        alert_conditions=make_alert_nodes(
            {"Unverified": ("and", ("dm.is_verified", "=", False))}
        )
    )
    tables = Tables(
        spark, definitions_dir, delivery_methods=str(tmp_path / "delivery_methods")
    )
    feed = streams.AlertFeed(tables, str(tmp_path), str(tmp_path / "stored"))
    (query,) = feed.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        append_payee_and_payment(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(feed.result(), "payment_id") == [("1",), ("2",)]


@pytest.mark.parametrize("key", ["id", "at"])
def test_small_batch_scan_stays_bounded_as_history_grows(spark, tmp_path, key):
    table = MergedTable("state", "id string, at timestamp", sorted_by=(key,))

    def count_rows_read(history_size: int) -> int:
        store = MergeStore(spark, tmp_path / str(history_size))
        event_time = F.timestamp_seconds(10**9 - F.col("id"))
        state_df = spark.range(0, history_size, 1, 1).select(
            F.hex(F.xxhash64("id")).alias("id"), event_time.alias("at")
        )
        store.commit({table: state_df})
        batch_filter = (
            build_key_pushdown_filter(state_df.limit(3), "id")
            if key == "id"
            else F.col("at") > F.timestamp_seconds(F.lit(10**9 - 3))
        )
        return count_scanned_rows(store.parts(table).where(batch_filter))

    assert 3 <= count_rows_read(200_000) <= 2 * count_rows_read(20_000) <= 12_000
