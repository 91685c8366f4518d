"""Backfill and incremental jobs for history tables. Reruns on the same output folder extend the stored history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertworth.functions.logic import is_true
from alertworth.ledgers.decisions import DecisionHistory
from alertworth.ledgers.labels import CurrentLabels
from alertworth.ledgers.reviews import PrecisionTally, ReviewRecords
from alertworth.operators import alerts, decisions, gate_history, precision, queue
from alertworth.plans import layout, stages
from alertworth.plans.shared import Hits, Replay
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources import files
from alertworth.sources.batches import split_into_batches
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.tables import Location, Tables


def precision_backfill(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill the point-in-time precision report for each scheduled run date in a range.

    The range defaults to month-to-date. Only the partitions for those run dates are overwritten, and the
    full stored history is returned.
    """
    tables = Tables(spark, data_dir)
    path = RunFolder(spark, output_dir).path_of("precision_history")
    run_dates = _get_run_dates(first_date, last_date, settings)
    dated_df = queue.get_dated_rows(tables["review_sheet"])
    precision_df = precision.compute_point_in_time_precision(
        dated_df, tables["payment_labels"], run_dates, settings
    )
    files.replace_partitions(precision_df, path, "run_date", run_dates)
    history_df = files.read_table(
        spark, path, "parquet", f"{layout.PRECISION.schema}, run_date date"
    )
    return history_df.select("run_date", *layout.PRECISION.columns)


def escalation_history(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill point-in-time gate results for every defined alert on each scheduled run date in a range.

    Each run uses only the payments created, labels set and decisions synced as of its run time. `streak` counts
    consecutive runs in which the alert escalated, distinguishing consistent alerts from one-off passes. The range
    defaults to month-to-date. Only the partitions for those run dates are overwritten, and the full stored
    history is returned and summarised in a report.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    history_table = layout.GATE_HISTORY
    run_dates = _get_run_dates(first_date, last_date, settings)
    replay = Replay(tables, settings)
    hits = Hits(
        tables, alerts.replay_on_dates(replay.wide, replay.book, run_dates, settings)
    )
    decisions_df = decisions.attach_codes(hits.decisions(), tables["decision_codes"])
    outcomes_df = gate_history.get_point_in_time_outcomes(
        hits.rows, decisions_df, hits.labels(), run_dates, settings
    )
    dated_df = queue.get_dated_rows(tables["review_sheet"])
    precision_df = precision.compute_point_in_time_precision(
        dated_df, tables["payment_labels"], run_dates, settings
    )
    results_df = gate_history.compute_gate_results(
        outcomes_df, replay.statuses(), precision_df, run_dates, settings
    )
    conformed_df = results_df.to(StructType.fromDDL(history_table.schema))
    files.replace_partitions(
        conformed_df, folder.path_of(history_table.name), "run_date", run_dates
    )

    history_df = folder.read(history_table)
    escalation_count = F.count_distinct(F.when(F.col("escalated"), F.col("run_date")))
    run_count = F.count_distinct("run_date")
    summary_line = F.format_string(
        "- %s escalated on %d of %d run dates",
        "alert_name",
        escalation_count,
        run_count,
    )
    lines = stages.bodies(
        history_df.groupBy("alert_name")
        .agg(summary_line.alias("body"))
        .orderBy("alert_name")
    )
    stages.write_markdown(folder, layout.HISTORY_REPORT, ["\n".join(lines)], settings)
    return gate_history.with_streaks(
        history_df.select("run_date", *history_df.drop("run_date", "error").columns)
    )


def late_label_restatement(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    late_days: int = 7,
) -> DataFrame:
    """Restate a stored precision report with labels from the last `late_days` days and show threshold crossings.

    The initial version is built from the older labels. Late-arriving labels then update only the pairs for
    the affected payments, without rereading the sheet. The update is idempotent.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    ledger = PrecisionTally(
        spark,
        folder.path_of(f"restated_precision/{settings.run_date}"),
        "time_window string, alert string",
    )
    labels_df = tables["payment_labels"]
    is_late = is_true(F.col("labeled_at") > settings.cutoff(late_days))
    if not ledger.batch_count():
        reviewed_df = queue.filter_reviewed(
            queue.build_review_queue(tables["review_sheet"], settings)
        )
        ledger.merge(
            precision.assign_windows(queue.explode_alerts(reviewed_df), settings),
            labels_df.where(~is_late),
        )
    ledger.merge(None, labels_df.where(is_late))
    return precision.compare_precision_reports(
        ledger.result(after_batch=1), ledger.result(), settings
    )


def label_upsert(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert labels in batches into a table of each payment's current label, and return the table."""
    ledger = CurrentLabels(
        spark, RunFolder(spark, output_dir).path_of("current_labels")
    )
    for batch_df in split_into_batches(
        Tables(spark, data_dir)["payment_labels"], F.col("labeled_at"), batches
    ):
        ledger.merge(batch_df)
    return ledger.result()


def review_sheet_merge(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge unprocessed exports into a table with one review record per payment, and return the table."""
    ledger = ReviewRecords(
        spark, RunFolder(spark, output_dir).path_of("review_records")
    )
    for batch_df in split_into_batches(
        Tables(spark, data_dir)["review_sheet"], F.hash("source_file"), batches
    ):
        ledger.merge(batch_df)
    ledger.log_totals()
    return ledger.result()


def decision_history(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge the decision log, in arrival order, into a history table of decision states, and return the table.

    Consecutive identical decisions form one period. A late-arriving row splits the period it falls in.
    """
    ledger = DecisionHistory(
        spark, RunFolder(spark, output_dir).path_of("decision_history")
    )
    for batch_df in split_into_batches(
        Tables(spark, data_dir)["decisions"], F.col("synced_at"), batches
    ):
        ledger.merge(batch_df)
    return ledger.result()


def _get_run_dates(
    first_date: date | None, last_date: date | None, settings: Settings
) -> list[date]:
    last_date = last_date or settings.today.date()
    first_date = first_date or last_date.replace(day=1)
    if not (run_dates := gate_history.scheduled_dates(first_date, last_date)):
        raise ValueError(f"no run is scheduled from {first_date} to {last_date}")
    return run_dates
