"""Jobs that run the daily pipeline and deliver its reports and notices to analysts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.operators.joins import union_by_name
from alertworth.plans import layout, notices
from alertworth.plans.run import STAGES, Run
from alertworth.plans.shared import log_rows
from alertworth.plans.stages import count_alerts_by_stage, store_recommendations
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.chat import Channel, OutboxChannel, post_threads
from alertworth.sources.filesystem import to_qualified_uri
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.scratch import checkpoint, resolve_output_folder
from alertworth.sources.tables import (
    InputError,
    Location,
    Tables,
    create_local_dataframe,
)
from alertworth.streaming.streams import FirstDecisionStream

log = logging.getLogger(__name__)

# The feature catalog is also checked at startup but is optional: without it, the run produces skeleton rules.
REQUIRED_INPUTS = (
    "review_sheet",
    "payment_labels",
    "saved_queries",
    "alert_conditions",
    "payments",
    "organizations",
    "delivery_methods",
    "decisions",
    "decision_codes",
)


def daily_run(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_decisions_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline from review sheet to analyst report, and return a one-row summary.

    Output is written under `<output_dir>/<yyyyMMdd>`; a rerun overwrites only that date. The status is
    'no_payments' (nothing was reviewed, so the run stops with a notice), 'nothing_escalated', or 'complete'.
    A failed alert or rule conversion is recorded in the report and does not stop the run.
    Set `first_decisions_dir` to the first-decisions stream's output directory to avoid scanning the decision log.
    """
    run = open_run(spark, data_dir, output_dir, settings, first_decisions_dir)
    return _complete_run(run, resume=False).read(layout.RUN_SUMMARY)


def daily_run_resume(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_decisions_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted daily run, skipping completed stages.

    A stage is reused only if it was marked complete with the same settings; other stages are rerun and
    their existing output is overwritten. Returns one row per stage with a `reused` flag and its output
    row count.
    """
    run = open_run(spark, data_dir, output_dir, settings, first_decisions_dir)
    folder = _complete_run(run, resume=True)
    stage_counts = [
        folder.read(tables[0]).agg(
            F.lit(stage).alias("stage"),
            F.lit(stage in run.reused).alias("reused"),
            F.count("*").alias("row_count"),
        )
        for stage, tables in STAGES.items()
    ]
    return union_by_name(*stage_counts)


def recommendations(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Write a JSON recommendation record per escalated alert for downstream delivery to analysts.

    Each record contains the windows in which the alert meets the precision threshold, formatted monthly
    metrics for both timeframes, the saved SQL, and the candidate rule with a `rule_status` of 'full',
    'partial' or 'skeleton'.
    """
    folder = Run(Tables(spark, data_dir), output_dir, settings).through(
        "rule_candidates", resume
    )
    store_recommendations(folder, settings)
    return folder.read(layout.RECOMMENDATIONS)


def report_sections(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Render the recommendations as Markdown, write them as one report, and return the sections.

    Each alert has a summary, its SQL and, unless conversion failed, its rule and notes. If no alerts were
    escalated or no payments were in scope, a single section reports this. No messages are sent.
    """
    return _get_report_sections(
        Run(Tables(spark, data_dir), output_dir, settings), resume
    )


def chat_delivery(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    channel: Channel | None = None,
) -> DataFrame:
    """Post the daily report to a chat channel, one thread per alert, and return a receipt per message.

    Incomplete stages are run first. Send failures are non-fatal and logged at the end; a rerun posts only
    undelivered messages. If the run fails, a failure notice is posted before the exception is re-raised.
    If `channel` is omitted, messages are written to the run's outbox directory.
    """
    run = _create_dated_run(Tables(spark, data_dir), output_dir, settings)
    channel = channel or _create_outbox_channel(run)
    return _deliver_sections(_run_with_failure_notice(run, channel), run, channel)


def run_notices(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    channel: Channel | None = None,
) -> DataFrame:
    """Complete the daily run, post its threads and status notices, and return one row per notice type.

    A precision stage failure or an empty review sheet stops the run and is reported explicitly, so it cannot be
    mistaken for a day with no findings. Otherwise the notices list the alerts evaluated, qualified, escalated and
    sent, and any that were not fetched, failed, were skipped or could not be sent. Notices are also saved to
    `delivery.md`. If `channel` is omitted, messages are written to the run's outbox directory.
    """
    run = _create_dated_run(Tables(spark, data_dir), output_dir, settings)
    channel = channel or _create_outbox_channel(run)
    try:
        sections = _run_with_failure_notice(run, channel)
    except Exception:
        if "precision" not in run.failures:
            raise
        log.exception("Precision failed")
        return notices.to_dataframe([notices.build_failure_notice(run)], run)

    run.folder.write(layout.RUN_SUMMARY, _build_run_summary(run.folder, settings))
    if run.has_precision:
        status_notices = notices.build_completion_notices(
            run,
            _deliver_sections(sections.where(F.col("section") != "none"), run, channel),
        )
    else:
        status_notices = [notices.Notice("no_payments")]
    notices.publish_notices(status_notices, run, channel)
    return notices.to_dataframe(status_notices, run)


def open_run(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None,
    settings: Settings,
    first_decisions_dir: str | None = None,
) -> Run:
    """Validate the input tables and their columns, then create the run for the date of `settings.as_of`."""
    tables = Tables(spark, data_dir)
    first_decisions = None
    tables.require(REQUIRED_INPUTS)
    if first_decisions_dir is not None:
        ledger = FirstDecisionStream.ledger_in(spark, first_decisions_dir)
        if not ledger.batch_count():
            raise InputError(f"no first decisions are stored in {first_decisions_dir}")
        first_decisions = ledger.result()
    return _create_dated_run(tables, output_dir, settings, first_decisions)


def _get_report_sections(run: Run, resume: bool) -> DataFrame:
    """Return the report sections, or a 'no_payments' notice if the run had no payments and wrote no report."""
    folder = run.through("report", resume)
    if run.has_precision:
        return folder.read(layout.REPORT_SECTIONS)
    body = notices.Notice("no_payments").body(run.settings)
    return create_local_dataframe(
        folder.spark, [("", 1, "none", body)], layout.REPORT_SECTIONS.schema
    )


def _create_dated_run(
    tables: Tables,
    output_dir: str | None,
    settings: Settings,
    first: DataFrame | None = None,
) -> Run:
    return Run(
        tables,
        f"{resolve_output_folder(tables.spark, output_dir)}/{settings.run_date}",
        settings,
        first,
    )


def _create_outbox_channel(run: Run) -> Channel:
    return OutboxChannel(
        to_qualified_uri(run.tables.spark, run.folder.path_of("outbox"))
    )


def _run_with_failure_notice(run: Run, channel: Channel) -> DataFrame:
    """Complete the run and return its report sections. If a stage fails, notify the channel and re-raise."""
    try:
        return _get_report_sections(run, resume=True)
    except Exception:
        notices.publish_notices([notices.build_failure_notice(run)], run, channel)
        raise


def _deliver_sections(sections: DataFrame, run: Run, channel: Channel) -> DataFrame:
    """Post undelivered sections, then write and return all delivery receipts."""
    folder = run.folder
    receipts_table = layout.DELIVERY_RECEIPTS
    join_keys = ["alert_name", "section"]
    existing_receipts = (
        folder.read(receipts_table)
        if folder.has(receipts_table)
        else folder.empty(receipts_table)
    )
    sections_with_receipts = sections.join(
        existing_receipts.select(*join_keys, "message_id"), join_keys, "left"
    )
    folder.write(
        receipts_table,
        checkpoint(
            post_threads(sections_with_receipts, channel, run.settings.run_date)
        ),
    )

    receipts = folder.read(receipts_table)
    undelivered = receipts.where(F.col("status") != "sent").select(
        "section", "alert_name", "error"
    )
    log_rows(logging.WARNING, "The %s of %r was not delivered: %s", undelivered)
    return receipts


def _complete_run(run: Run, resume: bool) -> RunFolder:
    folder = run.through("report", resume)
    folder.write(layout.RUN_SUMMARY, _build_run_summary(folder, run.settings))
    log.info("The report is at %s", folder.path_of(layout.REPORT))
    return folder


def _build_run_summary(folder: RunFolder, settings: Settings) -> DataFrame:
    status = (
        F.when(F.col("alerts_evaluated") == 0, "no_payments")
        .when(F.col("alerts_escalated") == 0, "nothing_escalated")
        .otherwise("complete")
    )
    return count_alerts_by_stage(folder, settings).withColumns(
        {"run_date": F.lit(settings.run_date), "status": status}
    )
