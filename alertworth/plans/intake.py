"""Jobs that ingest the analysts' review sheet from a table or from exported workbooks."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.text import slug
from alertworth.operators import labels, queue
from alertworth.operators.joins import union_by_name
from alertworth.operators.ordered import add_row_numbers
from alertworth.plans import layout
from alertworth.plans.shared import log_rows
from alertworth.plans.stages import store_alert_queries
from alertworth.session import run_concurrently
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources import workbooks
from alertworth.sources.run_folder import RunFolder, StageTable
from alertworth.sources.schemas import INPUT_SCHEMAS
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import Location, Tables

log = logging.getLogger(__name__)


def review_queue(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the review queue from the manually maintained sheet, and write it with the alert links and names.

    Text is trimmed and `added_at` is parsed as an ISO timestamp. A row is kept if it has a payment id and was
    added within `settings.scope_days` or after the run time. Dropped row counts are logged by reason.
    """
    sheet_df = Tables(spark, data_dir)["review_sheet"]
    folder = RunFolder(spark, output_dir)
    _store_intake(sheet_df, layout.REVIEW_QUEUE, folder, settings)
    return folder.read(layout.REVIEW_QUEUE)


def workbook_ingest(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Parse XLSX exports on the executors and write the resulting review queue.

    Exports are read from `workbook_dir` if given, otherwise from the `review_workbooks` table. Columns are read
    by position from each active sheet, with the alert cell's hyperlink as `alert_url`, and then cleaned in the
    same way as the review sheet. Unreadable files are recorded and skipped.
    """
    folder = RunFolder(spark, output_dir)
    _store_intake(
        open_workbooks(Tables(spark, data_dir), workbook_dir, folder),
        layout.WORKBOOK_QUEUE,
        folder,
        settings,
    )
    return folder.read(layout.WORKBOOK_QUEUE)


def header_audit(
    spark: SparkSession, data_dir: Location, workbook_dir: str | None = None
) -> DataFrame:
    """Compare each XLSX export's header with the expected header, returning one row per mismatch.

    The issue is 'renamed', 'missing', 'extra', or 'unreadable' for a whole file. Columns are read by
    position, so a mismatch in a `key_column` may mean that incorrect values were ingested.
    """
    return workbooks.audit_headers(
        _load_decoded_workbooks(Tables(spark, data_dir), workbook_dir)
    )


def alert_links(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Resolve each alert name in the sheet to its saved query link.

    All names in a cell share one link. The link is `confirmed` if it comes from the last cell that lists
    only that alert; otherwise it is inferred from the first cell that includes the alert.
    """
    return queue.resolve_links(Tables(spark, data_dir)["review_sheet"])


def alert_names(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the queue's alert names with their row counts, numbered in code point order.

    `lacks_link` flags names with no link in any sheet row; their SQL can only be looked up by name.
    """
    sheet_df = Tables(spark, data_dir)["review_sheet"]
    names_df = queue.flag_missing_links(
        queue.count_rows_per_alert(queue.build_review_queue(sheet_df, settings)),
        queue.resolve_links(sheet_df),
    )
    return add_row_numbers(names_df, ["alert_name"], "position", "int").select(
        "alert_name", "position", "queue_rows", "lacks_link"
    )


def ingest_funnel(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of ingestion metrics for the review sheet.

    Rows are counted by category: missing id, unparseable timestamp, too old and in scope. The remaining
    counts are in-scope alerts, in-scope alerts without a link, and all confirmed and inferred links.
    """
    return queue.compute_ingest_funnel(
        Tables(spark, data_dir)["review_sheet"], settings
    )


def alert_catalog(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match each alert in the queue to its saved SQL, and write the result as CSV.

    The query is looked up by the alert's link, or by name if it has no link. If the lookup fails, `fetched`
    is false and the alert is logged and excluded from replay.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    store_alert_queries(
        queue.build_review_queue(tables["review_sheet"], settings), tables, folder
    )
    return folder.read(layout.ALERT_QUERIES).select(
        "alert_name", slug("alert_name").alias("slug"), "url", "sql_text", "fetched"
    )


def label_lookup(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Write the warehouse's `is_fraud` and `is_bad` flags for each distinct payment in the stored queue.

    A flag is true if it is true in any label row; `found` distinguishes a false flag from a missing label.
    With `resume`, an existing queue in the output folder is reused; otherwise the queue is built first.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    if not (resume and folder.has(layout.REVIEW_QUEUE)):
        _store_queue(tables["review_sheet"], layout.REVIEW_QUEUE, folder, settings)
    flags_df = checkpoint(
        labels.lookup_labels(folder.read(layout.REVIEW_QUEUE), tables["payment_labels"])
    )
    observation = Observation()
    observed_df = flags_df.observe(
        observation,
        F.count("*").alias("ids"),
        F.count_if(~F.col("found")).alias("unlabelled"),
    )
    folder.write(layout.QUEUE_LABELS, observed_df)
    log.info(
        "%(unlabelled)d of %(ids)d payments in the queue have no label", observation.get
    )
    return flags_df


def sheet_archive(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw sheet as lossless CSV and JSON, and return the rows read back from both copies.

    The returned columns cover values that often fail to round-trip through text formats: leading zeros,
    surrounding whitespace, quotes, line breaks, null versus '', cents and microseconds.
    """
    sheet_df = Tables(spark, data_dir)["review_sheet"]
    folder = RunFolder(spark, output_dir)
    archives = [
        StageTable(f"sheet_{fmt}", fmt, INPUT_SCHEMAS["review_sheet"])
        for fmt in ("csv", "json")
    ]
    run_concurrently(
        spark, [partial(folder.write, archive, sheet_df) for archive in archives]
    )
    columns = (
        "source_file",
        "row_no",
        "payment_id",
        "amount",
        "created_at",
        "alert_codes",
        "reviewed",
        "notes",
    )
    return union_by_name(
        *[
            folder.read(archive).select(
                F.lit(archive.file_format).alias("file_format"), *columns
            )
            for archive in archives
        ]
    )


def open_workbooks(
    tables: Tables, workbook_dir: str | None, folder: RunFolder
) -> DataFrame:
    """Return the exports' rows. Header drift and unreadable files are recorded and logged as non-fatal warnings."""
    decoded_df = checkpoint(_load_decoded_workbooks(tables, workbook_dir))
    unreadable_df = workbooks.unreadable_files(decoded_df)
    drift_df = workbooks.audit_headers(decoded_df).where(F.col("issue") != "unreadable")
    drift_by_severity_df = drift_df.orderBy(
        F.desc("key_column"), "source_file", "position"
    ).drop("key_column")
    run_concurrently(
        tables.spark,
        [
            partial(folder.write, layout.UNREADABLE_FILES, unreadable_df),
            partial(log_rows, logging.WARNING, "%s cannot be read: %s", unreadable_df),
            partial(folder.write, layout.HEADER_DRIFT, drift_df),
            partial(
                log_rows,
                logging.WARNING,
                "%s: header %d is %s (expected %r, found %r)",
                drift_by_severity_df,
            ),
        ],
    )
    return workbooks.extract_sheet_rows(decoded_df)


def _load_decoded_workbooks(tables: Tables, workbook_dir: str | None) -> DataFrame:
    files_df = (
        workbooks.read_workbook_folder(tables.spark, workbook_dir)
        if workbook_dir
        else tables["review_workbooks"]
    )
    return workbooks.decode_workbooks(files_df)


def _store_queue(
    sheet_df: DataFrame, table: StageTable, folder: RunFolder, settings: Settings
) -> None:
    observation = Observation()
    cleaned_df = queue.clean_sheet(sheet_df).observe(
        observation, *queue.row_category_counts(settings)
    )
    folder.write(table, cleaned_df.where(queue.in_scope(settings)))
    log.info(
        "Kept %(in_scope)d of %(sheet_rows)d sheet rows; %(without_id)d have no id, "
        "%(unreadable_time)d no readable time and %(too_old)d are outside the scope",
        observation.get,
    )


def _store_intake(
    sheet_df: DataFrame, table: StageTable, folder: RunFolder, settings: Settings
) -> None:
    def write_queue_and_names() -> None:
        _store_queue(sheet_df.select(*table.columns), table, folder, settings)
        folder.write(
            layout.ALERT_NAMES,
            queue.count_rows_per_alert(folder.read(table)).orderBy("alert_name"),
        )

    run_concurrently(
        folder.spark,
        [
            write_queue_and_names,
            partial(folder.write, layout.ALERT_LINKS, queue.resolve_links(sheet_df)),
        ],
    )
