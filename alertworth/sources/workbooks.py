"""Parse exported review workbooks into DataFrames of sheet rows, header drift and unreadable files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertworth.functions.times import parse_time
from alertworth.sources import xlsx
from alertworth.sources.tables import ensure_min_partitions

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# The review sheet's headers, in column order. The second "Risk Status" is the analyst's verdict.
EXPECTED_HEADERS = (
    "Payment ID",
    "Amount",
    "Payment Status",
    "Risk Status",
    "Created At (Payment)",
    "Org ID",
    "Alert Count",
    "Alerts",
    "Added At",
    "Analyst",
    "Reviewed",
    "Risk Status",
    "Fraud type",
    "Fraud Ring",
    "Notes",
    "Date reviewed",
)

# Zero-based positions of the columns used to build the review queue.
KEY_COLUMNS = {
    "payment_id": 0,
    "alert_codes": 7,
    "added_at": 8,
    "reviewed": 10,
    "risk_status_enum": 11,
    "date_reviewed": 15,
}

HEADER_ROW = 1

_DECODED_SCHEMA = """
    source_file string, row_no bigint, cells array<string>, date_cells array<int>, alert_url string,
    error string"""
_ROWS_PER_BATCH = 10_000


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.xlsx` files in a folder into `source_file` and binary `content` columns."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(folder)
    )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("source_file"), "content"
    )


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode each workbook's active sheet, returning one row per stored sheet row.

    Every file yields a header row, even if its sheet is empty. An unreadable file yields only that
    row, with the reason in `error`. Each task decodes one file at a time, and the XLSX format limits a
    sheet to about a million rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))
    data_columns = set(KEY_COLUMNS.values())
    link_column = KEY_COLUMNS["alert_codes"]

    def decode_file(name: str, content: bytes) -> list[tuple]:
        try:
            rows = xlsx.ActiveSheet(content).rows(data_columns, link_column)
        except MemoryError:
            raise
        except Exception as exc:
            return [(name, HEADER_ROW, [], [], None, f"{type(exc).__name__}: {exc}")]
        if all(row[0] != HEADER_ROW for row in rows):
            rows.append((HEADER_ROW, [], [], None))
        return [(name, *row, None) for row in rows]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.columns))
        rows = (
            row
            for name, content in files
            for row in decode_file(name.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    return ensure_min_partitions(
        workbooks.select("source_file", "content"), "source_file"
    ).mapInArrow(decode_batches, _DECODED_SCHEMA)


def extract_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Extract the data rows, mapping cells to review sheet columns by position rather than by header."""
    cells = {name: F.get("cells", position) for name, position in KEY_COLUMNS.items()}
    is_date_cell = F.array_contains("date_cells", KEY_COLUMNS["date_reviewed"])
    formatted_timestamp = F.date_format(
        parse_time(cells["date_reviewed"]), "yyyy-MM-dd HH:mm:ss"
    )
    cells["date_reviewed"] = F.when(is_date_cell, formatted_timestamp).otherwise(
        cells["date_reviewed"]
    )
    return decoded_df.where(F.col("row_no") > HEADER_ROW).select(
        "source_file",
        "row_no",
        *[cell.alias(name) for name, cell in cells.items()],
        "alert_url",
    )


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.col("error").isNotNull()).select(
        "source_file", F.col("error").alias("reason")
    )


def audit_headers(decoded_df: DataFrame) -> DataFrame:
    """Return one row per header mismatch, by file and column position, and one per unreadable file."""
    is_readable = F.col("error").isNull()
    header_pairs = F.zip_with(
        F.lit(list(EXPECTED_HEADERS)),
        "cells",
        lambda expected, cell: F.struct(
            expected.alias("expected"), F.when(cell != "", cell).alias("actual")
        ),
    )
    expected = F.col("header.expected")
    actual = F.col("header.actual")
    position = F.coalesce("position", F.lit(-1))
    issue = (
        F.when(~is_readable, "unreadable")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("renamed")
    )
    return (
        decoded_df.where(F.col("row_no") == HEADER_ROW)
        .select(
            "source_file",
            "error",
            F.posexplode_outer(F.when(is_readable, header_pairs)).alias(
                "position", "header"
            ),
        )
        .where(~is_readable | ~expected.eqNullSafe(actual))
        .select(
            "source_file",
            position.alias("position"),
            issue.alias("issue"),
            expected,
            actual,
            position.isin(*KEY_COLUMNS.values()).alias("key_column"),
        )
    )
