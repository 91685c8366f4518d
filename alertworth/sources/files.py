"""CSV, JSON and Parquet readers and writers that round-trip values losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.session import run_concurrently
from alertworth.sources.scratch import checkpoint

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    "parquet": {},
}

_READ_OPTIONS = {
    # Null is written as an empty field and '' as a pair of quotes. The reader only distinguishes them
    # when `nullValue` is non-empty, so use a random sentinel that will not match real data.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def write_table(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table at `path`, even if `rows` is empty."""
    options = {"partitionOverwriteMode": "static", **_WRITE_OPTIONS[file_format]}
    rows.write.format(file_format).options(**options).partitionBy(*partition_by).mode(
        "overwrite"
    ).save(path)


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, dates: Sequence[date]
) -> None:
    """Overwrite the given date partitions of a Parquet table, leaving the others unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows, so dates with none are cleared explicitly.
    """
    rows = checkpoint(rows)
    rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).mode("overwrite").parquet(path)
    written_dates = rows.agg(F.collect_set(partition_col)).first()[0]
    empty_df = rows.drop(partition_col).where(F.lit(False))
    paths_to_clear = [
        f"{path}/{partition_col}={value}"
        for value in dates
        if value not in written_dates
    ]
    run_concurrently(
        rows.sparkSession,
        [
            partial(write_table, empty_df, folder, "parquet")
            for folder in paths_to_clear
        ],
    )


def read_table(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a table with an explicit schema, failing on malformed records."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )
