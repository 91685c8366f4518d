"""Merge-on-read Parquet tables with exactly-once batch commits whose cost scales with batch size, not table size.

Each batch is written to its own folder and becomes visible when its commit marker is written, so a
failure at any point leaves the previous snapshot readable. Rows with the same key from different batches
are merged on read. Every 8th batch compacts the previous 7 into its folder, every 64th the previous 63,
and so on, which keeps the number of folders to read logarithmic. Superseded folders are retained, so
earlier snapshots stay readable. Assumes a single writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertworth.session import run_concurrently, configure_session
from alertworth.sources import filesystem
from alertworth.sources.tables import create_local_dataframe

_FAN_IN = 8
_MAX_IN_LIST_KEYS = 256
_PAGE_ROWS = 1000


@dataclass(frozen=True)
class MergedTable:
    """A table definition: its name, schema and merge function for rows that share a key.

    `combine` must give the same result regardless of how its input is batched. By default, rows are
    appended. Files are sorted by the `sorted_by` columns and written with small Parquet pages, so a filter
    on the leading sort column, such as one from `build_key_pushdown_filter`, skips pages that cannot match.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    sorted_by: tuple[str, ...] = ()


def build_key_pushdown_filter(df: DataFrame, key_col: str) -> Column:
    """Build a pushdown filter covering the non-null keys in `df`: an IN list if few, else their min/max range."""
    keys_df = df.select(key_col).dropna()
    key_values = [value for (value,) in keys_df.distinct().take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.col(key_col).isin(key_values)
    return F.col(key_col).between(*keys_df.agg(F.min(key_col), F.max(key_col)).first())


class MergeStore:
    """Merge-on-read tables under one path, committed together. Each commit marker records the writer's `origin`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = str(path)
        self.origin = ""

    def batch_count(self) -> int:
        """Return the number of committed batches. Markers are contiguous, so exponential search avoids a listing."""

        def is_missing(batch_id: int) -> bool:
            return not filesystem.exists(self.spark, self._marker(batch_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def last_origin(self, prefix: str) -> str | None:
        """Return the most recent commit origin that starts with `prefix`, or None."""
        origins = (
            filesystem.read_text(self.spark, self._marker(batch_id))
            for batch_id in range(self.batch_count(), 0, -1)
        )
        return next((origin for origin in origins if origin.startswith(prefix)), None)

    def read(self, table: MergedTable, after_batch: int | None = None) -> DataFrame:
        """Read the table's latest snapshot, or its snapshot as of batch `after_batch`."""
        return table.combine(self.parts(table, after_batch))

    def parts(self, table: MergedTable, after_batch: int | None = None) -> DataFrame:
        """Read the table's unmerged rows, so callers can filter by key before merging."""
        return self._scan(
            table, 0, self.batch_count() if after_batch is None else after_batch
        )

    def commit(self, changes: Mapping[MergedTable, DataFrame]) -> None:
        """Atomically commit a batch to every table in the store. Rows are stored as given, except on compaction."""
        batch_id = self.batch_count() + 1

        def write_batch(table: MergedTable, df: DataFrame) -> None:
            schema = StructType.fromDDL(table.schema)
            df = df.to(schema)
            if _count_covered_batches(batch_id) > 1:
                previous_df = self._scan(
                    table, batch_id - _count_covered_batches(batch_id), batch_id - 1
                )
                df = table.combine(df.unionByName(previous_df)).to(schema)
                df = df.repartitionByRange(*table.sorted_by) if table.sorted_by else df
            df = df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
            writer = df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).mode(
                "overwrite"
            )
            writer.parquet(f"{self._folder(batch_id)}/{table.name}")

        run_concurrently(
            self.spark,
            [partial(write_batch, table, df) for table, df in changes.items()],
        )
        filesystem.write_text_atomically(
            self.spark, self._marker(batch_id), self.origin
        )

    def _scan(
        self, table: MergedTable, start_exclusive: int, end_inclusive: int
    ) -> DataFrame:
        folders = []
        while end_inclusive > start_exclusive:
            folders.append(f"{self._folder(end_inclusive)}/{table.name}")
            end_inclusive -= _count_covered_batches(end_inclusive)
        if not folders:
            return create_local_dataframe(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:09d}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/committed/{batch_id:09d}"


def _count_covered_batches(batch_id: int) -> int:
    """Return the number of batches compacted into a batch's folder, including the batch itself."""
    span = 1
    while batch_id % (span * _FAN_IN) == 0:
        span *= _FAN_IN
    return span
