"""Shared streaming infrastructure: file sources, exactly-once sinks, checkpoint recovery and backfills."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alertworth.ledgers.ledger import Ledger
from alertworth.operators.joins import union_by_name
from alertworth.session import run_concurrently
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.batches import compute_batch_bounds, split_at_bounds
from alertworth.sources.run_folder import RunFolder, StageTable
from alertworth.sources.schemas import INPUT_SCHEMAS
from alertworth.sources.scratch import resolve_output_folder
from alertworth.sources.tables import InputError, Tables

# The column used as the approximate arrival time for each streamed table.
ARRIVAL_TIMES = {
    "review_sheet": "created_at",
    "payments": "created_at",
    "payment_labels": "labeled_at",
    "decisions": "synced_at",
}


class Stream(ABC):
    """A streaming job that reads new files under `<landing_dir>/<table>` for each table in `inputs`.

    Static tables are read from `tables`. Results and checkpoints are stored together under `output_dir`,
    so a restarted stream resumes from its checkpoint without losing or duplicating rows.
    """

    inputs: tuple[str, ...]

    def __init__(
        self,
        tables: Tables,
        landing_dir: str,
        output_dir: str,
        settings: Settings = DEFAULTS,
        files_per_batch: int = 10_000,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.landing_dir = landing_dir
        self.output = RunFolder(self.spark, output_dir)
        self.settings = settings
        self.files_per_batch = files_per_batch

    @abstractmethod
    def sinks(self) -> dict[str, DataStreamWriter]:
        """Return the stream's writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def arriving(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return reader.options(**options).parquet(f"{self.landing_dir}/{table_name}")

    def append_to(self, table: StageTable, df: DataFrame) -> DataStreamWriter:
        return (
            df.select(*table.columns)
            .writeStream.format(table.file_format)
            .option("path", self.output.path_of(table.name))
        )

    def query_id(self, sink: str) -> str:
        """Return a started sink's query ID, which scopes its batch IDs. It changes only on a checkpoint reset."""
        return json.loads(self.output.read_text(f"progress/{sink}/metadata"))["id"]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the stream, passing the keyword arguments to `DataStreamWriter.trigger`."""
        return [
            writer.option("checkpointLocation", self.output.path_of(f"progress/{name}"))
            .trigger(**trigger)
            .start()
            for name, writer in self.sinks().items()
        ]

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @classmethod
    def replay(
        cls,
        tables: Tables,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
        num_batches: int = 3,
    ) -> DataFrame:
        """Backfill the stream's tables from historical data and return its result.

        The data is written to the landing folder in batches; the stream stops after each and restarts
        from its checkpoint. An interrupted replay can be rerun on the same folder, but raises
        `InputError` if the source data has since changed; new rows belong in the landing folder.
        """
        output_path = resolve_output_folder(tables.spark, output_dir)
        landing = RunFolder(tables.spark, f"{output_path}/landing")
        stream = cls(tables, landing.path, output_path, settings)
        batches = {
            name: _split_by_arrival(tables, name, num_batches, landing)
            for name in cls.inputs
        }

        def write_batch(name: str, index: int) -> None:
            batch_table = StageTable(
                f"{name}/delivery-{index}", "parquet", INPUT_SCHEMAS[name]
            )
            if not landing.has(batch_table):
                landing.write(batch_table, batches[name][index])

        for index in range(num_batches):
            run_concurrently(
                tables.spark, [partial(write_batch, name, index) for name in cls.inputs]
            )
            stream.catch_up()
        return stream.result()


class LedgerStream(Stream):
    """A stream that merges each micro-batch into a ledger, which may already contain other data.

    Each commit records its query ID and batch ID, so only a retry of that same batch is skipped.
    """

    ledger: type[Ledger]

    @abstractmethod
    def feeds(self) -> dict[str, DataFrame]:
        """Return a streaming DataFrame for each argument of the ledger's `merge`."""

    def sinks(self) -> dict[str, DataStreamWriter]:
        """Union all feeds into one query, with one struct column per feed, so that they share a batch ID."""
        feeds = self.feeds()

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            ledger = self.ledger_in(batch_df.sparkSession, self.output.path)
            query_id = self.query_id("ledger")
            ledger.origin = f"{query_id}/{batch_id}"
            if ledger.last_origin(query_id) != ledger.origin:
                ledger.merge(
                    **{
                        name: batch_df.where(F.isnotnull(name)).select(f"{name}.*")
                        for name in feeds
                    }
                )

        combined_df = union_by_name(
            *[
                df.select(F.struct(*df.columns).alias(name))
                for name, df in feeds.items()
            ]
        )
        return {"ledger": combined_df.writeStream.foreachBatch(merge_batch)}

    def result(self) -> DataFrame:
        return self.ledger_in(self.spark, self.output.path).result()

    @classmethod
    def ledger_in(cls, spark: SparkSession, output_dir: str) -> Ledger:
        """Return the stream's ledger under `output_dir`. It can be read while the stream is running."""
        return cls.ledger(spark, f"{output_dir}/ledger")


def _split_by_arrival(
    tables: Tables, name: str, num_batches: int, landing: RunFolder
) -> list[DataFrame]:
    """Split a table into batches by arrival time. The estimated bounds are saved so reruns split identically."""
    df = tables[name]
    arrival_time = F.col(ARRIVAL_TIMES[name])
    manifest_file = f"{name}-deliveries.json"
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).cast("string")
    fingerprint = list(df.agg(F.count("*"), checksum).first())
    if not landing.read_text(manifest_file):
        landing.write_text(
            manifest_file,
            json.dumps(
                {
                    "contents": fingerprint,
                    "bounds": compute_batch_bounds(df, arrival_time, num_batches),
                }
            ),
        )
    manifest = json.loads(landing.read_text(manifest_file))
    if (
        manifest["contents"] != fingerprint
        or len(manifest["bounds"]) != num_batches - 1
    ):
        raise InputError(
            f"{name} or its number of deliveries has changed since it was replayed into {landing.path}; "
            "put new rows there and follow them, or replay into a new folder"
        )
    return split_at_bounds(df, arrival_time, manifest["bounds"])
