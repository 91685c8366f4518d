"""Load and validate input tables, and convert small definition tables to and from Python rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertworth.session import run_concurrently, configure_session
from alertworth.sources.schemas import INPUT_SCHEMAS

CATALOG_PREFIX = "catalog:"
MAX_DEFINITIONS = 200_000


class InputError(ValueError):
    """Raised when an input table is missing or fails validation."""


class Tables:
    """Provides input tables by name with their declared schemas, as in `tables["payments"]`.

    `location` is a folder containing `<table>.parquet`, or `catalog:<database>`. Override an individual
    table's source by keyword with a DataFrame, `catalog:<database>.<table>`, or a path,
    which is read as Parquet unless it ends in `.csv` or `.json`.
    """

    def __init__(
        self, spark: SparkSession, location: Location, **overrides: DataFrame | str
    ):
        self.spark = configure_session(spark)
        if isinstance(location, Tables):
            default_sources = location._sources
        elif str(location).startswith(CATALOG_PREFIX):
            default_sources = {name: f"{location}.{name}" for name in INPUT_SCHEMAS}
        else:
            default_sources = {
                name: f"{location}/{name}.parquet" for name in INPUT_SCHEMAS
            }
        if unknown_tables := sorted(set(overrides) - set(default_sources)):
            raise InputError(
                f"there is no input table called {', '.join(unknown_tables)}"
            )
        self._sources: dict[str, DataFrame | str] = {**default_sources, **overrides}
        self._sound: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        """Load the table with a fresh file listing. Raise `InputError` if the table or a column is missing."""
        if errors := self.problems(name):
            raise InputError("; ".join(errors))
        source = self._sources[name]
        schema = INPUT_SCHEMAS[name]
        if _infer_file_format(source) in ("parquet", "json"):
            return self.spark.read.load(source, _infer_file_format(source), schema)
        typed_columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
        return self._as_stored(source).select(*typed_columns)

    def problems(self, name: str) -> list[str]:
        """Return the table's validation errors. An explicit schema alone would read a missing column as nulls."""
        if name in self._sound:
            return []
        try:
            actual_columns = [
                column.lower()
                for column in self._as_stored(self._sources[name]).columns
            ]
        except AnalysisException as exc:
            return [f"{name} cannot be read ({exc.getCondition()})"]
        expected_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        errors = [
            f"{name} lacks column {column}"
            for column in expected_schema.names
            if column not in actual_columns
        ]
        if not errors:
            self._sound.add(name)
        return errors

    def require(self, names: Iterable[str]) -> None:
        """Validate the named tables, raising one `InputError` that lists every missing table and column."""
        errors_per_table = run_concurrently(
            self.spark, [partial(self.problems, name) for name in names]
        )
        if any(errors_per_table):
            raise InputError(
                "; ".join(error for errors in errors_per_table for error in errors)
            )

    def expose_to(self, session: SparkSession, name: str) -> None:
        """Register the table as a temporary view in another session."""
        global_view = f"{name}_{uuid.uuid4().hex}"
        self[name].createGlobalTempView(global_view)
        session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{global_view}"
        ).createTempView(name)
        session.catalog.dropGlobalTempView(global_view)

    def _as_stored(self, source: DataFrame | str) -> DataFrame:
        if isinstance(source, DataFrame):
            return source
        if source.startswith(CATALOG_PREFIX):
            return self.spark.table(source.removeprefix(CATALOG_PREFIX))
        if _infer_file_format(source) == "csv":
            return self.spark.read.csv(source, header=True, multiLine=True, escape='"')
        return self.spark.read.load(source, _infer_file_format(source))


# A job's input location: a folder, `catalog:<database>`, or a preconfigured `Tables` instance.
Location = str | Tables


def _infer_file_format(source: DataFrame | str) -> str | None:
    if isinstance(source, DataFrame) or source.startswith(CATALOG_PREFIX):
        return None
    return next(
        (name for name in ("csv", "json") if source.endswith(f".{name}")), "parquet"
    )


def ensure_min_partitions(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition `df` if it has fewer partitions than the default parallelism, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, unique_key)
    )


def collect_definitions(
    definitions: DataFrame, most: int = MAX_DEFINITIONS
) -> list[Row]:
    """Collect a table with one row per alert, rule or condition to the driver.

    These tables do not grow with payment volume. A table with more than `most` rows raises
    `InputError` rather than being truncated.
    """
    rows = definitions.take(most + 1)
    if len(rows) > most:
        raise InputError(
            f"more than {most} definitions with columns {definitions.columns}"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so the optimizer knows its size and it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
