"""Shared utilities for the corpus operators: session configuration, materialization and row-wise Python UDFs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from alertworth.session import configure_session
from alertworth.sources.scratch import create_temp_folder, written

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHORT_ROWS_PER_TASK = 250_000


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Enable skew handling and limit Arrow batches to 2 MB, unless the session already sets a limit."""
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "2m"))
    return configure_session(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write a few large rows to the shared scratch directory, bucketed so that grouping by `key` avoids a shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, which leaves its data files in place.
    """
    spark = df.sparkSession
    table_name = f"staged{temp_column_name()}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=create_temp_folder(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shard_count(spark: SparkSession, total_size: float, shard_size: float) -> int:
    """Return the number of shards needed to stay within `shard_size`, and at least the shuffle partition count."""
    return max(
        math.ceil(total_size / shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count for a materialized table of small rows. Iterating on a single one never shuffles."""
    return max(1, math.ceil(df.count() / _SHORT_ROWS_PER_TASK))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column | str
) -> DataFrame:
    """Apply `func` to each row's inputs and add the returned tuple as columns, replacing any with the same names.

    Only the input columns are sent to Python, in Arrow batches. The result is wrapped in a generator
    expression to prevent Spark from re-evaluating the UDF for a downstream filter.
    """
    output_schema = StructType.fromDDL(schema)
    result_col = temp_column_name()
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    configure_text_session(df.sparkSession)
    result_df = df.withColumn(result_col, F.explode_outer(F.array(apply(*inputs))))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
