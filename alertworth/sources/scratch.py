"""Intermediate data stored in the cluster's shared checkpoint folder, so it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from alertworth.session import is_local_mode
from alertworth.sources.filesystem import resolve_hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="alertworth-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = new_folder_path(spark, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return `output_path`, or a new shared folder path if it is None."""
    return new_folder_path(spark, "output") if output_path is None else str(output_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so plans that reuse it do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet so the optimizer sees its actual size.

    A checkpoint inherits its plan's size estimate, which multiplies with every join. Overestimating a
    small table prevents a broadcast join and makes Spark shuffle the other side.
    """
    return _write_scratch_table(rows)[0]


class LoopState:
    """The state table of an iterative job. Each state is materialized as in `written`, and only the latest is kept."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize the next state and return it with the aggregate metrics observed during the write."""
        observation = Observation()
        previous_folder = self._folder
        observed_df = rows.observe(
            observation, *[column.alias(name) for name, column in metrics.items()]
        )
        state_df, self._folder = _write_scratch_table(observed_df)
        if previous_folder:
            fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, previous_folder)
            fs.delete(hadoop_path, True)
        return state_df, observation.get


def _write_scratch_table(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write `rows` to a Parquet folder deleted on application exit, and return the reloaded DataFrame and its path."""
    spark = rows.sparkSession
    folder = create_temp_folder(rows.sparkSession, "table")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder
