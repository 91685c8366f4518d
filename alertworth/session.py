"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Options required for correct results or skew handling. Every job applies them to the session it is given.
REQUIRED_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults, applied only if the session has not already set them.
PREFERRED_OPTIONS = {
    # Evaluating every alert on a payment costs far more than shuffling it, so split skewed partitions aggressively.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A single generated method containing all alerts would be too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's legacy INT96 timestamps have no Parquet statistics, which prevents predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Small partitions keep all cores busy in local mode. Clusters use Spark's larger defaults.
LOCAL_MODE_OPTIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Static options that can only be set at session startup.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the options that the jobs rely on to an existing session."""
    for key, value in REQUIRED_OPTIONS.items():
        spark.conf.set(key, value)
    for key, value in (
        PREFERRED_OPTIONS | (LOCAL_MODE_OPTIONS if is_local_mode(spark) else {})
    ).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit `master` under `spark-submit`, which sets it."""
    builder = SparkSession.builder.appName("alertworth").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL options but its own temporary views."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    return isolated_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
