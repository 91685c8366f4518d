"""Jobs that replay alerts saved as SQL, which may use their own window functions, aggregations and joins.

A saved query is a single Spark SQL query over the input tables. It must return `payment_id` and may use
the timestamp parameters `:start_at`, `:end_at` and `:today`.

Saved SQL is trusted code. Commands such as DROP or INSERT are rejected, but a query can read any file or
table accessible to the session and call JVM methods. Only users authorised to submit jobs should be
allowed to save queries.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from datetime import datetime, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from alertworth.functions.text import file_label
from alertworth.functions.times import explode_timeframes
from alertworth.operators import alerts, comparison, incremental, queue, reporting
from alertworth.operators.joins import union_by_name
from alertworth.plans import layout, stages
from alertworth.plans.run import Run
from alertworth.plans.shared import Hits, Replay
from alertworth.session import run_concurrently, create_isolated_session
from alertworth.settings import DEFAULTS, Settings, as_utc
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.schemas import INPUT_SCHEMAS
from alertworth.sources.scratch import create_temp_folder, written
from alertworth.sources.tables import (
    InputError,
    Location,
    Tables,
    collect_definitions,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

# Sentinel value of `:end_at` for a timeframe with no upper bound.
END_OF_TIME = datetime(9999, 12, 31, tzinfo=timezone.utc)

# Each query runs its two timeframes concurrently, so the cluster holds broadcasts for at most eight jobs.
_MAX_CONCURRENT_QUERIES = 4

_TIME_BOUND_NAMES = ("start_at", "end_at")
_HITS_SCHEMA = "job string, payment_id string, hits bigint"
_JOB_STATES_SCHEMA = "job string, url string, timeframe string, name string, failed boolean, error string"
_SQL_TERMINATOR_PATTERN = re.compile(r";(?:[\s;]|--[^\n]*+|/\*.*?\*/)*+\Z", re.DOTALL)
# Matches Spark errors caused by storage or executor failures, which do not indicate a faulty query.
_CLUSTER_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE|ExecutorLostFailure|FetchFailed|java\.io\.\w*Exception|SparkContext (was|has been) shut ?down"
)


def saved_sql_replay(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure incremental value by running the saved SQL, one row per saved query and timeframe.

    Every result row counts as a hit, including duplicates. A query that has no text, fails or does not return
    `payment_id` is stored as `failed` with its error and zero metrics, without affecting other queries. First
    decisions and labels are computed once for all queries.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    folder.write(layout.REPLAY_JOBS, list_jobs(tables["saved_queries"], settings))
    folder.write(
        layout.REPLAY_RESULTS,
        measure_jobs(folder.read(layout.REPLAY_JOBS), tables, settings),
    )
    return folder.read(layout.REPLAY_RESULTS).drop("error", "job")


def saved_sql_escalation(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each qualifying alert's saved SQL against the escalation thresholds, one row per alert and timeframe.

    This measures the query shown to analysts and also allows alerts without conditions to be escalated. Only
    the queries of alerts that qualify on precision are run, once each. A failed query has zero metrics and an
    `error`, and does not stop the others. All rows are written as CSV, along with a report of the escalated alerts.
    """
    tables = Tables(spark, data_dir)
    folder = Run(tables, output_dir, settings).through("alert_queries")
    qualifying_alerts = written(
        stages.read_qualifying_alerts(folder, settings).where("fetched")
    )
    metrics = measure_jobs(
        list_jobs(_get_distinct_queries(qualifying_alerts), settings), tables, settings
    )
    gated_metrics = incremental.apply_gate(
        qualifying_alerts.select("alert_name", "url").join(metrics, "url"), settings
    )
    status_columns = {
        "status": F.when(F.col("failed"), "failed").otherwise("ok"),
        "escalated": F.bool_or("passes_threshold").over(
            Window.partitionBy("alert_name")
        ),
    }
    folder.write(layout.SAVED_SQL_VALUE, gated_metrics.withColumns(status_columns))

    results = folder.read(layout.SAVED_SQL_VALUE)
    empty_candidates = folder.empty(layout.RULE_CANDIDATES)
    recommendations = written(
        reporting.build_recommendations(
            folder.read(layout.PRECISION),
            results,
            qualifying_alerts,
            empty_candidates,
            settings,
        )
    )
    sections = reporting.report_sections(recommendations, settings).orderBy(
        "alert_name", "position"
    )
    stages.write_markdown(
        folder, layout.SAVED_SQL_REPORT, stages.bodies(sections), settings
    )
    return results


def saved_sql_agreement(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile each defined alert's saved SQL with its conditions, counting mismatched payments per timeframe.

    Analysts see the SQL, but escalation is based on the conditions, so both should flag the same payments. The
    status is 'agrees' or 'differs', or one of 'no_sql', 'sql_failed' and 'tree_broken', which have no counts.
    The reasons for those statuses are stored, as is every mismatched payment with the side that flagged it.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    stages.store_alert_queries(
        queue.build_review_queue(tables["review_sheet"], settings), tables, folder
    )
    replay = Replay(tables, settings)
    tree_statuses = replay.statuses().select(
        "alert_name", F.col("error").alias("tree_error")
    )
    alert_queries = written(
        folder.read(layout.ALERT_QUERIES)
        .where("fetched")
        .join(tree_statuses, "alert_name", "left_semi")
    )
    job_states, hits = run_jobs(
        list_jobs(_get_distinct_queries(alert_queries), settings), tables, settings
    )

    join_keys = ["alert_name", "timeframe"]
    jobs = tree_statuses.select("*", explode_timeframes(settings)).join(
        alert_queries.join(job_states, "url"), join_keys, "left"
    )
    failure_status = (
        F.when(F.isnull("job"), "no_sql")
        .when(F.col("failed"), "sql_failed")
        .when(F.isnotnull("tree_error"), "tree_broken")
    )
    reason = F.coalesce("error", "tree_error")
    jobs = written(
        jobs.select(
            *join_keys, "job", failure_status.alias("obstacle"), reason.alias("reason")
        )
    )

    sql_hits = hits.join(jobs, "job")
    tree_hits = alerts.explode_alerts(replay.flagged())
    reconciled_hits = comparison.reconcile_hits(
        sql_hits, tree_hits, tables["payment_labels"]
    )
    disagreements = reconciled_hits.where(F.col("side") != "both").join(
        jobs.where(F.isnull("obstacle")), join_keys, "left_semi"
    )
    folder.write(layout.DISAGREEMENTS, disagreements)
    folder.write(
        layout.AGREEMENT,
        comparison.summarise_agreement(jobs, folder.read(layout.DISAGREEMENTS), hits),
    )
    return folder.read(layout.AGREEMENT).drop("reason")


def measure_jobs(jobs: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Run the jobs and compute incremental metrics for each. Failed jobs have zero metrics."""
    job_states, hits = run_jobs(jobs, tables, settings)
    metrics = incremental.aggregate_metrics(
        Hits(tables, hits).outcomes(), ["job"], F.col("hits")
    )
    return incremental.fill_with_zeros(job_states, metrics, ["job"])


def list_jobs(saved_queries: DataFrame, settings: Settings) -> DataFrame:
    """Return one `job` per saved query and timeframe, with its time bounds."""
    return saved_queries.select("*", explode_timeframes(settings)).withColumns(
        {
            "job": F.concat_ws("-", file_label("name", "url"), "timeframe"),
            "start_at": F.col("lower_bound"),
            "end_at": F.coalesce("upper_bound", F.lit(END_OF_TIME)),
        }
    )


def run_jobs(
    jobs: DataFrame, tables: Tables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Run the jobs concurrently and return their states and their hit counts per payment.

    Each saved query writes its hits in a separate Spark action, so a data-dependent error does not affect
    other queries. Storage and cluster failures are re-raised, since zero metrics would look like a valid
    result. The input tables are exposed to the queries as views in an isolated session.
    """
    spark = tables.spark
    scratch = create_temp_folder(tables.spark, "hits")
    job_rows = collect_definitions(
        jobs.withColumns(
            {bound: F.col(bound).cast("string") for bound in _TIME_BOUND_NAMES}
        )
    )
    sandbox = create_isolated_session(spark)
    # Otherwise a single task would process one partition from each timeframe and need enough memory for both.
    sandbox.conf.set("spark.sql.unionOutputPartitioning", "false")
    for table_name in INPUT_SCHEMAS:
        try:
            tables.expose_to(sandbox, table_name)
        except InputError:
            log.info("Table %s is not available to saved queries", table_name)

    jobs_by_url = defaultdict(list)
    for job in job_rows:
        jobs_by_url[job.url].append(job)
    query_runners = [
        partial(_run_query, sandbox, query_jobs, scratch, settings)
        for query_jobs in jobs_by_url.values()
    ]
    results = [
        result
        for query_results in run_concurrently(
            spark, query_runners, _MAX_CONCURRENT_QUERIES
        )
        for result in query_results
    ]

    job_states = [
        (job.job, job.url, job.timeframe, job.name, error is not None, error)
        for job, _, error in results
    ]
    hit_paths = [path for _, path, error in results if error is None]
    log.info(
        "%d saved query jobs succeeded and %d failed",
        len(hit_paths),
        len(job_rows) - len(hit_paths),
    )
    hits = (
        spark.read.schema(_HITS_SCHEMA).parquet(*sorted(set(hit_paths)))
        if hit_paths
        else create_local_dataframe(spark, [], _HITS_SCHEMA)
    )
    return create_local_dataframe(spark, job_states, _JOB_STATES_SCHEMA), hits


def _get_distinct_queries(alert_queries: DataFrame) -> DataFrame:
    """Deduplicate the alerts' saved queries by URL and SQL text."""
    return alert_queries.groupBy("url", "sql_text").agg(
        F.min("alert_name").alias("name")
    )


def _run_query(
    sandbox: SparkSession, jobs: list[Row], scratch: str, settings: Settings
) -> list[tuple[Row, str, str | None]]:
    """Write the hits for one URL's jobs and return a (job, output path, error or None) tuple for each.

    Using a single action lets the timeframes reuse every scan, shuffle and broadcast that does not depend on
    their bounds. If it fails, each job is retried separately, since the error may be specific to one timeframe's
    data. Jobs also run separately if the URL has no SQL text or is duplicated.
    """
    if len(jobs) == len(settings.timeframes) and jobs[0].sql_text is not None:
        path = f"{scratch}/query-{jobs[0].job}"
        try:
            union_by_name(
                *[_count_job_hits(sandbox, job, settings) for job in jobs]
            ).write.parquet(path)
            return [(job, path, None) for job in jobs]
        except (PySparkException, Py4JJavaError):
            log.info(
                "Saved query %r failed as a whole, so each timeframe runs alone",
                jobs[0].name,
            )
    paths = [f"{scratch}/hits-{job.job}" for job in jobs]
    return [
        (job, path, _run_job(sandbox, job, path, settings))
        for job, path in zip(jobs, paths)
    ]


def _run_job(
    sandbox: SparkSession, job: Row, path: str, settings: Settings
) -> str | None:
    """Write the job's hits. Return None on success, or an error message if the query fails."""
    if job.sql_text is None:
        return "the saved query has no text"
    try:
        _count_job_hits(sandbox, job, settings).write.parquet(path)
    except (PySparkException, Py4JJavaError) as exc:
        cause = (
            exc.java_exception.toString()
            if isinstance(exc, Py4JJavaError)
            else str(exc)
        )
        if isinstance(exc, Py4JJavaError) and _CLUSTER_ERROR_PATTERN.search(cause):
            raise
        error = cause.strip().partition("\n")[0]
        log.warning("Saved query %r failed for %s: %s", job.name, job.timeframe, error)
        return error
    return None


def _count_job_hits(sandbox: SparkSession, job: Row, settings: Settings) -> DataFrame:
    """Count the job's `hits` per payment. Aggregating directly over the query lets Spark eliminate its ORDER BY."""
    parameters = {
        "today": settings.today,
        **{
            bound: as_utc(datetime.fromisoformat(job[bound]))
            for bound in _TIME_BOUND_NAMES
        },
    }
    payments = _as_subquery(sandbox, job.sql_text, parameters)
    return (
        payments.groupBy("payment_id")
        .count()
        .toDF("payment_id", "hits")
        .withColumn("job", F.lit(job.job))
    )


def _as_subquery(sandbox: SparkSession, text: str, parameters: dict) -> DataFrame:
    """Select `payment_id` from the SQL text as a subquery, so commands such as DROP or INSERT fail to parse."""

    def select_payment_ids(query: str) -> DataFrame:
        return sandbox.sql(
            f"SELECT CAST(payment_id AS STRING) AS payment_id FROM (\n{query}\n)",
            parameters,
        )

    try:
        return select_payment_ids(text)
    except ParseException:
        if not _SQL_TERMINATOR_PATTERN.search(text):
            raise
        return select_payment_ids(_SQL_TERMINATOR_PATTERN.sub("", text))
