import json
import logging
import re

import pytest
from pyspark.sql import functions as F

from alertworth.plans.saved_sql import saved_sql_replay
from alertworth.sources.tables import Tables
from tests.support import read_input_rows, make_records, collect_sorted_rows, sql_over

WINDOW_BOUNDS = {
    "last_2w": ("2024-01-17", "9999-12-31"),
    "mature_90_30": ("2023-11-02", "2024-01-01"),
}
UNRUNNABLE_ALERTS = (
    "Midnight Batch",
    "Old Blocklist",
    "Round Thousands",
    "Shared Handset",
)
DATE_RANGE_PREDICATE = "created_at BETWEEN :start_at AND :end_at"

# One recent and one mature payment from the same payer, both approved and both labeled as fraud.
TWO_FRAUD_PAYMENT_TABLES = {
    "payments": make_records(
        "payment_id org_id created_at", ("1", 7, "2024-01-20"), ("2", 7, "2023-12-01")
    ),
    "decisions": make_records(
        "entity_id source decision",
        ("1", "system", "approve"),
        ("2", "system", "approve"),
    ),
    "payment_labels": make_records(
        "payment_id amount is_fraud", ("1", 10, True), ("2", 200, True)
    ),
}

METRICS_SQL = """
    SELECT count(*) AS load, count(*) FILTER (is_fraud) AS fraud,
        coalesce(round(10000 * fraud / nullif(load, 0)) / 100, 0) AS rate,
        coalesce(sum(label.amount) FILTER (is_fraud), 0)::DOUBLE AS volume
    FROM ({}) JOIN payment_labels label USING (payment_id)
    JOIN first_decisions ON entity_id = payment_id AND incremental"""


def to_duckdb_dialect(sql_text: str, start_at: str, end_at: str) -> str:
    for name, value in {
        "start_at": start_at,
        "end_at": end_at,
        "today": "2024-01-31",
    }.items():
        sql_text = sql_text.replace(f":{name}", f"TIMESTAMPTZ '{value}'")
    return re.sub(
        r"get_json_object\(([\w.]+),",
        r"json_extract_string(if(json_valid(\1), \1, NULL),",
        sql_text,
    )


def test_replay_matches_running_each_saved_query_individually(spark, sample_dir):
    expected = []
    for saved_query in read_input_rows(sample_dir, "saved_queries"):
        for timeframe, bounds in WINDOW_BOUNDS.items():
            metrics = (0, 0, 0.0, 0.0)
            failed = saved_query["name"] in UNRUNNABLE_ALERTS
            if not failed:
                query = METRICS_SQL.format(
                    to_duckdb_dialect(saved_query["sql_text"], *bounds)
                )
                (metrics,) = collect_sorted_rows(
                    sql_over(sample_dir).query(query, uses="first_decisions")
                )
            expected.append(
                (saved_query["url"], timeframe, saved_query["name"], *metrics, failed)
            )
    assert collect_sorted_rows(saved_sql_replay(spark, sample_dir)) == sorted(expected)


def test_failures_are_isolated_per_job_and_ddl_and_dml_never_run(
    spark, make_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "alertworth")
    # The malicious SQL statements are synthetic test data.
    sql_by_name = {
        "twice": "SELECT payment_id FROM payments UNION ALL SELECT 1 AS PAYMENT_ID; -- done",
        "semicolon in text": "SELECT payment_id FROM payments WHERE memo <> 'a; -- b'",
        "fails on old data": "SELECT payment_id FROM payments WHERE :start_at > '2024-01-01' OR CAST(memo AS INT) > 0",
        "drops": "DROP VIEW payments",
        "writes": f"INSERT OVERWRITE DIRECTORY '{tmp_path}/planted' USING parquet SELECT payment_id FROM payments",
    }
    tables = make_tables(
        saved_queries=[
            {"url": name, "name": "same name", "sql_text": sql}
            for name, sql in sql_by_name.items()
        ],
        payments=[{"payment_id": "1", "memo": "rent"}],
        decisions=make_records("entity_id source decision", ("1", "system", "approve")),
        payment_labels=make_records("payment_id amount is_fraud", ("1", 10, True)),
    )
    results_df = saved_sql_replay(spark, tables, str(tmp_path))

    assert collect_sorted_rows(
        results_df.where("NOT failed"), "url timeframe manual_review_load fraud_tpv"
    ) == [
        ("fails on old data", "last_2w", 1, 10.0),
        *[("semicolon in text", timeframe, 1, 10.0) for timeframe in WINDOW_BOUNDS],
        *[("twice", timeframe, 2, 20.0) for timeframe in WINDOW_BOUNDS],
    ]
    stored_results = [
        json.loads(path.read_text())
        for path in tmp_path.glob("replay_results/*/*.json")
    ]
    assert len(stored_results) == 10 and all(
        result["failed"] == bool(result["error"]) for result in stored_results
    )
    assert "5 saved query jobs succeeded and 5 failed" in caplog.text
    assert not (tmp_path / "planted").exists()
    assert not spark.catalog.tableExists("payments")


@pytest.mark.parametrize(
    ("text", "volumes"),
    [
        ("SELECT payment_id FROM payments ORDER BY created_at", [210.0, 210.0]),
        (
            f"""SELECT payment_id FROM (
                SELECT *, lag(created_at) OVER (PARTITION BY org_id ORDER BY created_at) AS before_at FROM payments)
            WHERE {DATE_RANGE_PREDICATE} AND before_at IS NULL""",
            [0.0, 200.0],
        ),
    ],
    ids=["without bounds", "window over all history"],
)
def test_timeframe_independent_input_is_scanned_once(spark, make_tables, text, volumes):
    input_dir = make_tables(
        **TWO_FRAUD_PAYMENT_TABLES,
        saved_queries=make_records("url name sql_text", ("u", "Alert", text)),
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(payment_id):
        rows_read.add(1)
        return True

    tables = Tables(
        spark,
        input_dir,
        payments=Tables(spark, input_dir)["payments"].where(count_row("payment_id")),
    )
    assert collect_sorted_rows(
        saved_sql_replay(spark, tables), "timeframe fraud_tpv"
    ) == list(zip(WINDOW_BOUNDS, volumes))
    assert rows_read.value == 2


def test_edge_case_saved_queries_get_separate_result_rows(spark, make_tables):
    bounded_sql = f"SELECT payment_id FROM payments WHERE {DATE_RANGE_PREDICATE}"
    saved_queries = make_records(
        "url name sql_text",
        ("listed twice", "first", bounded_sql),
        ("listed twice", "second", f"{bounded_sql} UNION ALL {bounded_sql}"),
        (None, "no url", bounded_sql),
        ("a", "no text", None),
        ("b", "no rows", f"{bounded_sql} AND amount < 0"),
        ("c", "null ids", f"{bounded_sql} UNION ALL SELECT NULL"),
    )
    results_df = saved_sql_replay(
        spark, make_tables(**TWO_FRAUD_PAYMENT_TABLES, saved_queries=saved_queries)
    )
    expected_volumes = {
        "first": (10, 200),
        "no rows": (0, 0),
        "no text": (0, 0),
        "no url": (10, 200),
        "null ids": (10, 200),
        "second": (20, 400),
    }
    assert collect_sorted_rows(results_df, "name timeframe fraud_tpv failed") == [
        (name, timeframe, volume, name == "no text")
        for name, timeframe_volumes in expected_volumes.items()
        for timeframe, volume in zip(WINDOW_BOUNDS, timeframe_volumes)
    ]
