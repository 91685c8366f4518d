"""Tests for the query plan properties that let jobs scale to very large, skewed tables."""

import re
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from alertworth.operators.joins import BloomKeyFilter, lookup_join
from alertworth.operators.ordered import RangePartitionedRows, compute_exact_medians
from alertworth.plans import monitoring, precision, replay, rules
from alertworth.sources.tables import Tables, create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("position"), "id"
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(
    skewed, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), "key")
    )


def test_range_partitioned_rows_match_window_results_without_skew(
    skewed, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    partitioned = RangePartitionedRows.of(skewed, ["key"], ["position"])
    assert (
        partitioned.rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60_000 / 16
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_columns = {
        "sum": F.coalesce(F.sum("id").over(preceding_window), F.lit(0)),
        "previous": F.max("position").over(preceding_window),
    }
    empties_some_partitions = F.abs(F.col("position") / 2.0**63) > 0.7
    for predicate in (F.lit(True), empties_some_partitions):
        actual = partitioned.where(predicate).look_back(
            {"sum": "id"}, {"previous": "position"}
        )
        assert_same_rows(
            actual.rows, skewed.where(predicate).withColumns(window_columns)
        )


def test_medians_are_exact(spark, as_on_a_cluster):
    rng = Random(5)
    rows = [
        (key, value, rng.randint(1, 3))
        for key in range(40)
        for value in rng.sample(range(-99, 99), key + 1)
    ]
    values_by_key = {
        key: [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        for key in range(40)
    }
    medians_df = compute_exact_medians(
        create_local_dataframe(spark, rows, "key int, value int, weight int"),
        ["key"],
        "value",
        "weight",
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(values), median(values)) for key, values in values_by_key.items()
    ]


@pytest.mark.parametrize(
    "job",
    [
        replay.alert_metrics,
        rules.alert_gain_over_rules,
        precision.precision_confidence,
        monitoring.source_reconciliation,
    ],
)
def test_each_table_is_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, small_dir, job
):
    conditions_df = spark.read.parquet(f"{small_dir}/alert_conditions.parquet")
    new_payee_conditions_df = conditions_df.where(
        "table_alias = 'dm' AND sql_op = 'LAST_DAYS'"
    )
    payment_date_bounded_df = conditions_df.join(
        new_payee_conditions_df, "alert_name", "left_anti"
    )
    plan = get_executed_plan(
        job(spark, Tables(spark, small_dir, alert_conditions=payment_date_bounded_df))
    )
    scanned_tables = re.findall(r"Location: .*?/(\w+)\.parquet", plan)
    assert len(scanned_tables) == len(set(scanned_tables)) > 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_replay_pushes_down_timeframe_filters_to_payment_scan(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_executed_plan(replay.alert_hits(spark, small_dir))
    scans = [
        line.partition("PushedFilters")[2].split("ReadSchema")
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    ((pushed_filters, read_schema),) = [
        scan for scan in scans if "model_result" in scan[1]
    ]
    assert (
        "GreaterThanOrEqual(created_at,2023-11-02" in pushed_filters
        and "tags" not in read_schema
    )
    assert set(re.findall(r"\((\w+)[,)]", pushed_filters)) <= {
        "created_at",
        "scheduled_at",
    }
    payee_scans = [
        line for line in plan.splitlines() if "/delivery_methods.parquet" in line
    ]
    assert (
        sum("GreaterThanOrEqual(created_at,2023-11-02" in scan for scan in payee_scans)
        == 1
    )
    assert plan.count("from_json") == 1 and plan.count("/payments.parquet") == 2


def test_replay_semi_joins_decisions_and_labels_before_aggregating(
    spark, small_dir, as_on_a_cluster
):
    plan = get_executed_plan(replay.alert_metrics(spark, small_dir))
    for table in ("decisions", "payment_labels"):
        scan_stage_plan = plan.partition(f"/{table}.parquet")[0].rpartition("Exchange")[
            2
        ]
        assert "LeftSemi" in scan_stage_plan.rpartition("Aggregate")[2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select("id", F.col("id").cast("string").alias("key"))
    filtered_df = BloomKeyFilter(df.where("id < 5000"), "key", 5000).narrow(df, "key")
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives < 1500


def test_audit_sample_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(monitoring.review_audit_sample(spark, small_dir)),
    )
