from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alertworth import Tables
from alertworth.sources import files, filesystem, scratch
from alertworth.sources.batches import split_into_batches
from alertworth.sources.merge_store import MergedTable, MergeStore
from alertworth.sources.tables import (
    InputError,
    collect_definitions,
    create_local_dataframe,
)
from tests.support import make_arrow_table, collect_sorted_rows

TEXT_STRATEGY = st.none() | st.text() | st.text(alphabet="\",\\\r\n\t #'\x00﻿")


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    pairs=st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=30, max_size=60)
)
@example(
    pairs=[
        (None, ""),
        ("", None),
        (None, None),
        ("null", "N/A"),
        ("007", " x "),
        ("a\r\nb", "\r"),
        ('""', "\\"),
    ]
)
def test_round_trip_preserves_arbitrary_strings(
    spark, tmp_path_factory, file_format, pairs
):
    schema = "first string, number int, last string"
    path = str(tmp_path_factory.mktemp("round_trip"))
    df = create_local_dataframe(
        spark,
        [(first, number, last) for number, (first, last) in enumerate(pairs)],
        schema,
    )
    files.write_table(df, path, file_format)
    assert collect_sorted_rows(
        files.read_table(spark, path, file_format, schema)
    ) == collect_sorted_rows(df)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    files.write_table(
        create_local_dataframe(spark, [("x", "y")], "b string, a string"),
        str(tmp_path),
        "csv",
    )
    with pytest.raises(Exception, match="header"):
        files.read_table(spark, str(tmp_path), "csv", "a string, b string").collect()


def test_all_missing_tables_and_columns_are_reported_at_once(spark, tmp_path):
    pq.write_table(
        make_arrow_table("decision_codes", []).drop_columns("subcategory"),
        tmp_path / "decision_codes.parquet",
    )
    with pytest.raises(
        InputError,
        match="payments cannot be read.*decision_codes lacks column subcategory",
    ):
        Tables(spark, tmp_path).require(["payments", "decision_codes"])


def test_tables_load_from_catalog_or_dataframe(spark):
    codes_df = create_local_dataframe(
        spark, [("policy", 1, "extra")], "subcategory string, code_id int, other string"
    )
    codes_df.createOrReplaceGlobalTempView("decision_codes")
    for tables in (
        Tables(spark, "catalog:global_temp"),
        Tables(spark, "nowhere", decision_codes=codes_df),
    ):
        assert tables["decision_codes"].dtypes == [
            ("code_id", "bigint"),
            ("subcategory", "string"),
        ]
        assert collect_sorted_rows(tables["decision_codes"]) == [(1, "policy")]


def test_collect_definitions_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_definitions(spark.range(3), most=3)) == 3
    with pytest.raises(InputError):
        collect_definitions(spark.range(4), most=3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = scratch.LoopState()
    first_df, _ = state.advance(spark.range(5), rows=F.count("*"))
    first_file = first_df.inputFiles()[0]
    second_df, metrics = state.advance(first_df.where("id > 2"), rows=F.count("*"))
    assert (metrics, collect_sorted_rows(second_df)) == ({"rows": 2}, [(3,), (4,)])
    assert not filesystem.exists(spark, first_file)


@pytest.mark.parametrize("values", [[], [None, None], [5, 5, 5], [None, *range(20)]])
def test_batches_contain_each_row_exactly_once(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "position int")
    assert [
        row
        for batch_df in split_into_batches(df, F.col("position"), 4)
        for row in collect_sorted_rows(batch_df)
    ] == collect_sorted_rows(df)


SUMS_TABLE = MergedTable(
    "sums",
    "key int, total bigint",
    lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
)


def test_merge_store_compacts_old_batches_and_retains_earlier_snapshots(
    spark, tmp_path
):
    store = MergeStore(spark, tmp_path)
    for batch_id in range(1, 11):
        store.commit(
            {
                SUMS_TABLE: create_local_dataframe(
                    spark, [(0, batch_id), (batch_id % 2 + 1, 1)], SUMS_TABLE.schema
                )
            }
        )
    assert collect_sorted_rows(store.read(SUMS_TABLE)) == [(0, 55), (1, 5), (2, 5)]
    assert collect_sorted_rows(store.read(SUMS_TABLE, after_batch=3)) == [
        (0, 6),
        (1, 1),
        (2, 2),
    ]
    assert (
        len({path.split("/")[-3] for path in store.parts(SUMS_TABLE).inputFiles()}) == 3
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    other_table = MergedTable("other", "id bigint")
    store = MergeStore(spark, tmp_path)
    batch_df = create_local_dataframe(spark, [(0, 1)], SUMS_TABLE.schema)
    store.commit({SUMS_TABLE: batch_df, other_table: spark.range(1)})
    with pytest.raises(Exception, match="lost"):
        store.commit(
            {
                SUMS_TABLE: batch_df,
                other_table: spark.range(1).where(
                    "assert_true(id > 0, 'lost') IS NULL"
                ),
            }
        )
    assert collect_sorted_rows(store.read(SUMS_TABLE)) == [(0, 1)]

    store.commit({SUMS_TABLE: batch_df, other_table: spark.range(1)})
    assert (store.batch_count(), collect_sorted_rows(store.read(SUMS_TABLE))) == (
        2,
        [(0, 2)],
    )
