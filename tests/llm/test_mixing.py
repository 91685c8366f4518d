import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from alertworth.sources.tables import create_local_dataframe
from tests.support import dicts, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows: list[dict]) -> dict[str | None, list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["source"]].append(row)
    return grouped


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_local_dataframe(
        spark,
        [(1, source, "") for source in ("b", None, "é", "B", "b", "")],
        DOCUMENTS_SCHEMA,
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs_df, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_capped_targets_and_meets_them_with_exponential_tilting(spark):
    rng = Random(10)
    doc_sizes = {
        "tiny": [4, 6],
        "small": [*range(1, 20), 10],
        "hot": [20] * 100 + [*range(1, 50)],
        None: [*range(1, 40)],
    }
    doc_sizes |= {"unweighted": [100_000], "wordless": [0]}
    rows = [
        (rng.getrandbits(40), source, "w\t" * size)
        for source in doc_sizes
        for size in doc_sizes[source]
    ]
    rows += [(None, "hot", None), (7, "hot", "a b c"), (7, "hot", "a b c")]
    weights_df = create_local_dataframe(
        spark,
        [("tiny", 5), ("small", 1), ("hot", 2), (None, 2), ("wordless", 9)],
        WEIGHTS_SCHEMA,
    )
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"size": F.lit("x"), "key": F.lit("mine")}
    )
    budget = 4000 / (sum(map(sum, doc_sizes.values())) + 6)
    mixed_df = mix_sources(docs_df, weights_df, budget)
    rows_by_source = group_by_source(dicts(mixed_df))

    targets = {
        "tiny": 30,
        "small": 600,
        "hot": 1685,
        None: 1685,
        "unweighted": 0,
        "wordless": 0,
    }
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, source_rows in rows_by_source.items():
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            targets[source], abs=0.5
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], abs=6
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["rate"] <= 3
            for row in source_rows
        )
    for source in ("hot", None):
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows_by_source[source]
            if 0 < row["rate"] < 3
        ]
        assert max(tilts) == pytest.approx(min(tilts))
    assert explode_copies(mixed_df).count() == sum(
        row["copies"] for source_rows in rows_by_source.values() for row in source_rows
    )
    assert collect_sorted_rows(
        mix_sources(docs_df.repartition(3), weights_df, budget)
    ) == collect_sorted_rows(mixed_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,))).collect() == []


def test_source_mix_query_meets_source_targets(spark, sample_dir):
    rows_by_source = group_by_source(dicts(queries.source_mix(spark, sample_dir)))
    total_words = sum(
        row["size"] for source_rows in rows_by_source.values() for row in source_rows
    )
    assert sum(
        source_rows[0]["target"] for source_rows in rows_by_source.values()
    ) == pytest.approx(total_words)
    for source_rows in rows_by_source.values():
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.01
        )
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in source_rows)
