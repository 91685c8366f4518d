import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.threshold_search import SortedLists, quantize, top_k_inner_products
from alertworth.sources.tables import create_local_dataframe
from tests.support import read_input_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_k_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("shard_rows, k", [(16_384, 500), (40, 5)])
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(spark, shard_rows, k):
    rng = Random(2)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.choice([3, 4]))]
        for vec_id in range(-20, 60)
    }
    vectors |= {vec_id: [2, 2, 1, 0] for vec_id in range(60, 100)}
    vectors |= {100: [0, 0, 0, 0], 101: [], 102: [2**31 + 1, 3], 103: [2**31 - 1, 1]}
    invalid_rows = [(None, [1, 1]), (200, None), (201, [1, None]), (202, [2**40])]
    vectors_df = create_local_dataframe(
        spark, [*vectors.items(), (3, vectors[3]), *invalid_rows], VECTORS_SCHEMA
    ).withColumn("shard", F.lit("x"))
    top_k_df = top_k_inner_products(vectors_df, vectors_df, k, shard_rows=shard_rows)
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(vectors, list(vectors), k)


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 2)).astype(float)
    query = np.array([[5.0, -3.0]])
    index = SortedLists(vectors)
    packed_scores = index.best(query, 3, np.array([-1]))
    assert sorted(packed_scores[0] // len(vectors)) == sorted(vectors @ query[0])[-3:]
    assert index.rows_scored < len(vectors) / 5


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range_values(spark):
    embeddings_df = create_local_dataframe(
        spark,
        [([0.5, -0.01, None, math.nan, -math.inf, 1e30],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantize("embedding")).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    assert top_k_inner_products(empty_df, empty_df).collect() == []


def test_nearest_vectors_query_matches_brute_force(spark, small_dir):
    rows = read_input_rows(small_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert collect_sorted_rows(
        queries.nearest_vectors(spark, small_dir)
    ) == brute_force_top_k(vectors, query_ids, 20)
