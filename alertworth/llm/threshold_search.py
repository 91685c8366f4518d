"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one shard for
one block. It sorts the shard by each dimension, scans each list from its highest-scoring end, scores the
rows it visits, and stops once no unseen row can beat the kth result. Early termination is data-dependent:
it is immediate when a few dimensions dominate, and late for dense, evenly distributed vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.llm.runtime import configure_text_session, materialize

_QUERY_BATCH_SIZE = 128
_FLOAT_EXACT_LIMIT = 2**52
# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Compute floor(scale * x) per component in double precision; null if x is null, non-finite or overflows int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`; ties go to the smaller ID.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Each task holds about
    `shard_rows` rows of each input, which does not affect the result.

    Rows are skipped if the ID, the vector or any component is null, or if the vector is large enough
    that a score could overflow 64 bits. Shorter vectors are zero-padded. Rows are deduplicated by ID,
    keeping the lexicographically greatest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    parallelism = configure_text_session(
        candidates.sparkSession
    ).sparkContext.defaultParallelism
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(
        math.ceil(queries.count() / shard_rows), math.ceil(parallelism / num_shards)
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(
            num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    grouped_queries = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    cogrouped = grouped_queries.cogroup(
        partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    matches = cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of a matrix's rows, sorted separately by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self.rows_scored = 0

    def best(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> np.ndarray:
        """Return each query's top `k` rank keys, padded with -inf. `excluded_rows` gives one row to skip per query.

        With n rows, the rank key is score * n + (n - 1 - row), which orders by score and then by row index.
        Queries scan the lists together, doubling the depth each round, and each stops once it meets its threshold.
        """
        num_rows, num_dims = self._vectors.shape
        top_k = np.full((len(queries), k), -np.inf, queries.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            next_depth = min(num_rows, 2 * depth + 1)
            scanned = np.zeros(num_rows, bool)
            scanned[
                self._rows[
                    num_rows - next_depth : num_rows - depth, (weights > 0).any(axis=0)
                ]
            ] = True
            scanned[self._rows[depth:next_depth, (weights < 0).any(axis=0)]] = True
            scanned[depth:next_depth] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            rank_keys = weights @ self._vectors[new_rows].T * num_rows + (
                num_rows - 1 - new_rows
            ).astype(queries.dtype)
            rank_keys[excluded_rows[active, None] == new_rows] = -np.inf
            top_k[active] = np.partition(
                np.hstack([top_k[active], rank_keys]), len(new_rows), axis=1
            )[:, len(new_rows) :]
            self.rows_scored += len(new_rows)

            lower, upper = self._vectors[
                self._rows[[next_depth - 1, num_rows - next_depth]], np.arange(num_dims)
            ]
            threshold = (weights * np.where(weights > 0, upper, lower)).sum(
                axis=1
            ) * num_rows + (num_rows - 1 - next_depth)
            active = active[top_k[active].min(axis=1) < threshold]
            seen = seen | scanned
            depth = next_depth
        return top_k


def _clean_vectors(df: DataFrame) -> DataFrame:
    squared_length = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.where(
        F.col("vec_id").isNotNull() & (squared_length < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    shard, num_rows = shard.sort_by("vec_id"), len(shard)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, vectors = _to_padded_matrix(block["vector"]), _to_padded_matrix(
        shard["vector"]
    )
    num_dims = min(queries.shape[1], vectors.shape[1])
    max_rank_key = (
        int(abs(queries).max(initial=0)) * int(abs(vectors).max(initial=0)) * num_dims
        + 1
    ) * num_rows
    exact_dtype = np.float64 if max_rank_key < _FLOAT_EXACT_LIMIT else object
    queries, index = queries[:, :num_dims].astype(exact_dtype), SortedLists(
        vectors[:, :num_dims].astype(exact_dtype)
    )

    self_rows = np.searchsorted(vec_ids, query_ids)
    excluded_rows = np.where(
        skip_own_id & (vec_ids.take(self_rows, mode="clip") == query_ids), self_rows, -1
    )
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(block), _QUERY_BATCH_SIZE)
    ]
    top_k = np.vstack(
        [
            index.best(queries[batch], min(k, num_rows), excluded_rows[batch])
            for batch in batches
        ]
    )
    query_indices, match_indices = np.nonzero(top_k > -np.inf)
    rank_keys = top_k[query_indices, match_indices]
    rows = num_rows - 1 - (rank_keys % num_rows).astype(np.int64)
    return pa.table(
        [
            query_ids[query_indices],
            vec_ids[rows],
            (rank_keys // num_rows).astype(np.int64),
        ],
        schema=_MATCH_SCHEMA,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
