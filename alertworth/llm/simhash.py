"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints within a
small Hamming distance are even closer in at least one segment, so it is enough to probe a small
Hamming ball around each segment and verify the full distance of the candidates.

Fingerprints are deduplicated before the search. Skewed buckets are split into pages, and each task
reduces its edges to a spanning forest, so a group's pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from alertworth.llm.runtime import (
    estimate_partition_count,
    temp_column_name,
    materialize,
    text_bytes,
    with_udf_columns,
)
from alertworth.operators.components import find_connected_components
from alertworth.operators.joins import lookup_join, union_by_name

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 20
_PAGE_ROWS = 1024


class Segment(NamedTuple):
    """A bit range of a fingerprint and the Hamming radius to probe around it."""

    shift: int
    width: int
    radius: int

    def key(self, fingerprint: Column) -> Column:
        """Return the segment's value, with its offset in the high bits so all segments can share one table."""
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        ) + (self.shift << 32)

    def ball(self) -> list[int]:
        """Return every bit mask with at most `radius` bits set."""
        bits = [1 << position for position in range(self.width)]
        return [
            sum(flipped)
            for count in range(self.radius + 1)
            for flipped in combinations(bits, count)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the number of lookups plus random collisions per fingerprint."""
        lookups = sum(math.comb(self.width, count) for count in range(self.radius + 1))
        return lookups * (1 + num_fingerprints / 2**self.width)


def compute_simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    num_shingles = len(words) - size + 1
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(offset, offset + size)
            )
        )
        hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the `fingerprint` of the full `text`, and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    ID in the component. Null text is treated as empty, and fingerprint zero is not special-cased. Rows with a
    null ID get no edges and a null component. Other columns are dropped. Empty input gives empty output.
    """
    hashed_df = with_udf_columns(
        docs,
        lambda text: (compute_simhash(text, shingle_words),),
        "fingerprint long",
        text_bytes(),
    )
    return group_fingerprints(
        materialize(hashed_df.select("doc_id", "fingerprint")), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ID in each group, breaking ties by JSON order, plus all rows with a null ID."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    count_col = temp_column_name()
    min_row_col = temp_column_name()
    min_ids = (
        groups.where(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias(count_col))
    )
    min_ids = materialize(min_ids)
    unique_df, tied_df = (
        docs.join(min_ids.where(cond), "doc_id", "left_semi")
        for cond in (f"{count_col} = 1", f"{count_col} > 1")
    )
    deduped_df = tied_df.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias(min_row_col)
    )
    return union_by_name(
        docs.where(F.col("doc_id").isNull()),
        unique_df,
        deduped_df.select(f"{min_row_col}.*"),
    )


def group_fingerprints(
    hashed_df: DataFrame, max_distance: int = 4, segments: int | None = None
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`.

    The number of `segments` does not affect the result. By default it is chosen from the fingerprint
    count: larger inputs use fewer, wider segments to keep random collisions rare.
    """
    valid_df = hashed_df.where(F.col("doc_id").isNotNull())
    nodes = materialize(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    )
    num_nodes = nodes.count()
    plans = [
        _plan_segments(n, max_distance)
        for n in ([segments] if segments else range(2, max_distance + 3))
    ]
    plan = min(plans, key=lambda plan: sum(segment.cost(num_nodes) for segment in plan))
    forest = materialize(
        _find_neighbours(nodes, plan, max_distance).mapInArrow(
            _spanning_forest, "node long, lesser long"
        )
    )
    labels = nodes.join(
        find_connected_components(forest, "node", estimate_partition_count(forest)),
        "node",
        "left",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("lesser", "node"))
    return lookup_join(hashed_df, labels, "fingerprint").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def _plan_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Choose segments so that any pair within `max_distance` bits is within at least one segment's radius."""
    if not 2 <= num_segments <= _BITS:
        raise ValueError(f"there must be 2 to {_BITS} segments")
    shifts = [_BITS * i // num_segments for i in range(num_segments + 1)]
    radii = [(max_distance + 1 + i) // num_segments - 1 for i in range(num_segments)]
    return [
        Segment(low, high - low, radius)
        for low, high, radius in zip(shifts, shifts[1:], radii)
        if radius >= 0
    ]


def _find_neighbours(
    nodes: DataFrame, plan: list[Segment], max_distance: int
) -> DataFrame:
    """Return each `node` with its `neighbours`, one row per matching page. A key never probes a greater key."""
    fingerprint = F.col("fingerprint")
    entries = nodes.withColumn(
        "key", F.explode(F.array(*[segment.key(fingerprint) for segment in plan]))
    )
    page_counts = materialize(
        entries.groupBy("key").agg(F.ceil(F.count("*") / _PAGE_ROWS).alias("pages"))
    )
    pages = (
        lookup_join(entries, page_counts, "key", "inner")
        .groupBy("key", F.pmod(F.xxhash64(fingerprint), "pages").alias("page"))
        .agg(F.collect_list(F.struct(fingerprint, "node")).alias("members"))
    )

    def build_probe_keys(segment: Segment) -> Column:
        ball = F.transform(
            F.lit(np.array(segment.ball())),
            lambda mask: segment.key(fingerprint).bitwiseXOR(mask),
        )
        return F.filter(ball, lambda key: key <= segment.key(fingerprint))

    def is_neighbour(member: Column) -> Column:
        return F.bit_count(member["fingerprint"].bitwiseXOR(fingerprint)).between(
            1, max_distance
        )

    probes = nodes.withColumn("key", F.explode(F.concat(*map(build_probe_keys, plan))))
    page_probes = lookup_join(probes, page_counts, "key", "inner").withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    )
    matches = lookup_join(page_probes, pages, ["key", "page"], "inner").where(
        F.exists("members", is_neighbour)
    )
    return matches.select(
        "node", F.filter("members", is_neighbour)["node"].alias("neighbours")
    )


def _spanning_forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to one per node in bounded memory, preserving connectivity."""
    buffer = [np.empty((2, 0), np.int64)]
    num_edges = 0
    for batch in batches:
        neighbours = batch["neighbours"]
        nodes = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        buffer.append(np.stack([nodes, neighbours.flatten().to_numpy()]))
        num_edges += len(nodes)
        if num_edges > _EDGE_BATCH_SIZE:
            star_edges = _contract_to_stars(np.hstack(buffer))
            if star_edges.shape[1] > _EDGE_BATCH_SIZE // 2:
                yield pa.record_batch(list(star_edges), ["node", "lesser"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_edges = star_edges.shape[1]
    yield pa.record_batch(
        list(_contract_to_stars(np.hstack(buffer))), ["node", "lesser"]
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]
