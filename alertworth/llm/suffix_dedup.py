"""Remove passages that already appear in an earlier document, using a sharded suffix array.

A window is the first `min_bytes` bytes of a suffix. Its anchor (minimizer) is the short substring with
the smallest hash. Identical windows have the same anchor at the same offset, so the anchor serves as
the shard key. Adjacent windows usually share an anchor and are shuffled together as one chunk, which
cuts shuffle volume from `min_bytes` times the corpus size to about four times. Each shard sorts its
suffixes and finds duplicates as runs of equal ones. Hashes only partition the data; matching compares bytes.

To prevent skew from frequently repeated text, identical chunks are deduplicated before the shuffle,
and the windows of any shard that would still be skewed are redistributed individually.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.llm.arrays import (
    to_binary_array,
    flatten_strings,
    compress_arrays,
    concat_ranges,
    group_indices_by_key,
    decompress_arrays,
)
from alertworth.llm.runtime import (
    corpus_bytes,
    configure_text_session,
    temp_column_name,
    shard_count,
    materialize,
    text_bytes,
    with_udf_columns,
)
from alertworth.llm.suffix_sort import WORD_BYTES, SuffixArray, to_uint64_words

_POSITION_BITS = 16
_BLOCK_SIZE = 1 << _POSITION_BITS
_BUFFER_BYTES = 32 << 20
_SHARDS_PER_TASK = 4
_SKEW_FACTOR = 3
_LOAD_SAMPLE_FRACTION = 0.02
# Fibonacci hashing multiplier: the odd integer closest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PAYLOAD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "settled": pa.bool_(), "parcel": pa.binary()}
)
_RESULT_SCHEMA = "removed_spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs in a document with a smaller `doc_id`.

    Adds `removed_spans`, the merged spans as half-open offsets into the UTF-8 bytes of `text`, and
    `kept`, the remaining bytes, which may contain partial characters. Matches use the original input and
    never cross documents. `shard_bytes` sets how much a task sorts at once and does not affect the result.

    Null text is treated as empty. Rows with the same ID count as one document: they do not match each
    other and have the same offsets removed. Rows with a null ID are excluded from matching and kept intact.
    Other columns pass through unless they share a name with an added column. Empty input gives empty output.
    """
    if not WORD_BYTES <= min_bytes <= 1000:
        raise ValueError(f"min_bytes must lie between {WORD_BYTES} and 1000")
    spark = configure_text_session(docs.sparkSession)
    spans_col = temp_column_name()
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    layout = _plan_shards(texts, min_bytes, shard_bytes)
    spans = (
        texts.mapInArrow(layout.parcels, "shard long, settled boolean, parcel binary")
        .repartition(
            shard_count(spark, layout.shards + layout.spare_shards, _SHARDS_PER_TASK),
            "shard",
        )
        .groupBy("shard")
        .applyInArrow(layout.searcher(), "doc_id long, start int, end int")
    )
    doc_spans = (
        materialize(spans)
        .groupBy("doc_id")
        .agg(F.array(*map(F.collect_list, ("start", "end"))).alias(spans_col))
    )
    return with_udf_columns(
        docs.join(doc_spans, "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
        text_bytes(),
        spans_col,
    ).drop(spans_col)


def _plan_shards(texts: DataFrame, window: int, shard_bytes: int) -> _ShardLayout:
    """Derive the shard count from the corpus size and sample to predict skewed shards (at most a third of them)."""
    layout = _ShardLayout(window, shard_bytes)
    windows_per_chunk = (layout.anchor_places + 1) / 2
    chunk_bytes = windows_per_chunk + window - 1
    shuffle_bytes = corpus_bytes(texts) * chunk_bytes / windows_per_chunk
    layout = replace(
        layout, shards=shard_count(texts.sparkSession, shuffle_bytes, shard_bytes)
    )
    sampled_loads = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        layout.loads, "shard long, bytes long"
    )
    estimated_loads = sampled_loads.groupBy("shard").agg(
        (F.sum("bytes") / _LOAD_SAMPLE_FRACTION).alias("bytes")
    )
    skewed_loads = dict(
        estimated_loads.where(F.col("bytes") > _SKEW_FACTOR * shard_bytes).collect()
    )
    overflow_bytes = (
        sum(skewed_loads.values()) * windows_per_chunk * window / chunk_bytes
    )
    return replace(
        layout,
        crowded=np.array(sorted(skewed_loads)),
        spare_shards=math.ceil(overflow_bytes / shard_bytes),
    )


@dataclass(frozen=True)
class _ShardLayout:
    """The assignment of windows to shards, with the map-side and reduce-side logic of the shuffle.

    Chunk batches have the columns `doc_id`, `start` (document offset), `anchor` (chunk offset), `bytes` and `shard`.
    """

    window: int
    shard_bytes: int
    shards: int = 1
    crowded: np.ndarray | None = None
    spare_shards: int = 0

    @property
    def anchor_bytes(self) -> int:
        return max(WORD_BYTES, 2 * self.window // 5)

    @property
    def anchor_places(self) -> int:
        return self.window - self.anchor_bytes + 1

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes the documents would send to each shard."""
        for chunks, _ in self._folded_pieces(batches):
            shards, shard_indices = np.unique(
                chunks["shard"].to_numpy(), return_inverse=True
            )
            sizes = np.bincount(
                shard_indices, np.diff(flatten_strings(chunks["bytes"])[1])
            )
            yield pa.record_batch({"shard": shards, "bytes": sizes.astype(np.int64)})

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield compressed shuffle payloads: chunks grouped by shard, plus spans found by map-side deduplication."""
        for chunks, spans in self._folded_pieces(batches):
            rows = [
                {
                    "shard": shard,
                    "settled": False,
                    "parcel": _compress_chunks(chunks.take(indices)),
                }
                for shard, indices in group_indices_by_key(chunks["shard"].to_numpy())
            ]
            if len(spans):
                payload = compress_arrays(
                    *(column.to_numpy() for column in spans.columns)
                )
                rows.append(
                    {
                        "shard": len(payload) % self.shards,
                        "settled": True,
                        "parcel": payload,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _PAYLOAD_SCHEMA)

    def searcher(self):
        """Return a function that finds the duplicate spans in one shard's payloads."""

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            buffered_bytes = 0
            limit = _SKEW_FACTOR * self.shard_bytes
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["settled"]:
                    yield _build_span_batch(
                        *decompress_arrays(row["parcel"], np.int64, np.int32, np.int32)
                    )
                    continue
                buffer.append(_decompress_chunks(row["parcel"]))
                buffered_bytes += buffer[-1].nbytes
                if buffered_bytes > limit:
                    chunks, spans = _deduplicate_chunks(_drain_buffer(buffer))
                    buffer = [chunks]
                    buffered_bytes = chunks.nbytes
                    limit = max(limit, 2 * chunks.nbytes)
                    yield spans
            if buffer:
                yield self._repeated_spans(_drain_buffer(buffer))

        return search

    def _folded_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        buffer, buffered_bytes = [], 0
        for chunks in (chunks for batch in batches for chunks in self._pieces(batch)):
            buffer.append(chunks)
            buffered_bytes += chunks.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                buffered_bytes = 0
                yield _deduplicate_chunks(_drain_buffer(buffer))
        if buffer:
            yield _deduplicate_chunks(_drain_buffer(buffer))

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Chunk the concatenated texts at anchor changes and document boundaries, skipping cross-document windows."""
        doc_ids, (text, bounds) = batch["doc_id"].to_numpy(), flatten_strings(
            batch["text"]
        )
        doc_splits = np.concatenate([bounds, bounds - self.window + 1])
        for offset in range(0, len(text) - self.window + 1, _BLOCK_SIZE):
            block = text[offset : offset + _BLOCK_SIZE + self.window - 1]
            anchors = self._anchors(block)
            is_split = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_split[
                doc_splits[(doc_splits > offset) & (doc_splits < offset + len(anchors))]
                - offset
            ] = True
            splits = np.flatnonzero(is_split)
            within_doc = (
                offset + splits[:-1] + self.window
                <= bounds[np.searchsorted(bounds, offset + splits[:-1], "right")]
            )
            starts, window_counts, shards = self._route(
                block, anchors, splits[:-1][within_doc], np.diff(splits)[within_doc]
            )
            rows = np.searchsorted(bounds, offset + starts, "right") - 1
            sizes = window_counts + self.window - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": (offset + starts - bounds[rows]).astype(np.int32),
                    "anchor": (anchors[starts] - starts).astype(np.int16),
                    "bytes": to_binary_array(
                        block[concat_ranges(starts, sizes)], sizes
                    ),
                    "shard": shards,
                }
            )

    def _anchors(self, block: np.ndarray) -> np.ndarray:
        """Return the position of each window's leftmost minimizer. Positions are packed into the hashes' low bits."""
        count = len(block) - self.anchor_bytes + 1
        position_mask = np.uint64(2 * _BLOCK_SIZE - 1)
        hashes = _hash_windows(
            to_uint64_words(block).astype(np.uint64), slice(count), self.anchor_bytes
        )
        min_hashes = hashes & ~position_mask | np.arange(count, dtype=np.uint64)
        width = 1
        while width < self.anchor_places:
            step = min(width, self.anchor_places - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (min_hashes & position_mask).view(np.int64)

    def _route(
        self,
        block: np.ndarray,
        anchors: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign chunks to shards. Chunks of skewed shards are split into single windows and sent to spare shards."""
        words = to_uint64_words(block)
        shards = (
            _hash_windows(words, anchors[starts], self.anchor_bytes)
            % np.uint64(self.shards)
        ).view(np.int64)
        if not self.spare_shards:
            return starts, window_counts, shards
        unskewed = (
            self.crowded.take(np.searchsorted(self.crowded, shards), mode="clip")
            != shards
        )
        window_starts = concat_ranges(starts[~unskewed], window_counts[~unskewed])
        spare_ids = self.shards + (
            _hash_windows(words, window_starts, self.window)
            % np.uint64(self.spare_shards)
        ).view(np.int64)
        return (
            np.r_[starts[unskewed], window_starts],
            np.r_[window_counts[unskewed], np.ones_like(window_starts)],
            np.r_[shards[unskewed], spare_ids],
        )

    def _repeated_spans(self, chunks: pa.RecordBatch) -> pa.RecordBatch:
        """Sort the windows, bucketed by anchor and anchor offset, and find those that also occur under a smaller ID.

        All windows in a chunk overlap at its anchor, so the chunk's duplicate windows form a single span.
        """
        doc_ids, starts, anchors = (
            chunks[name].to_numpy() for name in ("doc_id", "start", "anchor")
        )
        text, bounds = flatten_strings(chunks["bytes"])
        buckets = _hash_windows(
            to_uint64_words(text), bounds[:-1] + anchors, self.anchor_bytes
        )
        bucket_order = np.argsort(buckets)
        counts = np.unique(buckets[bucket_order], return_counts=True)[1]
        candidates = bucket_order[np.repeat(counts > 1, counts)]
        candidate_anchors = anchors[candidates]
        max_offsets = np.diff(bounds)[candidates] - self.window
        span_starts, span_ends = np.zeros((2, len(chunks)), np.int32)
        for anchor_offset in range(self.anchor_places):
            offsets = candidate_anchors - anchor_offset
            in_bounds = (offsets >= 0) & (offsets <= max_offsets)
            chunk_indices = candidates[in_bounds]
            offsets = offsets[in_bounds]
            if len(chunk_indices) < 2:
                continue
            suffixes = SuffixArray(
                text,
                bounds[chunk_indices] + offsets,
                buckets[chunk_indices],
                self.window,
            )
            suffix_doc_ids = doc_ids[chunk_indices[suffixes.order]]
            min_doc_ids = np.minimum.reduceat(
                suffix_doc_ids, np.flatnonzero(suffixes.heads)
            )[np.cumsum(suffixes.heads) - 1]
            duplicate_windows = suffixes.order[suffix_doc_ids > min_doc_ids]
            matched_chunks = chunk_indices[duplicate_windows]
            span_starts[matched_chunks] = offsets[duplicate_windows]
            span_ends[matched_chunks] = np.maximum(
                span_ends[matched_chunks], offsets[duplicate_windows] + self.window
            )
        return _build_span_batch(
            doc_ids, starts + span_starts, starts + span_ends
        ).filter(span_ends > 0)


def _hash_windows(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each start offset."""
    hashes = np.uint64(length)
    for shift in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
        hashes = (hashes ^ words[shift:][starts]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _deduplicate_chunks(
    chunks: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep the copies of each chunk with the smallest `doc_id`, and return the rest as whole-chunk duplicate spans."""
    doc_ids = chunks["doc_id"].to_numpy()
    starts = chunks["start"].to_numpy()
    content_ids = chunks["bytes"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(chunks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    sizes = np.diff(flatten_strings(chunks["bytes"])[1])
    return chunks.filter(~is_duplicate), _build_span_batch(
        doc_ids, starts, starts + sizes
    ).filter(is_duplicate)


def _drain_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer to avoid keeping two copies in memory."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _compress_chunks(chunks: pa.RecordBatch) -> bytes:
    text, bounds = flatten_strings(chunks["bytes"])
    id_deltas = np.diff(chunks["doc_id"].to_numpy(), prepend=0)
    sizes = np.diff(bounds).astype(np.int16)
    return compress_arrays(
        id_deltas, chunks["start"].to_numpy(), chunks["anchor"].to_numpy(), sizes, text
    )


def _decompress_chunks(payload: bytes) -> pa.RecordBatch:
    id_deltas, starts, anchors, sizes, text = decompress_arrays(
        payload, np.int64, np.int32, np.int16, np.int16, np.uint8
    )
    return pa.record_batch(
        {
            "doc_id": np.cumsum(id_deltas),
            "start": starts,
            "anchor": anchors,
            "bytes": to_binary_array(text, sizes),
        }
    )


def _remove_spans(
    text: bytes, found: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge the spans in `found`, given as `[starts, ends]`, and remove them from `text`."""
    if found is None:
        return [], text
    starts, ends = np.sort(np.minimum(found, len(text)))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = [starts[0], *starts[gaps + 1]], [*ends[gaps], ends[-1]]
    remaining_text = b"".join(
        text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
    )
    return [
        (start, end) for start, end in zip(starts, ends) if start < end
    ], remaining_text
