"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

Documents are processed in blocks. Each block is pre-tokenized into words and dictionary-encoded. The
distinct words are hash-partitioned, so every block sends a given word to the same task, and even the
most frequent word is shuffled only once per block. The token ids are then joined back to the blocks,
which are never shuffled, and expanded into the original word order.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    compress_arrays,
    group_indices_by_key,
    decompress_arrays,
)
from alertworth.llm.runtime import (
    corpus_bytes,
    configure_text_session,
    temp_column_name,
    shard_count,
    materialize_bucketed,
    text_bytes,
)
from alertworth.sources.tables import create_local_dataframe

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BYTES_PER_SHARD = 64 << 20
_DOCUMENTS_PER_BATCH = 256
_RARE_WORD_CODE = 255
_BLOCK_SCHEMA = "block string, doc_ids array<long>, layout binary, words array<struct<shard: int, parcel: binary>>"


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens to merge ranks, which also serve as token ids. Its size is limited because it is broadcast."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if (
            sum(map(len, self.ranks))
            + _TOKEN_ID_DTYPE.itemsize * max(self.ranks.values(), default=0)
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"the vocabulary is larger than {MAX_VOCABULARY_BYTES} bytes"
            )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("two tokens have the same rank")

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_bytes(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, self.ranks.items(), "bytes binary, id int")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id`, `ids` and `packed_ids` (little-endian uint32).

    No special tokens are added. Null or empty text produces no token ids. Duplicate rows and null
    `doc_id` values are preserved, other columns are dropped, and empty input gives an empty result.
    `block_bytes` sets how much text a task buffers at once (at least one whole document) and does
    not affect the output.
    """
    spark = configure_text_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    num_shards = shard_count(spark, corpus_bytes(texts), _TEXT_BYTES_PER_SHARD)
    broadcast_ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    pattern = regex.compile(vocabulary.pattern)

    pretokenized = texts.mapInArrow(
        lambda batches: _split(batches, pattern, num_shards, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize_bucketed(pretokenized, "block", num_shards)
    encoded_words = (
        blocks.select("block", F.inline("words"))
        .repartitionById(num_shards, "shard")
        .mapInArrow(
            lambda batches: _encode_words(batches, broadcast_ranks.value),
            "block string, shard int, parcel binary",
        )
    )
    cogrouped = (
        blocks.select("block", "doc_ids", "layout")
        .groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _reassemble_documents, "doc_id long, ids array<int>, packed_ids binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the `ids` column with `decoded`.

    A null or empty array decodes to empty bytes, and a null or unknown id decodes to U+FFFD. The
    vocabulary is sent to every task as a lookup array indexed by token id, which avoids both
    shuffling the input and exploding it into one row per token.
    """
    spark = encoded.sparkSession
    lookup_column = temp_column_name()
    all_ids = spark.range(max(vocabulary.ranks.values()) + 1, numPartitions=1)
    tokens = all_ids.join(F.broadcast(vocabulary.token_bytes(spark)), "id", "left")
    tokens_by_id = F.sort_array(
        F.collect_list(F.struct("id", F.col("bytes").cast("string").alias("bytes")))
    )["bytes"]
    token_strings = F.transform(
        F.coalesce("ids", F.array()), lambda token_id: F.get(lookup_column, token_id)
    )
    decoded = F.array_join(token_strings, "", "\N{REPLACEMENT CHARACTER}").cast(
        "binary"
    )
    return (
        encoded.withColumn(lookup_column, tokens.agg(tokens_by_id).scalar())
        .withColumn("decoded", decoded)
        .drop("ids", lookup_column)
    )


def _split(
    batches: Iterable[pa.RecordBatch],
    pattern: regex.Pattern,
    num_shards: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    word_counts = []
    words = []
    buffered_bytes = 0
    for batch in batches:
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        words_per_doc = [pattern.findall(text, concurrent=False) for text in texts]
        doc_ids += batch["doc_id"].to_pylist()
        word_counts += map(len, words_per_doc)
        words.append(pa.array(words_per_doc, pa.list_(pa.string())).flatten())
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(doc_ids, word_counts, words, num_shards)
            doc_ids = []
            word_counts = []
            words = []
            buffered_bytes = 0
    if doc_ids:
        yield _build_block(doc_ids, word_counts, words, num_shards)


def _build_block(
    doc_ids: list[int | None],
    word_counts: list[int],
    words: list[pa.Array],
    num_shards: int,
) -> pa.RecordBatch:
    """Dictionary-encode a block as one row. Words are indexed by descending frequency so most indices fit in a byte."""
    dict_array = pa.concat_arrays(words).dictionary_encode()
    codes = dict_array.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    distinct_words = dict_array.dictionary.take(frequency_order)
    word_indices = np.argsort(frequency_order).astype(np.int32)[codes]
    hashes = np.fromiter(
        map(
            zlib.crc32, distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ),
        np.int64,
    )
    shard_ids = (hashes % num_shards).astype(np.int32)
    payloads = []
    for shard, indices in group_indices_by_key(shard_ids):
        word_bytes, offsets = flatten_strings(distinct_words.take(indices))
        payloads.append(
            (shard, compress_arrays(np.diff(offsets).astype(np.int32), word_bytes))
        )
    common_indices = np.minimum(word_indices, _RARE_WORD_CODE).astype(np.uint8)
    rare_indices = word_indices[word_indices >= _RARE_WORD_CODE]
    return pa.record_batch(
        {
            "block": [uuid.uuid4().hex],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "layout": [
                compress_arrays(
                    np.array(word_counts, np.int32),
                    shard_ids,
                    common_indices,
                    rare_indices,
                )
            ],
            "words": pa.array(
                [payloads],
                pa.list_(pa.struct({"shard": pa.int32(), "parcel": pa.binary()})),
            ),
        }
    )


def _encode_words(
    batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each payload of words into a payload of token ids, caching the result for each distinct word."""
    tokenizer = tiktoken.Encoding(
        "whole words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    @cache
    def encode_word(word: bytes) -> bytes:
        return np.array(
            tokenizer.encode_ordinary(word.decode()), _TOKEN_ID_DTYPE
        ).tobytes()

    def encode_payload(payload: bytes) -> bytes:
        sizes, word_bytes = decompress_arrays(payload, np.int32, np.uint8)
        encoded = list(
            map(
                encode_word,
                to_binary_array(word_bytes, sizes).to_numpy(zero_copy_only=False),
            )
        )
        return compress_arrays(
            np.fromiter(map(len, encoded), np.int32),
            np.frombuffer(b"".join(encoded), _TOKEN_ID_DTYPE),
        )

    for batch in batches:
        encoded_payloads = pa.array(
            map(encode_payload, batch["parcel"].to_pylist()), pa.binary()
        )
        yield pa.record_batch(
            {
                "block": batch["block"],
                "shard": batch["shard"],
                "parcel": encoded_payloads,
            }
        )


def _reassemble_documents(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Expand the per-word token ids in `answers` into the original word order and split them into documents."""
    word_counts, shard_ids, common_indices, rare_indices = decompress_arrays(
        block["layout"][0].as_py(), np.int32, np.int32, np.uint8, np.int32
    )
    word_indices = common_indices.astype(np.int32)
    word_indices[common_indices == _RARE_WORD_CODE] = rare_indices
    shard_arrays = [
        decompress_arrays(payload, np.int32, _TOKEN_ID_DTYPE)
        for payload in answers.sort_by("shard")["parcel"].to_pylist()
    ]
    ids_by_shard = pa.chunked_array(
        [to_binary_array(ids, sizes) for sizes, ids in shard_arrays], pa.large_binary()
    )
    ids_by_word = ids_by_shard.combine_chunks().take(
        np.argsort(np.argsort(shard_ids, kind="stable"))
    )
    data, word_offsets = flatten_strings(ids_by_word.take(word_indices))
    doc_offsets = word_offsets[sizes_to_offsets(word_counts)]
    documents = pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "ids": pa.ListArray.from_arrays(
                pa.array(doc_offsets // _TOKEN_ID_DTYPE.itemsize, pa.int32()),
                data.view("<i4"),
            ),
            "packed_ids": to_binary_array(data, np.diff(doc_offsets)).cast(pa.binary()),
        }
    )
    return pa.Table.from_batches(documents.to_batches(_DOCUMENTS_PER_BATCH))
