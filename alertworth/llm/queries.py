"""Queries that run the corpus operators on full stored tables and return one row per document or match.

Large outputs such as text and token ids are reported as SHA-256 digests, which is enough to compare two runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.llm import byte_bpe
from alertworth.llm.html_text import extract_main_text
from alertworth.llm.line_dedup import remove_repeated_lines
from alertworth.llm.mixing import assign_cyclic_weights, mix_sources
from alertworth.llm.quality import evaluate_quality
from alertworth.llm.runtime import text_bytes
from alertworth.llm.simhash import group_near_duplicates
from alertworth.llm.suffix_dedup import remove_repeated_passages
from alertworth.llm.threshold_search import quantize, top_k_inner_products
from alertworth.sources.tables import ensure_min_partitions

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and report per-document statistics."""
    deduped = remove_repeated_passages(
        _read_repartitioned(spark, data_dir, "documents", "doc_id"), min_bytes=50
    )
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantized inner product for each vector whose id is divisible by 20."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded = byte_bpe.encode(
        _read_repartitioned(spark, data_dir, "documents", "doc_id"), vocabulary
    )
    return with_token_digests(encoded, vocabulary)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        _read_repartitioned(spark, data_dir, "pages", "page_id")
    ).select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its cluster's minimum id (Hamming distance <= 4)."""
    groups = group_near_duplicates(
        _read_repartitioned(spark, data_dir, "documents", "doc_id"),
        shingle_words=4,
        max_distance=4,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of any length, and return each document's remaining text and removed line numbers."""
    deduped = remove_repeated_lines(
        _read_repartitioned(spark, data_dir, "documents", "doc_id"), min_lines=1
    )
    return deduped.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and rejection reason."""
    return evaluate_quality(
        _read_repartitioned(spark, data_dir, "documents", "doc_id")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_for",
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with at most three copies each."""
    docs = _read_table(spark, data_dir, "documents")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_copies=3
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    """Load the BPE ranks from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return byte_bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def with_token_digests(
    encoded: DataFrame, vocabulary: byte_bpe.Vocabulary, *extra_columns: str
) -> DataFrame:
    """Decode the documents and return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and any extra columns."""
    digests = F.size("ids").cast("long").alias("n_tokens"), F.sha2(
        "packed_ids", 256
    ).alias("ids_sha256")
    decoded = byte_bpe.decode(
        encoded.select("doc_id", "ids", *digests, *extra_columns), vocabulary
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table: str, partition_key: str
) -> DataFrame:
    return ensure_min_partitions(_read_table(spark, data_dir, table), partition_key)
