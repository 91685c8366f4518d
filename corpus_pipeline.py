"""Build a mixed and tokenized training corpus from raw documents.

    spark-submit corpus_pipeline.py <folder holding documents.parquet> <output folder>

Each stage takes a SparkSession, the previous stage's output and the input folder. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.llm import byte_bpe
from alertworth.llm.line_dedup import remove_repeated_lines
from alertworth.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from alertworth.llm.quality import evaluate_quality
from alertworth.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_vocabulary,
    with_token_digests,
)
from alertworth.llm.runtime import materialize
from alertworth.llm.simhash import drop_near_duplicates
from alertworth.session import build_session
from alertworth.sources.tables import ensure_min_partitions


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including documents with null text."""
    filtered_df = evaluate_quality(
        _pack_passthrough_columns(ensure_min_partitions(docs, "doc_id"))
    ).where("kept")
    return _restore_columns(filtered_df, "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of any length, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(
        _pack_passthrough_columns(ensure_min_partitions(docs, "doc_id")), min_lines=1
    )
    return _restore_columns(
        deduped_df.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")),
        "text",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(
        ensure_min_partitions(docs, "doc_id"), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting zero to three copies of each document."""
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.0,
        max_copies=3,
    )
    return _restore_columns(explode_copies(mixed_df), "text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its `packed_ids`, token count, and digests of the IDs and decoded text."""
    vocabulary = load_multilingual_vocabulary()
    return with_token_digests(
        byte_bpe.encode(ensure_min_partitions(docs, "doc_id"), vocabulary),
        vocabulary,
        "packed_ids",
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack passthrough columns into a `row` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "source",
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _restore_columns(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack the `row` struct, updating `text` and `n_chars` from `text_column`."""
    row = (
        F.col("row")
        .withField("text", F.col(text_column))
        .withField("n_chars", F.length(text_column).cast("long"))
    )
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("input", help="a folder holding documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
