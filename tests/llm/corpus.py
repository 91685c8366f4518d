"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from alertworth.sources.tables import create_local_dataframe

_SYLLABLES = "ka lo mi ne ru sé tü va ño zi po qua".split()


def generate_sentence(rng: Random, num_words: int) -> str:
    """Generate a sentence of random pseudo-words."""
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")
