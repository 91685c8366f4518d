"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with a small, bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Splitting requires a dedicated shuffle on both sides of the join,
    but a table just aggregated on the join key would reuse its partitioning. `greatest(key, key)`
    forces the planner to add that shuffle without changing the key's value.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        table.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


class BloomKeyFilter:
    """A Bloom filter over a table's keys, used to filter another table at scan time, before any shuffle.

    It has no false negatives and a false positive rate of about 1%. The filter is broadcast and has at
    most `MAX_WORDS` rows of two longs; exceeding four keys per word only raises the false positive rate.
    """

    MAX_WORDS = 1 << 22

    def __init__(self, table: DataFrame, key: str, key_count: int):
        self._words = min(key_count // 4 + 1, self.MAX_WORDS)
        word_index, bitmask = self._place(key)
        self._table = F.broadcast(
            table.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        word_index, bitmask = self._place(key)
        return df.join(
            self._table,
            (word_index == F.col("_word"))
            & (bitmask.bitwiseAND(F.col("_bits")) == bitmask),
            "left_semi",
        )

    def _place(self, key: str) -> tuple[Column, Column]:
        """Hash a key to its word index and a bitmask of its three bit positions in that word."""
        bitmask_sql = " | ".join(
            f"(1L << int((xxhash64(`{key}`) >> {shift}) & 63))" for shift in (0, 6, 12)
        )
        return F.shiftrightunsigned(F.xxhash64(key), 18) % self._words, F.expr(
            bitmask_sql
        )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
