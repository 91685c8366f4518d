"""Split a table's history into consecutive batches so it can be loaded in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_batch_bounds(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[float]:
    """Return approximate quantiles of a numeric or timestamp column that split `df` into similarly sized batches."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    positions = df.select(order_col.cast("double").alias("position"))
    return positions.approxQuantile("position", probabilities, 0.01) or [0.0] * len(
        probabilities
    )


def split_at_bounds(
    df: DataFrame, order_col: Column, bounds: Sequence[float]
) -> list[DataFrame]:
    """Assign each row to exactly one batch by `order_col`. Nulls go in the first batch and ties stay together."""
    if not bounds:
        return [df]
    typed_bounds = [
        F.lit(bound).cast(df.select(order_col).schema[0].dataType) for bound in bounds
    ]
    return [
        df.where(order_col.isNull() | (order_col <= typed_bounds[0])),
        *[
            df.where((order_col > lower) & (order_col <= upper))
            for lower, upper in pairwise(typed_bounds)
        ],
        df.where(order_col > typed_bounds[-1]),
    ]


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    return split_at_bounds(
        df, order_col, compute_batch_bounds(df, order_col, num_batches)
    )
