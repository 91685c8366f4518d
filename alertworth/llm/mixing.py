"""Mix sources to target weights using entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among the sampling rates that meet each source's target word count, the mix uses those closest in
relative entropy to sampling every document once. They have the form min(cap, exp(tilt * size)), with
one exponential tilt per source, solved by Newton's method on the convex dual. Upsampling therefore
repeats long documents most and downsampling drops them first, which meets the targets while changing
few documents. The rates are then rounded to integer copy counts.

No step collects a whole source into one task, and per-source state stays in DataFrames at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.llm.runtime import (
    estimate_partition_count,
    temp_column_name,
    materialize,
)
from alertworth.operators.joins import lookup_join
from alertworth.operators.ordered import RangePartitionedRows, add_row_numbers
from alertworth.session import configure_session
from alertworth.sources.scratch import LoopState

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-4
# Sum in decimal and fixed-point arithmetic so that results do not depend on row order.
_DECIMAL_TYPE = "decimal(38,6)"
_FIXED_POINT_SCALE = 1 << 20
_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies", "taken")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight`, cycling through `weights` over sources by code point, nulls last."""
    sources = docs.select("source", _source_key().alias("key")).distinct()
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.array(*[F.lit(float(value)) for value in weights])[weight_index]
    return add_row_numbers(sources, ["key"], "place").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the number of `copies` to sample of each document. Deterministic for a given input and `seed`.

    `budget` times the total word count is allocated to sources by `weight`. Each target is capped at
    `max_copies` times the source size and the excess is redistributed; if every source is capped, the
    mix falls short of the budget. Also adds `size` (word count of `text`), `source_size`, `target` (per
    source), `rate` (copies before rounding) and `taken` (size times copies). Each source deviates from
    its target by less than its longest document, and usually by only a few words.

    Null is treated as a regular source. Sources without a positive weight, and texts that are null or
    have no words, get zero copies. Duplicates on `doc_id`, `source` and `text` all count and get the same
    number of copies. Other columns pass through unless an added column has the same name. Empty input
    returns an empty DataFrame.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    configure_session(docs.sparkSession)
    doc_key = F.struct(
        F.xxhash64(F.lit(seed), "doc_id", _source_key(), "text").alias("hash"), "doc_id"
    )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        _source_key().alias("key"), doc_key.alias("identity"), word_count.alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy("key", "identity", "size").agg(F.sum("size").alias("words"))
    )
    histogram = materialize(
        unique_docs.groupBy("key", "size").agg(F.sum("words").alias("words"))
    )
    histogram = histogram.coalesce(estimate_partition_count(histogram))

    tilts = _solve_tilts(
        histogram, _allocate_targets(histogram, weights, budget, max_copies), max_copies
    )
    doc_rates = lookup_join(unique_docs, tilts, "key", "inner").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    mixed = _round_rates(doc_rates.drop("tilt")).withColumn(
        "taken", F.col("size") * F.col("copies")
    )

    join_key = temp_column_name()
    result_col = temp_column_name()
    results = mixed.select(
        F.col("identity").alias(join_key), F.struct(*_ADDED_COLUMNS).alias(result_col)
    )
    joined = docs.withColumn(join_key, doc_key).join(results, join_key)
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in _ADDED_COLUMNS}
    ).drop(join_key, result_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a one-based `copy` index."""
    return mixed.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_key() -> Column:
    """Return a non-null key that preserves the sort order of `source`, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, min(cap, weight * level), by water-filling until the budget is used.

    Sources saturate in order of cap / weight. Assuming the first n are saturated gives a lower bound
    on the level that is exact for some n, so the true level is the maximum of these candidates.
    """
    sum_of_squares = F.sum(F.col("words").cast(_DECIMAL_TYPE) * F.col("size")).cast(
        "double"
    )
    sizes = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"), sum_of_squares.alias("squares")
    )
    weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    valid_weights = (
        weights.where(weight > 0)
        .groupBy(_source_key().alias("key"))
        .agg(F.max(weight).alias("weight"))
    )
    sources = materialize(
        sizes.join(valid_weights, "key", "left").withColumn(
            "cap", F.col("source_size") * max_copies
        )
    )

    exact_weight = F.col("weight").cast("decimal(38,18)")
    quota = budget * sources.agg(F.sum("source_size")).scalar()
    ordered = RangePartitionedRows.of(
        sources.where(F.col("weight") > 0), [], [F.col("cap") / F.col("weight"), "key"]
    )
    prefixes = ordered.look_back(
        {"full_words": "cap", "full_weight": exact_weight}
    ).rows
    free_weight = (
        sources.agg(F.sum(exact_weight)).scalar() - F.col("full_weight")
    ).cast("double")
    level = prefixes.select(
        F.try_divide(quota - F.col("full_words"), free_weight).alias("level")
    ).agg(F.max("level"))
    share = F.coalesce(F.col("weight") * (level.first()[0] or 0.0), F.lit(0.0))
    return sources.select(
        "key",
        "source_size",
        "squares",
        F.least(F.col("cap").cast("double"), share).alias("target"),
    )


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected copies. Capped and excluded sources have no finite tilt, so are special-cased."""
    return (
        F.when((F.col("size") == 0) | (F.col("target") <= 0), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(
            F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))
        )
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for all source tilts at once by Newton's method, with one pass over the size histogram per iteration.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. Falls back
    to bisection when a step would leave the bracket around the root, which can happen when rates hit the cap.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    rate = _sampling_rate(max_copies)
    log_ratio = F.coalesce(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    sources = targets.withColumns(
        {
            "tilt": F.coalesce(
                F.try_divide(log_ratio * F.col("source_size"), "squares"), F.lit(0.0)
            ),
            "low": F.least(log_ratio, F.lit(0.0)),
            "high": F.greatest(log_ratio, F.lit(0.0)),
        }
    ).drop("squares")

    def sum_as_decimal(value: Column) -> Column:
        return F.sum(value.cast(_DECIMAL_TYPE)).cast("double")

    residual = F.col("expected") - target
    unconverged = F.abs(residual) > F.greatest(_TOLERANCE * target, F.lit(0.5))
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(residual, "curvature")
    next_tilt = (
        F.when(~unconverged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    state, columns = LoopState(), sources.columns
    while True:
        sums = (
            lookup_join(histogram, sources.select(*columns), "key", "inner")
            .groupBy(*columns)
            .agg(
                sum_as_decimal(F.col("words") * rate).alias("expected"),
                sum_as_decimal(
                    F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
                ).alias("curvature"),
            )
        )
        updated = sums.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "is_open": unconverged}
        )
        sources, metrics = state.advance(updated, still_open=F.count_if("is_open"))
        if not metrics["still_open"]:
            return sources.select("key", "source_size", "target", "tilt")


def _round_rates(doc_rates: DataFrame) -> DataFrame:
    """Round each rate to an integer `copies` so that word count errors cancel out within each source.

    Fractional parts are accumulated from the longest document to the shortest, rounding up wherever the running
    sum crosses a half-integer. The rounding is then flipped for the one document that most reduces the residual.
    """
    rate, words = F.col("rate"), F.col("words")
    fraction = F.floor((rate - F.floor(rate)) * _FIXED_POINT_SCALE)
    cumulative = (
        RangePartitionedRows.of(doc_rates, ["key"], [-words, "identity"])
        .look_back({"before": fraction})
        .rows
    )
    rounds_up = (
        F.col("before") + _FIXED_POINT_SCALE // 2
    ) % _FIXED_POINT_SCALE + fraction >= _FIXED_POINT_SCALE
    rounded = materialize(
        cumulative.withColumn("copies", F.floor(rate) + rounds_up.cast("long")).drop(
            "before"
        )
    )

    flipped_copies = F.floor(rate) + F.ceil(rate) - F.col("copies")
    residuals = rounded.groupBy("key").agg(
        (F.max("target") - F.sum(words * F.col("copies"))).alias("gap")
    )
    error_after_flip = F.abs(F.col("gap") - words * (flipped_copies - F.col("copies")))
    candidates = lookup_join(rounded, residuals, "key", "inner").where(
        error_after_flip < F.abs("gap")
    )
    # As in `lookup_join`, a no-op key expression forces a separate shuffle, so the join can split a skewed source.
    per_source = candidates.groupBy(F.greatest("key", "key"))
    best_flips = per_source.agg(
        F.min(F.struct(error_after_flip, "identity"))["identity"].alias("identity")
    )
    flagged = rounded.join(
        best_flips.select("identity", F.lit(True).alias("turned")), "identity", "left"
    )
    return flagged.withColumn(
        "copies", F.when(F.col("turned"), flipped_copies).otherwise(F.col("copies"))
    )
