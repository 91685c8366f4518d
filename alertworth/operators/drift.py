"""Distribution drift of each fact between the mature and recent timeframes.

Payment counts are pre-aggregated per fact and value before any shuffle, and exact deciles are
computed without moving all of a fact's values to a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertworth.functions.numbers import or_zero, sum_or_zero
from alertworth.functions.times import in_any_timeframe, in_timeframe
from alertworth.operators.facts import field_name
from alertworth.operators.joins import lookup_join
from alertworth.operators.ordered import RangePartitionedRows
from alertworth.operators.rule_logic import Fact
from alertworth.settings import Settings
from alertworth.sources.scratch import written
from alertworth.sources.tables import collect_definitions, create_local_dataframe

BINNED_TYPES = ("number", "boolean", "text", "routing")

_QUANTILES = 10
_MIN_CATEGORY_PERCENT = 1
_SMOOTHING = 0.5
_TOTAL_COLUMNS = ("mature_payments", "recent_payments", "mature_nulls", "recent_nulls")
_VALUES_TYPE = (
    "array<struct<field: string, text: string, number: double, exact: decimal(38,2)>>"
)


def compute_stability_indexes(
    facts: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the population stability index (`psi`) of each mapped fact.

    Also returns the payment and null counts per timeframe and the number of non-empty `bins`.
    Numeric values are binned at the mature deciles. Categorical values get their own bin if they cover
    at least 1% of mature payments, and share a single bin otherwise. Nulls get a separate bin.
    """
    binnable_facts = catalog.where(
        (F.col("status") == "mapped") & F.col("value_type").isin(*BINNED_TYPES)
    )
    entries = {
        f"{entry.table_alias}.{entry.column_name}": entry
        for entry in collect_definitions(binnable_facts)
    }
    values = F.array(
        *[
            _encode_fact_value(field, entry, facts.schema)
            for field, entry in entries.items()
        ]
    ).cast(_VALUES_TYPE)
    created_at = F.col("p_created_at")
    counts = written(
        facts.where(in_any_timeframe(created_at, settings))
        .select(created_at, F.inline(values))
        .groupBy("field", "text", "number", "exact")
        .agg(
            F.count_if(in_timeframe(created_at, settings.mature, settings)).alias(
                "mature"
            ),
            F.count_if(in_timeframe(created_at, settings.recent, settings)).alias(
                "recent"
            ),
        )
    )
    fields = create_local_dataframe(
        facts.sparkSession, [(field,) for field in entries], "field string"
    )
    return fields.join(_compute_psi(_bin_counts(counts)), "field", "left").fillna(
        0, [*_TOTAL_COLUMNS, "bins"]
    )


def _encode_fact_value(field: str, entry: Row, schema: StructType) -> Column:
    """Encode a fact as a string and, if numeric, as a double and a decimal that together preserve sort order."""
    name = field_name(entry.table_alias, entry.column_name)
    text = (
        Fact(name, schema[name].dataType).value if name in schema.names else F.lit(None)
    ).cast("string")
    number = text if entry.value_type == "number" else F.lit(None)
    return F.struct(
        F.lit(field).alias("field"),
        text.alias("text"),
        number.try_cast("double").alias("number"),
        number.try_cast("decimal(38,2)").alias("exact"),
    )


def _bin_counts(counts: DataFrame) -> DataFrame:
    """Aggregate value counts per field and bin, and attach each field's totals.

    For n sorted mature values, cut point k has rank ceil(k * n / 10). A value exceeds it if and only if
    at least that many mature values are smaller, so the cumulative count determines the bin.
    """
    is_null = F.isnull("text")
    timeframes = ("mature", "recent")
    totals = counts.groupBy("field").agg(
        *[F.sum(timeframe).alias(f"{timeframe}_payments") for timeframe in timeframes],
        *[
            sum_or_zero(F.when(is_null, F.col(timeframe))).alias(f"{timeframe}_nulls")
            for timeframe in timeframes
        ],
    )
    ordered = RangePartitionedRows.of(
        counts, ["field"], ["number", "exact", F.xxhash64("text")]
    )
    ranked = ordered.look_back({"below": F.when(~is_null, F.col("mature"))}).rows
    quantile = or_zero(
        F.expr(f"{_QUANTILES} * below div nullif(mature_payments - mature_nulls, 0)")
    )
    is_common = (F.col("mature") > 0) & (
        100 * F.col("mature") >= _MIN_CATEGORY_PERCENT * F.col("mature_payments")
    )
    bin_label = (
        F.when(is_null, "null")
        .when(
            F.isnotnull("number"),
            F.least(quantile, F.lit(_QUANTILES - 1)).cast("string"),
        )
        .when(is_common, F.concat(F.lit("="), "text"))
        .otherwise("rare")
    )
    grouped = lookup_join(ranked, totals, "field", "inner").groupBy(
        "field", *_TOTAL_COLUMNS, bin_label.alias("bin")
    )
    return grouped.agg(*[F.sum(timeframe).alias(timeframe) for timeframe in timeframes])


def _compute_psi(bins: DataFrame) -> DataFrame:
    mature_share, recent_share = (
        (F.col(timeframe) + _SMOOTHING)
        / (F.col(f"{timeframe}_payments") + _SMOOTHING * F.col("bins"))
        for timeframe in ("mature", "recent")
    )
    both_non_empty = (F.col("mature_payments") > 0) & (F.col("recent_payments") > 0)
    return (
        bins.withColumn(
            "bins", F.count("*").over(Window.partitionBy("field")).cast("int")
        )
        .groupBy("field", *_TOTAL_COLUMNS, "bins")
        .agg(
            F.sum(
                F.when(
                    both_non_empty,
                    (recent_share - mature_share) * F.log(recent_share / mature_share),
                )
            ).alias("psi")
        )
    )
