"""Skew-resistant, order-dependent aggregations per key.

A window function sends each key to a single task, which fails when one payer or one stuck payment
accounts for a third of a table. Instead, rows are evenly range-partitioned by (key, order).
Each partition is scanned independently, and a key that spans several partitions carries over the
totals of the preceding ones. Only a partition's first and last keys can cross a boundary, so the
broadcast has at most two rows per partition, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.numbers import or_zero
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.sources.scratch import checkpoint

_RANGE_COLUMN = "_range"
_WHOLE = "_whole"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by non-null keys and ascending sort columns.

    `edge_rows` holds the rows of each partition's first and last keys.
    """

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    edge_rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> RangePartitionedRows:
        """Range-partition the rows. Bounds come from a random sample, so the result is checkpointed."""
        if not keys:
            df = df.withColumn(_WHOLE, F.lit(True))
            keys = [_WHOLE]
        partitioned = checkpoint(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _RANGE_COLUMN, F.spark_partition_id()
            )
        )
        key = F.struct(*keys)
        boundaries = partitioned.groupBy(_RANGE_COLUMN).agg(
            F.array(F.min(key), F.max(key)).alias("edges")
        )
        boundary_keys = boundaries.select(_RANGE_COLUMN, F.inline("edges"))
        edge_rows = partitioned.join(
            F.broadcast(boundary_keys), boundary_keys.columns, "left_semi"
        )
        return cls(partitioned, tuple(keys), tuple(order_by), edge_rows)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN, _WHOLE)

    def where(self, condition: Column) -> RangePartitionedRows:
        return replace(
            self,
            ranged=self.ranged.where(condition),
            edge_rows=self.edge_rows.where(condition),
        )

    def look_back(
        self,
        sums: Mapping[str, Column | str],
        maxima: Mapping[str, Column | str] | None = None,
    ) -> RangePartitionedRows:
        """Add named running sums (default 0) and maxima (default null) per key, excluding the current row.

        To get the previous row, take the maximum of a struct that starts with the sort columns.
        """
        inputs = {**sums, **(maxima or {})}
        agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
        carry_cols = {name: f"_carried_{name}" for name in inputs}
        partition_cols = [_RANGE_COLUMN, *self.keys]
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_ranges = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        carryover = (
            self.edge_rows.groupBy(*partition_cols)
            .agg(
                *[agg_funcs[name](value).alias(name) for name, value in inputs.items()]
            )
            .select(
                *partition_cols,
                *[
                    agg_funcs[name](name).over(preceding_ranges).alias(carry_cols[name])
                    for name in inputs
                ],
            )
        )
        columns = {}
        for name, value in inputs.items():
            local_agg = agg_funcs[name](value).over(preceding_rows)
            carry_col = carry_cols[name]
            columns[name] = (
                or_zero(local_agg) + or_zero(carry_col)
                if name in sums
                else F.greatest(local_agg, carry_col)
            )

        def add_running_aggregates(df: DataFrame) -> DataFrame:
            return (
                df.join(F.broadcast(carryover), partition_cols, "left")
                .withColumns(columns)
                .drop(*carry_cols.values())
            )

        return replace(
            self,
            ranged=add_running_aggregates(self.ranged),
            edge_rows=add_running_aggregates(self.edge_rows),
        )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    number_type: str = "bigint",
) -> DataFrame:
    """Add a global, 1-based row number in ascending order."""
    numbered = RangePartitionedRows.of(df, [], order_by).look_back(
        {output_col: F.lit(1)}
    )
    return numbered.rows.withColumn(
        output_col, (F.col(output_col) + 1).cast(number_type)
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    probe_time: Column,
    event_time: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Summarize the events for each probe row's key as of its time, without materializing probe-event pairs.

    Adds `earlier_events`, the event count, and `latest_event`, a struct of the latest event's non-key columns
    (ties go to the greatest struct; null if there are no events). Negate both times for a forward join.
    """
    payload_cols = [name for name in events.columns if name != join_key]
    timeline = union_by_name(
        probes.withColumns(
            {
                "_time": probe_time,
                "_turn": F.lit(0),
                "_salt": F.xxhash64(*probes.columns),
            }
        ),
        events.select(
            join_key,
            event_time.alias("_time"),
            F.lit(-1 if inclusive else 1).alias("_turn"),
            F.xxhash64(*payload_cols).alias("_salt"),
            F.struct(event_time.alias("_time"), *payload_cols).alias("_event"),
        ),
    )
    cumulative = RangePartitionedRows.of(
        timeline, [join_key], ["_time", "_turn", "_salt"]
    ).look_back(
        sums={"earlier_events": F.abs("_turn")}, maxima={"latest_event": "_event"}
    )
    return cumulative.rows.where(F.col("_turn") == 0).select(
        *probes.columns, "earlier_events", "latest_event"
    )


def compute_exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the exact `median` and total weight per key, using `weight_col` as each value's frequency.

    `value_counts` must have one row per key and value. For an even count, the two middle values are averaged.
    """
    partitioned = RangePartitionedRows.of(value_counts, keys, [value_col])
    sum_cols = [weight_col, *extra_sum_cols]
    totals = partitioned.rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    cumulative_weights = partitioned.look_back({"below": weight_col}).rows.select(
        *keys, value_col, "below", (F.col("below") + F.col(weight_col)).alias("through")
    )
    contains_midpoint = F.col(weight_col).between(
        2 * F.col("below"), 2 * F.col("through")
    )
    median_rows = lookup_join(cumulative_weights, totals, keys, "inner").where(
        contains_midpoint
    )
    return median_rows.groupBy(*keys, *sum_cols).agg(F.avg(value_col).alias("median"))
