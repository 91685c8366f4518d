"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.operators.joins import lookup_join
from alertworth.sources.scratch import LoopState


def find_connected_components(
    edges: DataFrame, node_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Rewrite edges from `node_col` to `lesser` until each points directly at the minimum node ID in its component.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014); a chain converges in logarithmically many iterations. A step only
    lowers an endpoint or merges edges, so unchanged totals imply convergence. The edge count never
    grows, so a caller that knows it can set `num_partitions` to coalesce the edges.
    """
    state, totals = LoopState(), None
    endpoint_sum = F.col(node_col).cast("decimal(20,0)") + F.col("lesser")

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy(F.col(node_col).alias(join_key)).agg(
            F.min("lesser").alias("least")
        )

    while True:
        edges = edges.coalesce(num_partitions) if num_partitions else edges
        large_star = lookup_join(
            edges, get_min_neighbours(edges, "lesser"), "lesser"
        ).select(node_col, F.coalesce("least", "lesser").alias("lesser"))
        source_node = F.when(
            F.col("lesser") == F.col("least"), F.col(node_col)
        ).otherwise(F.col("lesser"))
        small_star = lookup_join(
            large_star, get_min_neighbours(large_star, node_col), node_col, "inner"
        ).select(source_node.alias(node_col), F.col("least").alias("lesser"))
        previous_totals = totals
        edges, totals = state.advance(
            small_star.distinct(), links=F.count("*"), endpoints=F.sum(endpoint_sum)
        )
        if totals == previous_totals:
            return edges
