"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millrace.operators.lookup import lookup_join
from millrace.session import materialize


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    return materialize(oriented_df.filter("high > low").distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees_df.filter("is_high = 1 AND links > 1").count() == 0


def _min_neighbors(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute ``(node, component_id)`` rows from a two-column edge list.

    A component's id is its smallest node, which has no row of its own. Edges with a null endpoint
    are ignored. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is
    a star forest. The edge count never grows, long chains converge in a logarithmic number of
    iterations, and no step collects a node's adjacency list.
    """
    edges_df = _orient_edges(edges_df)
    while not _is_star_forest(edges_df):
        large_star_df = lookup_join(edges_df, _min_neighbors(edges_df, "low"), ["low"])
        large_star_df = materialize(
            large_star_df.select("high", coalesce("lowest", "low").alias("low"))
        )
        small_star_df = lookup_join(
            large_star_df, _min_neighbors(large_star_df, "high"), ["high"]
        )
        other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
            col("low")
        )
        edges_df = _orient_edges(
            small_star_df.select(other_endpoint.alias("other"), "lowest")
        )
    return edges_df.toDF("node", "component_id")


def with_components(df: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` reachable from each row, including its own."""
    components_df = connected_components(edges_df).withColumnRenamed("node", key)
    labeled_df = lookup_join(df, components_df, [key], stored=True)
    return labeled_df.withColumn("component_id", coalesce("component_id", key))
