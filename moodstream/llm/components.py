"""Compute the connected components of a graph of any size using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable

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

from moodstream.operators.skew import aggregate_for_skew_join

Materializer = Callable[[DataFrame], DataFrame]


def connected_components(input_edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return ``node, component`` for each node connected, directly or transitively, to a smaller node.

    ``input_edges`` has two columns of the same orderable type. A component's ID is its smallest node, which is
    omitted from the output. Small-star and large-star steps (Kiveris et al., 2014) alternate until only stars
    remain, which takes a logarithmic number of iterations even on long chains. High-degree nodes only go through
    partial aggregations and joins that Spark can split. ``checkpoint`` writes each iteration's edges to shared storage.
    """
    src, dst = (col(name) for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        edges = checkpoint(_large_star(_small_star(edges)))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = df.join(
        components.select(
            col("node").alias(node_col), col("component").alias(output_col)
        ),
        node_col,
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    min_parents = aggregate_for_skew_join(
        edges, "node", F.min("parent").alias("smallest")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return edges.join(min_parents, "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_parents = aggregate_for_skew_join(
        edges, "node", F.min("parent").alias("smallest")
    ).withColumnRenamed("node", "middle")
    joined = edges.select("node", col("parent").alias("middle")).join(
        min_parents, "middle", "left"
    )
    return joined.select(
        "node", coalesce("smallest", "middle").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("n_parents"), count("*").alias("n_links")
    )
    return degrees.filter((col("n_parents") > 0) & (col("n_links") > 1)).count() == 0
