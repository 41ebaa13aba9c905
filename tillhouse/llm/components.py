"""Distributed connected components for graphs of any size."""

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

from tillhouse.operators.joins import join_dimension
from tillhouse.storage import ScratchDirectory


def connected_components(edge_list: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Roots are omitted from the result, and edges with a null endpoint are ignored. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. The edge count never grows, no
    adjacency lists are collected, and a path of length n converges in about log(n) iterations.
    """
    src, dst = map(col, edge_list.columns)
    directed_edges = edge_list.filter(src != dst).select(
        greatest(src, dst), least(src, dst)
    )
    edges = scratch.store(directed_edges.toDF("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = join_dimension(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return with_min_neighbour.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_dimension(edges, _find_min_neighbours(edges), "node")
        .select(new_src, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_root"), count("*").alias("degree")
    )
    return degrees.filter((col("has_root") == 1) & (col("degree") > 1)).isEmpty()
