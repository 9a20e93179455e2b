"""Connected components of a graph stored as an edge list DataFrame."""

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

from shelfwave.llm.grouping import look_up, with_group_totals
from shelfwave.llm.staging import stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, given edges ``(a, b)``.

    The smallest nodes themselves are omitted. Each iteration makes a node's smallest neighbour its
    parent, shortcuts the node to its grandparent and rewires its other edges to the parents, until
    the graph is a star forest (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The number of iterations is polylogarithmic in the component size.
    """
    edges_df = stage(_orient_edges(pairs_df))
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy("node").agg(F.min("component").alias("next_up"))
        with_parents_df = with_group_totals(
            edges_df, ["node"], {"parent": F.min("component")}, ["component"]
        )
        with_parents_df = look_up(
            with_parents_df,
            parents_df.withColumnRenamed("node", "component"),
            "component",
            ["node"],
        )
        is_parent_edge = col("component") == col("parent")
        rewired_df = with_parents_df.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
            coalesce("next_up", "component").alias("b"),
        )
        edges_df = stage(_orient_edges(rewired_df))
    return edges_df


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.where(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("component"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
