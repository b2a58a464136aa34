"""Graph algorithms on edge tables. Each takes logarithmically many iterations, not one per hop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import materialize, release_materialized


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge table to its component's smallest node.

    That node is its `root`; roots themselves are omitted. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    It never increases the edge count or collects adjacency lists, so high-degree nodes are safe.
    """
    src, dst = (col(name) for name in edges.columns)
    directed_edges = _materialize_edges(
        edges.filter(src != dst), greatest(src, dst), least(src, dst)
    )
    while not _is_star_forest(directed_edges):
        directed_edges = _small_star(_large_star(directed_edges))
    return directed_edges


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow each `node`'s `parent` pointers to the root, summing `weight` along the path.

    `edges` has one row per node that has a parent. The result has `node`, `origin`, `hops` and
    `weight`, and omits nodes whose path leads into a cycle. Uses pointer jumping: each iteration
    replaces a node's parent with its grandparent, for unresolved paths only.
    """
    initial_cols = {"hops": lit(1).cast("bigint"), "done": lit(False)}
    paths_df = materialize(
        edges.select("node", "parent", "weight").withColumns(initial_cols)
    )
    unresolved_count = paths_df.count()
    while unresolved_count:
        prev_paths_df = paths_df
        paths_df = materialize(_pointer_jump(paths_df))
        release_materialized(prev_paths_df)
        prev_count = unresolved_count
        unresolved_count = paths_df.filter(~col("done")).count()
        # Each iteration resolves the shortest acyclic path, so no progress means only cycles remain.
        if unresolved_count == prev_count:
            break
    return paths_df.filter("done").select(
        "node", col("parent").alias("origin"), "hops", "weight"
    )


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    parent_paths_df = paths_df.select(
        col("node").alias("parent"), struct(*paths_df.columns[1:]).alias("next")
    )
    extended_df = lookup_join(
        paths_df.filter(~col("done")), parent_paths_df, ["parent"]
    ).select(
        "node",
        coalesce("next.parent", "parent").alias("parent"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        (col("weight") + coalesce("next.weight", lit(0))).alias("weight"),
        coalesce("next.done", lit(True)).alias("done"),
    )
    return extended_df.unionByName(paths_df.filter("done"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints_df = edges.select("node", lit(1).alias("down")).union(
        edges.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("degree")
    )
    return degrees_df.filter((col("down") > 0) & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour, materialized so Spark can split skewed joins."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if lower."""
    min_neighbours_df = _find_min_neighbours(edges)
    joined_df = edges.join(
        min_neighbours_df.withColumnRenamed("node", "root"), "root", "left"
    )
    new_edges = _materialize_edges(joined_df, col("node"), coalesce("smallest", "root"))
    release_materialized(edges, min_neighbours_df)
    return new_edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    min_neighbours_df = _find_min_neighbours(edges)
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    new_edges = _materialize_edges(
        edges.join(min_neighbours_df, "node"), node, col("smallest")
    )
    release_materialized(edges, min_neighbours_df)
    return new_edges


def _materialize_edges(
    df: DataFrame, higher_node: Column, lower_node: Column
) -> DataFrame:
    return materialize(
        df.select(higher_node.alias("node"), lower_node.alias("root")).distinct()
    )
