"""Transitive closure algorithms using iterative joins. Both need a number of iterations logarithmic in depth."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup, salted_join
from sellerlake.operators.rows import union_by_name
from sellerlake.storage import checkpoint, scratch_folder, materialize_to_parquet


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each node in ``undirected_edges`` ``(a, b)`` to the minimum node of its connected component.

    Returns ``(node, root)`` for every non-root node. Implements the alternating large-star and
    small-star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and neighbours are never collected into a list.
    """
    with scratch_folder(undirected_edges.sparkSession, "components") as scratch_dir:
        # Orient every edge from the larger node to the smaller. Both star steps preserve this invariant.
        edges = (
            undirected_edges.filter("a != b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
            .distinct()
        )
        for iteration in itertools.count():
            edges = materialize_to_parquet(edges, f"{scratch_dir}/{iteration}")
            if _is_star_forest(edges):
                return checkpoint(edges)
            edges = _small_star(checkpoint(_large_star(edges)))


def _min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    """Build a lookup of the minimum (``least``) of each node's smaller neighbours, keyed by ``join_key``."""
    return Lookup(
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF(join_key, "least"),
        [join_key],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    edges_with_min = _min_neighbours(edges, "root").join(edges, "left")
    return edges_with_min.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _min_neighbours(edges, "node").join(edges)
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_tail)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_tail").alias("tails"), F.count("*").alias("ends")
    )
    return degrees.filter("tails > 0 AND ends > 1").isEmpty()


def paths_to_leaves(edges: DataFrame) -> DataFrame:
    """Traverse directed ``edges`` ``(parent, child)`` from each parent to its leaf nodes.

    Returns ``(parent, leaf, paths, depth)``: the path count, including duplicate edges, and the
    longest path length. A parent that reaches a cycle gets one row with the other three columns null.
    ``paths`` is also null on 64-bit overflow.

    Each iteration replaces an internal node with its known descendants, doubling the depth covered.
    A parent found to reach itself collapses to a single null leaf, which propagates to its ancestors.
    If an iteration resolves no additional parents, all remaining parents reach a cycle.
    """
    internal_nodes = Lookup(
        edges.selectExpr("parent AS child", "true AS is_inner").distinct(), ["child"]
    )
    paths = internal_nodes.join(edges, "left").selectExpr(
        "parent",
        "child",
        "is_inner IS NOT NULL AS is_inner",
        "1L AS paths",
        "1L AS depth",
    )
    reaches_cycle = F.col("child").isNull() | (F.col("child") == F.col("parent"))
    with scratch_folder(edges.sparkSession, "paths") as scratch_dir:
        prev_unresolved_count = internal_nodes.count
        for iteration in itertools.count():
            paths = materialize_to_parquet(
                _aggregate_paths(paths), f"{scratch_dir}/{iteration}"
            )
            unresolved_by_parent = paths.filter(
                F.col("is_inner") | reaches_cycle
            ).groupBy("parent")
            unresolved = Lookup(
                unresolved_by_parent.agg(F.bool_or(reaches_cycle).alias("is_cyclic")),
                ["parent"],
            )
            if unresolved.count in (0, prev_unresolved_count):
                leaves = unresolved.join(paths, "left_anti").withColumnRenamed(
                    "child", "leaf"
                )
                return checkpoint(
                    union_by_name(
                        [leaves.drop("is_inner"), unresolved.rows.select("parent")]
                    )
                )
            prev_unresolved_count = unresolved.count
            valid_paths = (
                unresolved.join(paths, "left")
                .filter("is_cyclic IS NOT TRUE")
                .drop("is_cyclic")
            )
            cyclic_parents = unresolved.rows.filter("is_cyclic").selectExpr(
                "parent", "false AS is_inner"
            )
            paths = _extend_paths(union_by_name([valid_paths, cyclic_parents]))


def _aggregate_paths(paths: DataFrame) -> DataFrame:
    path_count = F.when(F.count("paths") == F.count("*"), F.try_sum("paths"))
    return paths.groupBy("parent", "child", "is_inner").agg(
        path_count.alias("paths"), F.max("depth").alias("depth")
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    prefixes = paths.filter("is_inner").selectExpr(
        "parent", "child AS middle", "paths AS upper_paths", "depth AS upper_depth"
    )
    extended_paths = salted_join(
        prefixes, paths.withColumnRenamed("parent", "middle"), ["middle"]
    ).select(
        "parent",
        "child",
        "is_inner",
        F.try_multiply("upper_paths", "paths").alias("paths"),
        (F.col("upper_depth") + F.col("depth")).alias("depth"),
    )
    return paths.filter("NOT is_inner").unionByName(extended_paths)
