"""Find the similarity edges among the members of a star without enumerating all pairs.

Each member is represented by its shingle set's *difference* from the star's pivot, so the symmetric
difference of two members equals that of their differences. Most members of a large star are
*passive*: no pair of them can produce a new edge. Only active members are compared with the others,
in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.likeness import SimilarityConfig
from sellerlake.operators.joins import Lookup
from sellerlake.session import estimate_partitions
from sellerlake.storage import checkpoint

# A tile holds two blocks of about this many members. A member with a large difference counts as several.
BLOCK_MEMBERS = 256

_SHINGLES_PER_MEMBER = 500
_COLUMNS_AT_ONCE = 2048
_MEMBER = ["source_id", "doc_id"]


def find_edges_within_stars(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges ``(a, b)`` that connect all components with similar members in the same star.

    ``members`` has ``source_id`` (the pivot), ``doc_id``, ``component_id``, ``n_shingles`` and
    ``difference``. Initially, the members of each star's largest component are marked passive.
    """
    members = members.withColumn(
        "weight", 1 + F.floor(F.size("difference") / _SHINGLES_PER_MEMBER)
    )
    star_stats = Lookup(
        members.groupBy("source_id", "component_id")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("members"))
        .groupBy("source_id")
        .agg(
            F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
            (F.sum("weight") - F.max("weight")).alias("other_weight"),
            F.sum("members").alias("star_size"),
        )
        .filter("other_weight > 0"),
        ["source_id"],
    )
    flagged = checkpoint(
        star_stats.join(members).withColumn(
            "is_passive", F.col("component_id") == F.col("largest")
        )
    )
    is_large = F.col("other_weight") > BLOCK_MEMBERS
    if not star_stats.rows.filter(is_large).isEmpty():
        flagged = flagged.filter(~is_large).unionByName(
            _prune_members(flagged.filter(is_large), config)
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(contract_edges(_find_tile_edges(tile, config))), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tiles = checkpoint(_tiles(flagged)).repartitionByRange(
        estimate_partitions(members), "tile"
    )
    return tiles.groupBy("tile").applyInArrow(compare_tile, "a long, b long")


def contract_edges(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Use union-find to connect each node directly to the smallest node in its connected component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return ((node, find_root(node)) for node in parents if parents[node] != node)


def _prune_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Mark as many members passive as the distance bounds allow, and drop those that cannot form an edge.

    Two members match if their distance is within the sum of their tolerances. A member's lower bound
    (``need``) is its distance from the star's centre minus its tolerance. Its upper bound (``offer``)
    is its tolerance plus the most by which it can be closer than the centre to a member of another
    component. No edge exists if one member's lower bound exceeds the other's upper bound. So for any
    threshold ``level``, members with ``offer <= level < need`` cannot match each other, and the
    threshold covering the most members is chosen. This makes the work linear for pages that are
    generated from one template or share only boilerplate.
    """
    tolerance_ratio = float((1 - config.similarity) / (1 + config.similarity))
    # All three are integers in hundredths of a shingle, with the tolerance rounded up.
    tolerance = F.floor(100 * tolerance_ratio * F.col("n_shingles")) + 1
    upper_bound = 100 * (F.col("from_centre") - 2 * F.col("private")) + tolerance
    lower_bound = F.when(~F.col("is_passive"), 100 * F.col("from_centre") - tolerance)
    bounds = checkpoint(
        _compute_centre_distances(members)
        .filter(
            F.col("private")
            <= F.col("n_shingles") * float(1 / config.similarity - 1) + 1
        )
        .select(*_MEMBER, upper_bound.alias("offer"), lower_bound.alias("need"))
    )
    # The largest component has a null lower bound: its members only form edges with other components.
    overlap_count = F.sum("change").over(
        Window.partitionBy("source_id").orderBy("level")
    )
    thresholds = (
        bounds.filter("need IS NULL OR need > offer")
        .selectExpr("source_id", "stack(2, offer, 1, need, -1) AS (level, change)")
        .dropna()
        .groupBy("source_id", "level")
        .agg(F.sum("change").alias("change"))
        .withColumn("straddling", overlap_count)
        .groupBy("source_id")
        .agg(F.max(F.struct("straddling", "level"))["level"].alias("level"))
    )
    is_passive = F.expr(
        "(offer <= level AND (need IS NULL OR need > level)) IS TRUE"
    ).alias("is_passive")
    passive_flags = (
        Lookup(thresholds, ["source_id"])
        .join(bounds, "left")
        .select(*_MEMBER, is_passive)
    )
    return checkpoint(
        members.drop("is_passive").join(passive_flags.hint("merge"), _MEMBER)
    )


def _compute_centre_distances(members: DataFrame) -> DataFrame:
    """Compute each member's distance ``from_centre`` and the part unique to its component (``private``).

    The centre is a majority vote: it differs from the pivot on the shingles where most members do.
    """
    entries = members.withColumn("shingle", F.explode("difference"))
    entries = entries.withColumn("entry", F.xxhash64("source_id", "shingle"))
    entry_stats = entries.groupBy("entry").agg(
        F.count("*").alias("group_size"),
        (2 * F.count("*") > F.max("star_size")).alias("is_central"),
        (F.min("component_id") == F.max("component_id")).alias("is_private"),
    )
    classified = checkpoint(
        corpus.join_group_aggregates(
            entries.select("entry", *_MEMBER),
            entry_stats.filter("is_central OR is_private"),
            "entry",
        )
    )
    centres = (
        classified.filter("is_central")
        .groupBy("source_id")
        .agg(F.count_distinct("entry").alias("shift"))
    )
    counts = classified.groupBy(*_MEMBER).agg(
        F.count_if("is_central").alias("central"),
        F.count_if(~F.col("is_central")).alias("private"),
    )
    pivot_distances = members.withColumn("from_pivot", F.size("difference")).drop(
        "difference"
    )
    return (
        Lookup(centres, ["source_id"])
        .join(pivot_distances.join(counts.hint("merge"), _MEMBER, "left"), "left")
        .fillna(0, ["shift", "central", "private"])
        .withColumn("from_centre", F.expr("from_pivot + shift - 2 * central"))
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash members into blocks and replicate them to each ``tile`` (block pair), skipping passive-passive pairs."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / BLOCK_MEMBERS)

    is_passive = F.col("is_passive")
    key_hash = F.xxhash64(*_MEMBER)
    block_counts = members.groupBy("source_id").agg(
        count_blocks(~is_passive).alias("active"),
        count_blocks(is_passive).alias("passive"),
    )
    n_active = F.col("active")
    n_passive = F.coalesce("passive", F.lit(1))
    tile = F.struct(
        "source_id",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    return (
        Lookup(block_counts.dropna(subset="active"), ["source_id"])
        .join(members)
        .withColumn(
            "block",
            F.when(is_passive, n_active + F.pmod(key_hash, n_passive)).otherwise(
                F.pmod(key_hash, n_active)
            ),
        )
        .withColumn(
            "partners", F.when(is_passive, n_active).otherwise(n_active + n_passive)
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .filter("partner != block")
        .select(
            tile.alias("tile"), "is_passive", "component_id", "n_shingles", "difference"
        )
    )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Return the edges between a tile's components. A matrix product gives the differences' intersection sizes."""
    components = tile["component_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    is_active = ~tile["is_passive"].to_numpy()
    differences = tile["difference"].combine_chunks()
    lengths = differences.value_lengths().to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(tile)), lengths)
    _, first_idx, shingles = np.unique(
        differences.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            shingles, components[row_idx] != components[row_idx[first_idx]][shingles]
        )
        > 0
    )
    row_idx = row_idx[is_shared[shingles]]
    col_idx = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    distances = lengths[is_active, None] + lengths
    for chunk in range(math.ceil(is_shared.sum() / _COLUMNS_AT_ONCE)):
        in_chunk = col_idx // _COLUMNS_AT_ONCE == chunk
        matrix = np.zeros((len(tile), _COLUMNS_AT_ONCE), np.float32)
        matrix[row_idx[in_chunk], col_idx[in_chunk] % _COLUMNS_AT_ONCE] = 1
        distances -= 2 * (matrix[is_active] @ matrix.T).astype(np.int64)
    left, right = np.nonzero(
        config.holds(sizes[is_active, None] + sizes, distances)
        & (components[is_active, None] != components)
    )
    return zip(components[is_active][left].tolist(), components[right].tolist())
