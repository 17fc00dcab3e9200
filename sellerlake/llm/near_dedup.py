"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verified against full shingle sets.

Each permutation of a document's shingles yields two signature values, the minimum and the maximum,
which halves the number of permutations. Documents with an identical band share an LSH bucket.

Pairs within a bucket are never enumerated. The document with the lowest id is the pivot, and all
documents that share a bucket with a pivot form its star. Each member is compared with the pivot,
which resolves most clusters in linear time. Members still in different components then go through
an exact search (see :mod:`sellerlake.llm.stars`), so no candidate pair is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.batches import map_rows, iter_prepared_pairs
from sellerlake.llm.likeness import BAND_PERMUTATIONS, SimilarityConfig
from sellerlake.llm.stars import contract_edges, find_edges_within_stars
from sellerlake.operators.graphs import connected_components
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import union_by_name
from sellerlake.storage import checkpoint, materialize_to_parquet

_SHINGLES_AT_ONCE = 2048
_LINKS_AT_ONCE = 500_000


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    documents = corpus.read_table(spark, corpus_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(3, Fraction("0.85"))).drop(
        "text_hash"
    )


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the cluster), ``kept``
    (whether the row has that id) and ``text_hash`` for each input row. Text is never truncated.
    A row is excluded from matching if its text has no words, or if its id is null or maps to
    multiple texts. Rows with the same id and text get the same result.
    """
    texts = corpus.select_texts(documents)
    with corpus.workspace(documents, "near-copies") as work_dir:
        signatures = materialize_to_parquet(
            _compute_signatures(texts, config), f"{work_dir}/signatures"
        )
        eligible_docs = corpus.filter_unambiguous_ids(signatures).filter(
            "n_shingles > 0"
        )
        exact_matches = Lookup(
            _pair_with_min_id(eligible_docs, "set_digest"), ["doc_id"]
        )
        buckets = exact_matches.join(eligible_docs, "left_anti").select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        stars = materialize_to_parquet(
            _pair_with_min_id(buckets, "bucket").distinct(), f"{work_dir}/stars"
        )
        members = materialize_to_parquet(
            _compare_with_pivots(texts, stars, config), f"{work_dir}/members"
        )

        pivot_components = _find_connected_components(
            members.filter("linked").select("doc_id", "source_id")
        )
        member_edges = find_edges_within_stars(
            _with_component_id(members, pivot_components), config
        )
        edges = union_by_name(
            df.toDF("a", "b")
            for df in (pivot_components.rows, member_edges, exact_matches.rows)
        )
        is_representative = (
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        )
        clusters = _with_component_id(signatures, _find_connected_components(edges))
        return checkpoint(
            clusters.select(
                "doc_id", "n_shingles", "component_id", is_representative, "text_hash"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``documents`` to one row per near-duplicate cluster, preserving all columns."""
    return corpus.filter_kept(documents, find_near_duplicates(documents, config))


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum shingle hash under each 32-bit permutation ``x * multiplier``."""
    hashes = (shingles >> 32).astype(np.uint32)
    signature = np.full((len(multipliers), 2), [2**32 - 1, 0], np.uint32)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        permuted = multipliers[:, None] * hashes[start : start + _SHINGLES_AT_ONCE]
        np.minimum(signature[:, 0], permuted.min(axis=1), out=signature[:, 0])
        np.maximum(signature[:, 1], permuted.max(axis=1), out=signature[:, 1])
    return signature


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and LSH bucket for every band."""
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(2**32, size=config.bands * BAND_PERMUTATIONS, dtype=np.uint32) | 1
    )
    band_coeffs = rng.integers(2**63, size=(config.bands, 2 * BAND_PERMUTATIONS)) | 1

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = config.shingles(text)
            buckets = (
                min_max_signature(shingles, multipliers).reshape(band_coeffs.shape)
                * band_coeffs
            ).sum(axis=1)
            yield doc_id, text_hash, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), buckets

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, buckets array<long>"
    return map_rows(
        texts.select(*corpus.ROW_KEY, F.col("text").cast("binary")), hash_rows, schema
    )


def _pair_with_min_id(rows: DataFrame, key: str) -> DataFrame:
    """Return ``(source_id, doc_id)`` pairs linking the lowest id for each ``key`` to the other ids with that key."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("group_size")
    )
    pairs = corpus.join_group_aggregates(
        rows.select("doc_id", key), groups.filter("group_size > 1"), key
    )
    return pairs.filter("doc_id != source_id").select("source_id", "doc_id")


def _compare_with_pivots(
    texts: DataFrame, stars: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def compare_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source_id, doc_id, pivot, member in iter_prepared_pairs(
            rows, config.shingles
        ):
            difference = np.setxor1d(pivot, member, assume_unique=True)
            yield source_id, doc_id, config.holds(
                len(pivot) + len(member), len(difference)
            ), len(member), difference

    schema = "source_id long, doc_id long, linked boolean, n_shingles long, difference array<long>"
    return map_rows(corpus.colocate_pair_texts(texts, stars), compare_pairs, schema)


def _find_connected_components(edges: DataFrame) -> Lookup:
    """Return the ``component_id`` of each document in ``edges``, contracting edges within each partition first."""

    def contract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in itertools.batched(rows, _LINKS_AT_ONCE):
            yield from contract_edges(batch)

    edge_lookup = Lookup(edges, edges.columns)
    contracted = map_rows(
        edge_lookup.rows.coalesce(edge_lookup.count // _LINKS_AT_ONCE + 1),
        contract_partition,
        "a long, b long",
    )
    return Lookup(
        connected_components(contracted).toDF("doc_id", "component_id"), ["doc_id"]
    )


def _with_component_id(rows: DataFrame, components: Lookup) -> DataFrame:
    return components.join(rows, "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
