"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from sellerlake.llm import near_dedup, stars
from sellerlake.llm.likeness import SimilarityConfig
from sellerlake.llm.near_dedup import find_near_duplicates, min_max_signature
from sellerlake.operators.rows import create_small_df
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
)
from tests.support.compare import assert_rows, query_landing, collect_sorted_rows

STRICT_SIMILARITY = SimilarityConfig(3, Fraction("0.85"))


def brute_force_near_dedup(rows, config):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + config.shingle_words]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if min(len(left), len(right)) > 0.7 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if intersection_size >= config.similarity * (
                len(left) + len(right) - intersection_size
            ):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in components.items()
    ]


def test_dense_clusters_match_brute_force(spark, any_scale):
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    texts = [
        replace_words(base_text, *rng.sample(range(5, 120, 9), rng.randint(3, 8)))
        for _ in range(60)
    ]
    texts += [f"{boilerplate} {generate_text(100 + i, 30)}" for i in range(25)]
    texts += [
        replace_words(generate_text(3, 100), *range(0, 8 * step, 4))
        for step in range(12)
    ]
    texts += [base_text.upper()] * 8 + [
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_near_dedup(rows, STRICT_SIMILARITY)
    assert 35 < sum(is_kept for *_, is_kept in expected) < 90
    assert_rows(
        find_near_duplicates(make_documents(spark, rows), STRICT_SIMILARITY).drop(
            "text_hash"
        ),
        expected,
    )


def test_pruning_within_stars_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(stars, "BLOCK_MEMBERS", 4)
    rng = random.Random(2)
    rows = []
    expected_edges = []
    for star_id in range(150):
        pivot_shingles, members, max_edits = (
            set(range(rng.randrange(6), 100)),
            [],
            rng.randint(2, 9),
        )
        for doc_id in range(100 * star_id, 100 * star_id + 16):
            shingles = set(range(100)) - set(
                rng.sample(range(20), rng.randint(0, max_edits))
            )
            shingles |= {
                rng.choice([-rng.randint(1, 9), rng.randrange(100, 10**9)])
                for _ in range(rng.randint(0, 2 * max_edits))
            }
            members.append((100 * star_id if rng.random() < 0.3 else doc_id, shingles))
            rows.append(
                (
                    star_id,
                    doc_id,
                    members[-1][0],
                    len(shingles),
                    sorted(shingles ^ pivot_shingles),
                )
            )
        pairs = itertools.combinations(members, 2)
        expected_edges += [
            (left_id, right_id)
            for (left_id, left), (right_id, right) in pairs
            if 100 * len(left & right) >= 85 * len(left | right)
        ]
    schema = "source_id long, doc_id long, component_id long, n_shingles long, difference array<long>"
    edges = collect_sorted_rows(
        stars.find_edges_within_stars(
            create_small_df(spark, schema, rows), STRICT_SIMILARITY
        )
    )
    assert dict(stars.contract_edges(edges)) == dict(
        stars.contract_edges(expected_edges)
    )


@pytest.mark.parametrize("family", ["template", "scattered edits"])
def test_large_cluster_just_below_threshold_scales_linearly(spark, monkeypatch, family):
    row_counts, original_tiles = [], stars._tiles
    monkeypatch.setattr(stars, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(
        stars,
        "_tiles",
        lambda df: row_counts.append((df.count(), original_tiles(df).count()))
        or original_tiles(df),
    )
    rng = random.Random(1)
    base_text = generate_text(1, 130)
    edit_positions = [
        (
            range(10, 130, 30)
            if family == "template"
            else rng.sample(range(5, 125, 3), 1 + n % 5)
        )
        for n in range(600)
    ]
    rows = [(-1, base_text)] * (family != "template") + [
        (n, replace_words(base_text, *positions, tag=f"{n}_"))
        for n, positions in enumerate(edit_positions)
    ]
    assert_rows(
        find_near_duplicates(make_documents(spark, rows), STRICT_SIMILARITY).drop(
            "text_hash"
        ),
        brute_force_near_dedup(rows, STRICT_SIMILARITY),
    )
    [(member_count, tile_row_count)] = row_counts
    assert tile_row_count <= member_count


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(1, 104)),
        (2, generate_text(1, 84)),
        (3, generate_text(2, 104)),
        (4, generate_text(2, 83)),
    ]
    components_df = find_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (1, replace_words(LONG_TEXT, 5, 59_999)),
        (2, generate_text(905, 79)),
        (3, generate_text(906, 70)),
        (4, generate_text(908, 70)),
    ]
    result_df = find_near_duplicates(
        make_documents(spark, EDGE_CASE_ROWS + duplicate_rows)
    )
    assert result_df.count() == len(EDGE_CASE_ROWS + duplicate_rows)
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(904, 1), (905, 2), (905, 2)]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 5000)
    multipliers = rng.integers(2**32, size=2000, dtype=np.uint32) | 1
    hash_matches = min_max_signature(shingles[:4000], multipliers) == min_max_signature(
        shingles[1000:], multipliers
    )
    assert hash_matches.mean(axis=0) == pytest.approx([0.6, 0.6], abs=0.04)


def test_query_matches_brute_force(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    rows = query_landing(landing_dir, "SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        near_dedup.near_duplicates(spark, str(landing_dir)),
        brute_force_near_dedup(rows, STRICT_SIMILARITY),
    )
