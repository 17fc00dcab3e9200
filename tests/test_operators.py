"""Tests that compare the skew-resistant operators with brute-force results on their small- and large-input paths."""

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sellerlake import session
from sellerlake.analytics.products import missing_sku_name_match
from sellerlake.operators import joins, pairs
from sellerlake.operators.graphs import connected_components, paths_to_leaves
from sellerlake.operators.joins import Lookup, asof_join, salted_join
from sellerlake.operators.pairs import frequent_pairs, most_similar_sets
from sellerlake.operators.ranking import running_totals
from tests.support.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(3)


def generate_skewed_keys(rng, count):
    return rng.choices(["hot", None, *"abcdefgh"], [8, 3, *[1] * 8], k=count)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, dice, any_scale, how):
    left_df = spark.createDataFrame(
        enumerate(generate_skewed_keys(dice, 60) + ["lonely"] * 9), "a long, key string"
    )
    # Duplicate rows all go to the same salt bucket, leaving the key's other buckets empty.
    right_df = spark.createDataFrame(
        [*enumerate(generate_skewed_keys(dice, 20)), *[(0, "a")] * 12],
        "b long, key string",
    )
    assert_rows(
        salted_join(left_df, right_df, ["key"], how),
        collect_sorted_rows(left_df.join(right_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 20)
    left_df = spark.range(2).selectExpr("1 AS key", "id AS a")
    right_df = spark.range(2000).selectExpr("1 AS key", "id AS b")
    partition_sizes_df = (
        salted_join(left_df, right_df, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 4000 / 3


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(10)
    assert Lookup(df, ["id"]).is_small
    assert not Lookup(
        df.withColumn("text", F.repeat(F.lit("x"), 2000)), ["id"]
    ).is_small


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(spark, dice, any_scale, keys):
    rows = [
        (row_id, key or "none", dice.randint(-3, 9))
        for row_id, key in enumerate(generate_skewed_keys(dice, 80))
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[1] == row[1]]
        window_rows = [
            other for other in group if (-other[2], other[0]) <= (-row[2], row[0])
        ]
        expected.append(
            (
                *row,
                len(window_rows),
                sum(r[2] for r in window_rows),
                len(group),
                sum(r[2] for r in group),
            )
        )
    df = spark.createDataFrame(rows, "id long, key string, value long")
    measures = {"place": F.lit(1), "sum": F.col("value")}
    assert_rows(running_totals(df, keys, [F.desc("value"), "id"], measures), expected)


def test_asof_join(spark, dice, any_scale):
    def generate_events(count):
        start = dt.datetime(2024, 3, 10)
        return [
            (key, start + dt.timedelta(hours=dice.randrange(40)))
            for key in generate_skewed_keys(dice, count)
        ]

    left = generate_events(150)
    right = set(generate_events(40))
    tolerance = dt.timedelta(hours=3)
    expected = []
    for key, left_ts in left:
        matches = [
            right_ts
            for right_key, right_ts in right
            if key and right_key == key and left_ts - tolerance <= right_ts <= left_ts
        ]
        expected.append((key, left_ts, max(matches, default=None)))
    orders_df = spark.createDataFrame(left, "key string, at timestamp_ntz")
    chats_df = spark.createDataFrame(list(right), "key string, then timestamp_ntz")
    assert_rows(
        asof_join(orders_df, chats_df, "key", "at", "then", tolerance), expected
    )


def test_frequent_pairs(spark, dice, any_scale):
    baskets = [
        sorted(dice.sample(range(25), size))
        for size in [25, 20, 12, 12, 9, 6] + [1, 2, 3, 4] * 6
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, item long")
    assert_rows(
        frequent_pairs(basket_items_df, 3),
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= 3
        ],
    )


def test_pair_generation_skips_oversized_baskets(spark, monkeypatch):
    captured_dfs = []
    original_pair_counts = pairs._pair_counts
    monkeypatch.setattr(
        pairs,
        "_pair_counts",
        lambda df: captured_dfs.append(df) or original_pair_counts(df),
    )
    basket_items_df = spark.range(3000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    assert frequent_pairs(basket_items_df, 3).count() == 1500
    assert captured_dfs[0].filter("basket < 0").isEmpty()


def test_most_similar_sets(spark, dice, any_scale):
    def generate_token_sets(count):
        return {
            tuple(sorted(dice.sample("abcdefghijklmn", dice.randrange(14))))
            for _ in range(count)
        }

    probes = generate_token_sets(200)
    candidates = list(enumerate(sorted(generate_token_sets(40))))
    expected = []
    for probe in filter(None, probes):
        neg_jaccard, label = min(
            (-Fraction(len({*probe} & {*tokens}), len({*probe, *tokens})), label)
            for label, tokens in candidates
        )
        if -neg_jaccard >= Fraction(7, 10):
            expected.append((list(probe), label, float(-neg_jaccard)))
    matches_df = most_similar_sets(
        spark.createDataFrame(zip(probes), "tokens array<string>"),
        spark.createDataFrame(candidates, "label long, tokens array<string>"),
        Fraction(7, 10),
    )
    assert_rows(matches_df, expected)


def test_name_match_candidate_pairs_scale_linearly(spark, data_dir, monkeypatch):
    captured_dfs = []
    original_candidate_pairs = pairs._candidate_pairs
    monkeypatch.setattr(
        pairs,
        "_candidate_pairs",
        lambda *args: captured_dfs.append(original_candidate_pairs(*args))
        or captured_dfs[-1],
    )
    for scale in ("sf0.01", "sf0.1"):
        missing_sku_name_match(spark, str(data_dir / scale))
    assert 0 < captured_dfs[1].count() < 15 * captured_dfs[0].count()


def test_partition_count_scales_with_bytes_and_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 10_000)
    paths = [
        data_dir / scale / "shopee_order_lines.parquet"
        for scale in ("sf0.001", "sf0.1")
    ]
    partition_counts = [
        session.estimate_partitions(
            spark.read.parquet(str(path)).select("sku").distinct()
        )
        for path in paths
    ]
    assert partition_counts == [8, -(-paths[1].stat().st_size // 10_000)]
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    skewed_df = spark.range(5000).selectExpr("1 AS key", "id")
    assert (
        salted_join(
            skewed_df, skewed_df.limit(9).toDF("key", "other"), ["key"]
        ).rdd.getNumPartitions()
        > 45
    )


def test_connected_components(spark, dice):
    chain = dice.sample(range(200), 200)
    star = [(500, leaf) for leaf in range(400, 450)]
    triangle = [(601, 602), (602, 600), (600, 601)]
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(chain), *star, *star, *triangle, (700, 700)],
        "a long, b long",
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 400) for node in [*range(401, 450), 500]
    ]
    assert_rows(connected_components(edges_df), [*expected, (601, 600), (602, 600)])


def test_paths_to_leaves(spark):
    parallel_edges = [(f"n{level}", f"n{level - 1}") for level in range(1, 65)] * 2
    diamond = [("kit", "n1"), ("kit", "n0"), ("kit", "cap")]
    cycles = [
        ("self", "self"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("c", "cap"),
        ("near", "a"),
        ("near", "n2"),
    ]
    cycles += [
        (f"above{level}", f"above{level - 1}" if level else "self")
        for level in range(9)
    ]
    edges_df = spark.createDataFrame(
        parallel_edges + diamond + cycles, "parent string, child string"
    )
    expected = [
        (f"n{level}", "n0", 2**level if level < 63 else None, level)
        for level in range(1, 65)
    ]
    expected += [("kit", "n0", 3, 2), ("kit", "cap", 1, 1)]
    expected += [(node, None, None, None) for node in dict(cycles)]
    assert_rows(paths_to_leaves(edges_df), expected)
