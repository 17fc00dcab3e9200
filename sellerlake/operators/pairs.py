"""Exact co-occurrence counting and set similarity joins that avoid enumerating all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup, salted_join
from sellerlake.operators.rows import first_per_group, union_by_name
from sellerlake.storage import checkpoint

# Baskets up to this size are self-joined directly; larger ones are pruned first.
SMALL_BASKET = 64


def frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets, given distinct ``(basket, item)`` rows.

    Returns pairs ``item_a < item_b`` with their co-occurrence count ``baskets`` and per-item counts
    ``baskets_a`` and ``baskets_b``. Counts are exact and no basket is truncated.

    Infrequent items are dropped first. Then, as in prefix filtering, each item's ``min_support - 1``
    largest baskets are excluded from candidate generation: a frequent pair is still found in its
    smallest shared basket. Excluded baskets are only probed for existing candidates, so the cost
    of a single very large order is linear in its size rather than quadratic.
    """
    item_counts = members.groupBy("item").agg(F.count("*").alias("own"))
    frequent_items = Lookup(
        item_counts.filter(F.col("own") >= min_support), ["item"]
    ).join(members)
    basket_sizes = frequent_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = Lookup(
        basket_sizes.filter(F.col("size") > SMALL_BASKET), ["basket"]
    )
    if not large_baskets.count:
        return _pair_counts(frequent_items).filter(F.col("baskets") >= min_support)

    # Spark applies the top-k rank filter within each task before the shuffle.
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_baskets.join(frequent_items).withColumn(
        "place", F.row_number().over(size_window)
    )
    excluded = Lookup(
        ranked.filter(F.col("place") < min_support).select("basket", "item"),
        ["basket", "item"],
    )
    prefix_items = checkpoint(excluded.join(frequent_items, "left_anti"))
    pairs = checkpoint(_pair_counts(prefix_items))

    def probe(excluded_col: str, other_col: str, items: DataFrame) -> DataFrame:
        baskets = checkpoint(
            salted_join(
                pairs,
                excluded.rows.withColumnRenamed("item", excluded_col),
                [excluded_col],
            )
        )
        matches = salted_join(
            baskets,
            items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        return matches.withColumn("baskets", F.lit(1)).drop("basket")

    return (
        union_by_name(
            [
                pairs,
                probe("item_a", "item_b", frequent_items),
                probe("item_b", "item_a", prefix_items),
            ]
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def _pair_counts(members: DataFrame) -> DataFrame:
    left, right = (
        members.selectExpr("basket", f"item AS item_{side}", f"own AS baskets_{side}")
        for side in "ab"
    )
    return (
        salted_join(left, right, ["basket"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(F.count("*").alias("baskets"))
    )


def most_similar_sets(
    probes: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the best-matching candidate for each probe with a Jaccard similarity of at least ``threshold``.

    Both inputs hold distinct sorted sets in ``tokens``; ``candidates`` also has a ``label``.
    Returns ``(tokens, label, similarity)``, breaking ties by the smallest label.

    The search is exact. With tokens sorted by ascending frequency, similar sets share two tokens in
    their prefixes (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Sets are therefore
    joined on token pairs, which stay selective as individual tokens become common in a growing catalog.
    """
    tokens = union_by_name(
        df.select(
            F.sha2(F.to_json("tokens"), 256).alias("set_id"),
            F.lit(is_probe).alias("is_probe"),
            *(["label"] if not is_probe else []),
            F.explode("tokens").alias("token"),
        )
        for df, is_probe in ((probes, True), (candidates, False))
    )
    is_probe = F.col("is_probe")
    join_cost = (F.count_if(is_probe).cast("double") * F.count_if(~is_probe)).alias(
        "cost"
    )
    token_costs = Lookup(tokens.groupBy("token").agg(join_cost), ["token"])
    ranked_tokens = F.sort_array(F.collect_list(F.struct("cost", "token"))).alias(
        "ranked"
    )
    sets = checkpoint(
        token_costs.join(tokens)
        .groupBy("set_id", "is_probe", "label")
        .agg(ranked_tokens)
    )

    left = Lookup(
        sets.filter(is_probe).selectExpr("set_id AS probe_id", "ranked.token AS probe"),
        ["probe_id"],
    )
    right = sets.filter(~is_probe).selectExpr(
        "set_id AS candidate_id", "ranked.token AS candidate", "label"
    )
    pairs = checkpoint(
        _candidate_pairs(sets, threshold).select("probe_id", "candidate_id").distinct()
    )
    size_sum = F.size("probe") + F.size("candidate")
    overlap = F.size(F.array_intersect("probe", "candidate"))
    matches = (
        Lookup(right, ["candidate_id"])
        .join(left.join(pairs))
        .filter(_meets_jaccard_threshold(overlap, size_sum, threshold))
        .select(
            F.sort_array("probe").alias("tokens"),
            "label",
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )
    return first_per_group(matches, ["tokens"], [-F.col("similarity"), "label"])


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join sets on prefix signature, keeping pairs whose sizes and remaining tokens could meet ``threshold``."""
    left = _prefix_signatures(sets.filter("is_probe"), threshold, "probe")
    right = _prefix_signatures(sets.filter("NOT is_probe"), threshold, "candidate")
    sizes = F.col("probe_size"), F.col("candidate_size")
    return (
        salted_join(left, right, ["first", "second", "smaller"])
        .filter((sizes[0] <= sizes[1]) == (F.col("smaller") == "probe"))
        .filter(
            _meets_jaccard_threshold(
                F.least("probe_rest", "candidate_rest"), sizes[0] + sizes[1], threshold
            )
        )
    )


def _prefix_signatures(sets: DataFrame, threshold: Fraction, side: str) -> DataFrame:
    """Generate pairs that could be a set's first two shared tokens, as both the smaller and the larger set.

    An empty string is appended as a sentinel for matches with no second shared token.
    """
    size = F.size("ranked")
    remaining = size - F.col("place") + 1
    # Null out tokens that never occur on the other side, since they cannot match.
    matchable_tokens = F.array_append(
        F.transform("ranked", lambda x: F.when(x.cost > 0, x.token)), ""
    )

    def in_prefix(min_overlap_ratio: Fraction) -> Column:
        return (
            remaining * min_overlap_ratio.denominator
            >= size * min_overlap_ratio.numerator
        )

    prefix_filter = F.when(
        F.col("smaller") == side, in_prefix(2 * threshold / (1 + threshold))
    ).otherwise(in_prefix(threshold))
    return (
        sets.withColumn("usable", matchable_tokens)
        .select("*", F.posexplode("usable").alias("place", "second"))
        .withColumn("smaller", F.explode(F.lit(["probe", "candidate"])))
        .filter(prefix_filter)
        .withColumn("first", F.explode(F.slice("usable", 1, "place")))
        .dropna(subset=["first", "second"])
        .select(
            "first",
            "second",
            "smaller",
            "set_id",
            size.alias(f"{side}_size"),
            remaining.alias(f"{side}_rest"),
        )
        .withColumnRenamed("set_id", f"{side}_id")
    )
