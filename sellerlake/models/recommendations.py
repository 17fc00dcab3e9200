"""Product recommendations from co-purchase association rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.operators.joins import salted_join
from sellerlake.operators.pairs import frequent_pairs
from sellerlake.operators.ranking import running_totals
from sellerlake.operators.rows import union_by_name
from sellerlake.reports.orders import read_shopee_order_rows
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

PLACES = 10
# Confidence is smoothed as (buyers of both - CHANCE_BUYERS) / (buyers of the trigger + PRIOR_BUYERS),
# so that a few chance co-occurrences of rarely bought SKUs do not outrank the best sellers.
CHANCE_BUYERS, PRIOR_BUYERS = 2, 20
# Sentinel trigger for rules that apply to every buyer. Empty cells count as missing, so no SKU collides with it.
ANYONE = ""


def buyer_recommendations(
    spark: SparkSession, landing_dir: str, before: dt.date = dt.date(2024, 11, 1)
) -> DataFrame:
    """Recommend ten unpurchased SKUs to each Shopee buyer, based on the sales ``before`` a date."""
    history_df = (
        read_shopee_order_rows(Landing(spark, landing_dir))
        .filter(~F.col("cancelled") & F.col("buyer").isNotNull())
        .groupBy("buyer", "sku")
        .agg(F.min("created_at").alias("first_bought"))
        .filter(F.to_date("first_bought") < before)
    )
    purchases_df = checkpoint(
        running_totals(
            checkpoint(history_df),
            ["buyer"],
            ["first_bought", "sku"],
            {"step": F.lit(1)},
        )
    )
    return recommend(purchases_df, association_rules(purchases_df))


def association_rules(purchases_df: DataFrame) -> DataFrame:
    """Mine ``(trigger, sku, confidence)`` rules from all of each buyer's SKUs, numbered by ``step``.

    Every pair with a positive confidence is counted exactly, but very large baskets, such as a
    reseller's, are only probed and never expanded into pairs. Each SKU also has a popularity rule
    triggered by ``ANYONE``, whose confidence is the fraction of all buyers who bought it.
    """
    pairs_df = frequent_pairs(
        purchases_df.selectExpr("buyer AS basket", "sku AS item"), CHANCE_BUYERS + 1
    )
    bidirectional_expr = "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b) AS (trigger, sku, buyers)"
    confidence = (F.col("baskets") - CHANCE_BUYERS) / (F.col("buyers") + PRIOR_BUYERS)
    pair_rules_df = pairs_df.selectExpr("baskets", bidirectional_expr).select(
        "trigger", "sku", confidence.alias("confidence")
    )
    n_buyers = purchases_df.agg(F.count_if(F.col("step") == 1)).scalar()
    popularity_rules_df = (
        purchases_df.groupBy("sku")
        .count()
        .select(
            F.lit(ANYONE).alias("trigger"),
            "sku",
            (F.col("count") / n_buyers).alias("confidence"),
        )
    )
    return checkpoint(union_by_name([pair_rules_df, popularity_rules_df]))


def recommend(purchases_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Rank each buyer's unpurchased SKUs by the highest-confidence rule that the buyer triggers.

    For a buyer of n SKUs, at most n rules per trigger are excluded as already purchased, so the top ten
    are among each trigger's first n + 10. Only those are joined, which does not affect the result.
    """
    ranked_rules_df = running_totals(
        rules_df, ["trigger"], [F.desc("confidence"), "sku"], {"rank": F.lit(1)}
    )
    triggers_df = purchases_df.select(
        "buyer",
        (F.col("step_total") + PLACES).alias("reach"),
        F.explode(
            F.array_compact(F.array("sku", F.when(F.col("step") == 1, ANYONE)))
        ).alias("trigger"),
    )
    candidates_df = salted_join(
        triggers_df.withColumn(
            "band", F.explode(F.sequence(F.lit(0), _rank_bucket(F.col("reach"))))
        ),
        checkpoint(ranked_rules_df.withColumn("band", _rank_bucket(F.col("rank")))),
        ["trigger", "band"],
    ).filter("rank <= reach")
    # Spark applies the top-k rank limit within each task before the shuffle.
    ranking_window = Window.partitionBy("buyer").orderBy(F.desc("confidence"), "sku")
    return (
        union_by_name([candidates_df, purchases_df])
        .groupBy("buyer", "sku")
        .agg(F.max("confidence").alias("confidence"), F.count("step").alias("bought"))
        .filter("bought = 0")
        .select("buyer", F.row_number().over(ranking_window).alias("place"), "sku")
        .filter(F.col("place") <= PLACES)
        .withColumn("place", F.col("place").cast("long"))
    )


def _rank_bucket(rank: Column) -> Column:
    """Assign ranks to buckets that double in size, so a ``rank <= n`` range join can run as an equi-join."""
    return F.ceil(F.log2(F.ceil(rank / 16)))
