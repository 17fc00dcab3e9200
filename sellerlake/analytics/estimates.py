"""Single-pass approximate aggregations using mergeable sketches with fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import truncate_to_month
from sellerlake.operators.rows import all_not_null, filter_without_pushdown
from sellerlake.reports.chats import parse_replies
from sellerlake.reports.orders import read_sold_rows
from sellerlake.sources.landing import Landing

# 2^15 registers give a standard error of about 0.6%.
HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Minimum share of a channel's rows for a SKU to count as a best seller.
BEST_SELLER_SHARE = 0.0045
# This many counters keep the frequency error below 0.04% of the row count.
TRACKED_SKUS = 10_000


def approx_distinct_buyers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per channel from the same HyperLogLog sketches."""
    monthly_sketches = (
        read_sold_rows(Landing(spark, landing_dir))
        .dropna(subset="buyer")
        .groupBy("channel", truncate_to_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("buyer", HLL_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("channel").orderBy("month")
    )
    return monthly_sketches.select(
        "channel",
        "month",
        "row_count",
        _estimate_distinct_count(F.col("sketch")).alias("buyers"),
        _estimate_distinct_count(cumulative_sketch).alias("buyers_to_date"),
    )


def approx_reply_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 chat reply times in minutes per account and month."""
    percentiles = (50, 90, 99)
    chats = parse_replies(Landing(spark, landing_dir).table("chat_replies"))
    quantiles = F.percentile_approx(
        "reply_minutes", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_without_pushdown(chats, all_not_null(["period", "reply_minutes"]))
        .groupBy("account_id", "period")
        .agg(
            F.count("*").alias("replies"),
            *(
                quantiles[index].alias(f"p{percentile}_minutes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_best_sellers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find the most frequent SKUs in each channel's sold rows using a frequent-items sketch.

    Includes every SKU with at least 0.5% of the rows and none with less than 0.4%.
    """
    # At most this many SKUs can each have 0.4% of the rows, so the result is never truncated.
    top_k = 250
    channel_top_skus = (
        read_sold_rows(Landing(spark, landing_dir))
        .groupBy("channel")
        .agg(
            F.count("*").alias("channel_rows"),
            F.expr(f"approx_top_k(sku, {top_k}, {TRACKED_SKUS})").alias("top"),
        )
    )
    return channel_top_skus.select(
        "channel", F.inline("top").alias("sku", "estimated_rows"), "channel_rows"
    ).filter(F.col("estimated_rows") >= BEST_SELLER_SHARE * F.col("channel_rows"))


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
