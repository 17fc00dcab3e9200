"""Buyer retention analysis. Buyers are identified by exact name within a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import truncate_to_month
from sellerlake.reports.orders import read_sold_rows
from sellerlake.sources.landing import Landing


def buyer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute retention for each monthly buyer cohort by months since first purchase.

    Both windows run over monthly aggregates, so each window partition has at most one row per month.
    """
    buyer_months = (
        read_sold_rows(Landing(spark, landing_dir))
        .dropna(subset="buyer")
        .groupBy("channel", "buyer", truncate_to_month("created_at").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("channel", "buyer"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("long").alias("months_since")
    )
    cohort_activity = buyer_months.groupBy("channel", "cohort_month", months_since).agg(
        F.count("*").alias("active_buyers"), F.sum("amount").alias("amount")
    )
    # Every buyer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_buyers").over(
        Window.partitionBy("channel", "cohort_month")
    )
    return cohort_activity.select(
        "channel",
        "cohort_month",
        "months_since",
        "active_buyers",
        cohort_size.alias("cohort_size"),
        (F.col("active_buyers") / cohort_size).alias("retention"),
        "amount",
    )
