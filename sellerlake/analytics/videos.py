"""TikTok video and creator analytics, based on weekly snapshots that pass load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.cells import cents, total
from sellerlake.functions.dates import truncate_to_month
from sellerlake.operators.ranking import running_totals
from sellerlake.operators.rows import INPUT_ORDER, last_per_group
from sellerlake.reports.tiktok import account_videos
from sellerlake.reports.verdicts import apply_bad_row_threshold
from sellerlake.session import WIDE_ROWS, session_defaults
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

_SNAPSHOT = ("table_name", "video_id", "recorded_date")


def video_weekly_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each video's week-over-week view growth and cumulative views.

    ``previous_views`` and ``growth_factor`` are null if there is no snapshot exactly seven days earlier.
    """
    video_window = Window.partitionBy("table_name", "video_id").orderBy(
        F.unix_date("recorded_date")
    )
    previous_views = F.max("views").over(video_window.rangeBetween(-7, -7))
    return _read_weekly_snapshots(Landing(spark, landing_dir), "views").select(
        *_SNAPSHOT,
        "views",
        previous_views.alias("previous_views"),
        F.try_divide("views", previous_views).alias("growth_factor"),
        F.sum(F.coalesce("views", F.lit(0)))
        .over(video_window)
        .alias("cumulative_views"),
    )


def creator_leaderboard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank all creators within each month by the GMV of their videos.

    Linked and affiliate videos are combined, and each snapshot counts in the month its week ends.
    Ties are broken by creator ID.
    """
    count_columns = ("views", "product_clicks", "orders")
    creator_totals = checkpoint(
        _read_weekly_snapshots(
            Landing(spark, landing_dir), "creator_id", "gmv", *count_columns
        )
        .groupBy(truncate_to_month("recorded_date").alias("month"), "creator_id")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            *(total(name).alias(name) for name in count_columns),
            total(cents(F.col("gmv"))).alias("gmv_cents"),
        )
        .withColumn("orders_per_click", F.try_divide("orders", "product_clicks"))
    )
    sort_order = [F.desc("gmv_cents"), "creator_id"]
    return running_totals(
        creator_totals, ["month"], sort_order, {"place": F.lit(1)}
    ).drop("place_total")


def _read_weekly_snapshots(landing: Landing, *columns: str) -> DataFrame:
    """Read one row per table, video and week, keeping the last copy of duplicate downloads."""
    validated = account_videos(landing.table("sheet_rows")).withColumnRenamed(
        "report", "table_name"
    )
    with session_defaults(landing.spark, WIDE_ROWS):
        validated = checkpoint(
            validated.select(
                *_SNAPSHOT,
                *columns,
                *INPUT_ORDER,
                "period",
                "reject_reason",
                "reject_detail",
            )
        )
    return last_per_group(
        apply_bad_row_threshold(validated).accepted, _SNAPSHOT, INPUT_ORDER
    )
