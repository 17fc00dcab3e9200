"""Load jobs for TikTok reports. Each accepts ``LoadOptions`` and returns the contents of its target tables."""

from __future__ import annotations

import logging
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.text import id_sort_keys
from sellerlake.operators.rows import INPUT_ORDER
from sellerlake.plans.loader import LoadBatch, LoadSpec, LoadOptions, run_load
from sellerlake.reports import tiktok
from sellerlake.sinks.exports import export_periods

logger = logging.getLogger(__name__)


def _record_unknown_columns(batch: LoadBatch) -> None:
    if unknown_columns := batch.landing.unknown_columns(
        batch.load.source, batch.load.tables
    ):
        logger.warning(
            "TikTok order exports have columns that are not loaded: %s", unknown_columns
        )


def _export_returns(batch: LoadBatch) -> None:
    sort_keys = [*id_sort_keys(F.col("return_order_id")), *INPUT_ORDER]
    folder = batch.warehouse.export_folder("TikTok_Return_Refund")
    export_periods(batch.rows.accepted, folder, sort_keys, batch.replaced or ())


ORDERS = LoadSpec(
    ["TikTok_Order"],
    "tiktok_order_lines",
    tiktok.orders,
    side_outputs=_record_unknown_columns,
)
RETURNS = LoadSpec(
    ["TikTok_Return_Refund"],
    "csv_exports",
    tiktok.returns,
    side_outputs=_export_returns,
)
KEY_METRICS = LoadSpec(
    ["TikTok_Key_Metrics"], "sheet_rows", tiktok.key_metrics, max_bad_rows=None
)
ACCOUNT_VIDEOS = LoadSpec(
    tiktok.ACCOUNT_VIDEO_REPORTS, "sheet_rows", tiktok.account_videos
)
PRODUCT_VIDEOS = LoadSpec(["TikTok_Product_Video"], "sheet_rows", tiktok.product_videos)
AFFILIATE_VIDEOS = LoadSpec(
    ["TikTok_Affiliate_Video"], "sheet_rows", tiktok.affiliate_videos
)


def tiktok_order_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load the order exports of all accounts into ``TikTok_Order``, parsing their currency strings."""
    return run_load(ORDERS, spark, landing_dir, warehouse_dir, **selection)


def tiktok_return_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load return CSV files into ``TikTok_Return_Refund``, and export each month sorted by return ID."""
    return run_load(RETURNS, spark, landing_dir, warehouse_dir, **selection)


def tiktok_key_metrics_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Aggregate daily metrics across all accounts into ``TikTok_Key_Metrics``.

    One row per month and day. Unparseable rows and days without visitors are excluded without rejecting the file.
    """
    return run_load(
        KEY_METRICS, spark, landing_dir, warehouse_dir, ["period"], **selection
    )


def tiktok_account_video_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load weekly per-video metrics for linked and affiliate accounts.

    Each row's ``recorded_date`` is the end of the week given in its file's banner.
    """
    return run_load(
        ACCOUNT_VIDEOS,
        spark,
        landing_dir,
        warehouse_dir,
        ["table_name", *INPUT_ORDER],
        **selection,
    )


def tiktok_product_video_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load weekly per-product video sales into ``TikTok_Product_Video``."""
    return run_load(
        PRODUCT_VIDEOS, spark, landing_dir, warehouse_dir, INPUT_ORDER, **selection
    )


def tiktok_affiliate_video_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load weekly affiliate video sales and commissions into ``TikTok_Affiliate_Video``."""
    return run_load(
        AFFILIATE_VIDEOS, spark, landing_dir, warehouse_dir, INPUT_ORDER, **selection
    )
