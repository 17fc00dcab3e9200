"""Registry of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sellerlake.analytics import (
    buyers,
    chats,
    estimates,
    finance,
    lifecycle,
    products,
    quality,
    reconciliation,
    returns,
    sales,
    videos,
)
from sellerlake.models import cancellation, clusters, demand, recommendations
from sellerlake.plans import (
    backfill,
    dimensions,
    dry_run,
    exports,
    lazada,
    merges,
    monthly,
    shopee,
    tiktok,
    workbooks,
)
from sellerlake.sources.landing import Landing
from sellerlake.staged import jobs as staged
from sellerlake.staged.catalog import Catalog
from sellerlake.streaming import arrivals
from sellerlake.streaming import chats as chat_streams
from sellerlake.streaming import orders as order_streams
from sellerlake.streaming.runner import StreamJob

_JOB_MODULES = (
    monthly,
    dry_run,
    shopee,
    lazada,
    tiktok,
    dimensions,
    workbooks,
    exports,
    merges,
    backfill,
    staged,
    sales,
    products,
    finance,
    returns,
    reconciliation,
    lifecycle,
    chats,
    buyers,
    videos,
    estimates,
    quality,
    cancellation,
    demand,
    clusters,
    recommendations,
    arrivals,
    order_streams,
    chat_streams,
)

# Register every function in these modules whose first two parameters are (spark, landing_dir).
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "landing_dir"]
}

STREAM_JOBS: dict[str, Callable[[Landing], StreamJob]] = {
    "staged_arrivals": lambda landing: arrivals.staged_arrivals(
        Catalog.read(landing.table("table_catalog"))
    ),
    "hourly_sales": lambda landing: order_streams.HOURLY_SALES,
    "order_status": lambda landing: order_streams.ORDER_STATUS,
    "unit_collapse": lambda landing: order_streams.UNIT_COLLAPSE,
    "chat_order_match": lambda landing: chat_streams.CHAT_ORDER_MATCH,
    "chat_sessions": lambda landing: chat_streams.CHAT_SESSIONS,
}
