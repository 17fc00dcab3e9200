"""Streaming jobs for chat replies: order matching and sessionization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import epoch_seconds, truncate_to_month
from sellerlake.operators.joins import Lookup, salted_join
from sellerlake.operators.rows import (
    INPUT_ORDER,
    all_not_null,
    union_by_name,
    filter_without_pushdown,
)
from sellerlake.reports.chats import parse_replies
from sellerlake.reports.orders import SHOPEE_CELLS, filter_order_rows, shopee_rows
from sellerlake.session import parallelism
from sellerlake.sinks.upserts import UpsertTable
from sellerlake.sinks.warehouse import Warehouse, in_periods
from sellerlake.sources.landing import RAW_COLUMNS
from sellerlake.storage import checkpoint
from sellerlake.streaming.runner import StreamJob

EVENTS_TABLE = "Shopee_Chat_Order_Events"
MATCHES_TABLE = "Shopee_Chat_Order_Matches"
SESSIONS = UpsertTable(
    "Shopee_Chat_Sessions", ["sender", "session_start"], exists="replies > 0"
)
SESSION_GAP = dt.timedelta(minutes=30)

_CHAT_COLUMNS = [*INPUT_ORDER, "account_id", *RAW_COLUMNS["chat_replies"]]
_MATCH_KEY = ("sender", "event_day", "is_new")
_PAIR_KEY = ("chat_file_name", "chat_row_no", "order_file_name", "order_row_no")


def chats_and_orders(chat_replies: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Union both streams into events with a ``sender`` and timestamp. Chats have a null ``order_id``."""
    chats = _parse_timestamped_replies(chat_replies).selectExpr(
        *INPUT_ORDER, "sender", "replied_at AS at"
    )
    orders = filter_order_rows(shopee_rows(order_lines)).dropna(subset="buyer")
    return union_by_name(
        [
            chats,
            orders.selectExpr(
                *INPUT_ORDER,
                "buyer AS sender",
                "created_at AS at",
                "order_id",
                "sku",
                "amount",
            ),
        ]
    )


def match_new_events(
    warehouse: Warehouse, new_events: DataFrame, batch_id: int
) -> None:
    """Store a micro-batch's events and the chat-order matches they complete.

    Without a watermark, Spark's stream-stream join would keep all orders in executor state
    indefinitely. Events are stored in a table by day instead, and each batch reads only the rows
    for its own senders within one day of its events.
    """
    spark = warehouse.spark
    is_current_batch = F.col("batch_id") == batch_id
    batch_columns = {"batch_id": F.lit(batch_id).cast("long")}
    batch_events = Lookup(
        new_events.withColumns(
            batch_columns
            | {"event_day": F.to_date("at"), "is_order": F.isnotnull("order_id")}
        ),
        [],
    )
    sender_days = batch_events.rows.selectExpr(
        "sender", "explode(sequence(event_day - 1, event_day + 1)) AS event_day"
    )
    key_lookup = Lookup(sender_days.distinct(), ["sender", "event_day"])
    # Safe to collect: at most one value per calendar day.
    days = [
        row.event_day
        for row in key_lookup.rows.select("event_day").distinct().collect()
    ]
    day_filter = F.col("event_day").isin(days)

    events = batch_events.rows
    if warehouse.has_table(EVENTS_TABLE):
        prior_events = warehouse.read(EVENTS_TABLE).filter(
            day_filter & (F.col("batch_id") < batch_id)
        )
        events = events.unionByName(
            checkpoint(key_lookup.join(prior_events, "left_semi"))
        )
    matches = _match_new_chat_orders(
        events.withColumn("is_new", is_current_batch)
    ).withColumns(batch_columns | {"period": truncate_to_month("chat_at")})
    month_filter = in_periods({day.replace(day=1) for day in days})
    warehouse.append_missing(
        MATCHES_TABLE, matches, _PAIR_KEY, among=month_filter & is_current_batch
    )
    events_by_day = batch_events.rows.repartitionByRange(
        parallelism(spark, rows=batch_events.count), "event_day", *INPUT_ORDER
    )
    warehouse.append_missing(
        EVENTS_TABLE,
        events_by_day,
        [*INPUT_ORDER, "is_order"],
        among=day_filter & is_current_batch,
    )


def merge_sessions(warehouse: Warehouse, chats: DataFrame, batch_id: int) -> None:
    """Merge new replies into each sender's stored sessions.

    Spark's built-in session windows emit only after the watermark passes, but here a late reply can
    merge two stored sessions at any time. A session merged into another gets a tombstone with 0 replies.
    """
    replied_at = F.col("replied_at")
    # Replies in one SESSION_GAP-wide bucket always share a session, so pre-aggregate to bound rows per sender.
    time_bucket = F.floor(
        epoch_seconds(replied_at) / SESSION_GAP.total_seconds()
    ).alias("slot")
    spans = checkpoint(
        chats.groupBy("sender", time_bucket)
        .agg(
            F.min(replied_at).alias("session_start"),
            F.max(replied_at).alias("session_end"),
            F.count("*").alias("replies"),
            F.max("reply_minutes").alias("slowest_reply_minutes"),
            F.lit(True).alias("is_new"),
        )
        .drop("slot")
    )
    if warehouse.has_table(SESSIONS.versions):
        spans = union_by_name(
            [_read_adjacent_sessions(spans, warehouse, batch_id), spans]
        )

    sessionized_spans = _with_session_no(spans)
    session_window = Window.partitionBy("sender", "session_no")
    is_first_span = F.col("session_start") == F.min("session_start").over(
        session_window
    )
    # In a changed session, the first span holds the merged totals and other stored spans become tombstones.
    changes = sessionized_spans.select(
        *SESSIONS.keys,
        F.max("session_end").over(session_window).alias("session_end"),
        F.when(is_first_span, F.sum("replies").over(session_window))
        .otherwise(0)
        .alias("replies"),
        F.max("slowest_reply_minutes")
        .over(session_window)
        .alias("slowest_reply_minutes"),
        (
            F.bool_or("is_new").over(session_window)
            & (is_first_span | F.col("is_new").isNull())
        ).alias("is_change"),
    )
    SESSIONS.upsert(
        warehouse, changes.filter("is_change").drop("is_change").distinct(), batch_id
    )


def _parse_timestamped_replies(chat_replies: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        parse_replies(chat_replies).drop("words"),
        all_not_null(["sender", "replied_at"]),
    )


def _match_new_chat_orders(events: DataFrame) -> DataFrame:
    """Join chats to the sender's orders in the next 24 hours, where at least one side is new.

    The join key includes the day, so a chat is compared with only two days of a reseller's orders.
    It also includes the order's ``is_new``: new chats match new and old orders, old chats only new ones.
    """
    chats = (
        events.filter("order_id IS NULL")
        .withColumn("event_day", F.expr("explode(array(event_day, event_day + 1))"))
        .withColumn(
            "is_new", F.expr("explode(IF(is_new, array(true, false), array(true)))")
        )
        .selectExpr(
            "file_name AS chat_file_name",
            "row_no AS chat_row_no",
            "at AS chat_at",
            *_MATCH_KEY,
        )
    )
    orders = events.filter("order_id IS NOT NULL").withColumnsRenamed(
        {"file_name": "order_file_name", "row_no": "order_row_no", "at": "created_at"}
    )
    return (
        salted_join(chats, orders, _MATCH_KEY)
        .filter("created_at BETWEEN chat_at AND chat_at + INTERVAL 24 HOURS")
        .select(
            *_PAIR_KEY, "sender", "chat_at", "order_id", "sku", "created_at", "amount"
        )
    )


def _read_adjacent_sessions(
    spans: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Read sessions from earlier batches that could merge with the new ``spans``.

    ``session_end`` never decreases between versions, so filtering on it cannot expose a stale version.
    """
    min_session_end = spans.agg(F.min("session_start") - SESSION_GAP).scalar()
    versions = SESSIONS.versions_before(warehouse, batch_id).filter(
        F.col("session_end") >= min_session_end
    )
    return SESSIONS.newest(
        Lookup(spans.select("sender").distinct(), ["sender"]).join(
            versions, "left_semi"
        )
    )


def _with_session_no(spans: DataFrame) -> DataFrame:
    sender_window = Window.partitionBy("sender").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "is_break", F.col("session_start") > max_prior_end + SESSION_GAP
    ).withColumn("session_no", F.count_if("is_break").over(sender_window))


CHAT_ORDER_MATCH = StreamJob(
    "chat_order_match",
    {
        "chat_replies": _CHAT_COLUMNS,
        "shopee_order_lines": [*INPUT_ORDER, *SHOPEE_CELLS],
    },
    chats_and_orders,
    match_new_events,
)
CHAT_SESSIONS = StreamJob(
    "chat_sessions",
    {"chat_replies": _CHAT_COLUMNS},
    _parse_timestamped_replies,
    merge_sessions,
)


def stream_chat_order_match(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the chat stream to the order stream, storing each order placed within 24 hours after a reply."""
    warehouse = CHAT_ORDER_MATCH.replay(spark, landing_dir, warehouse_dir)
    return warehouse.read(MATCHES_TABLE).drop("batch_id", "period")


def stream_chat_sessions(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the reply stream by sender, starting a new session after a gap of over 30 minutes."""
    return SESSIONS.read(CHAT_SESSIONS.replay(spark, landing_dir, warehouse_dir))
