"""Customer chat analytics: conversion, keywords, order attribution and parse failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.functions.cells import present, total
from sellerlake.functions.dates import time_of_day
from sellerlake.functions.file_names import file_period
from sellerlake.functions.labels import office_hours, quick_reply
from sellerlake.operators.joins import asof_join
from sellerlake.operators.rows import (
    INPUT_ORDER,
    all_not_null,
    last_per_group,
    repartition_small_scan,
    filter_without_pushdown,
)
from sellerlake.reports.chats import parse_replies
from sellerlake.reports.orders import latest_per_order, read_shopee_order_rows
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

ATTRIBUTION_WINDOW = dt.timedelta(days=7)


def chat_conversion_by_reply_speed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the same-month chat-to-sale conversion rate by reply speed and office hours.

    Sales are pre-aggregated to each buyer's last sale date per month to avoid join fan-out.
    """
    landing = Landing(spark, landing_dir)
    valid_replies = filter_without_pushdown(
        parse_replies(landing.table("chat_replies")),
        all_not_null(["period", "sender", "replied_at"]),
    )
    chat_stats = valid_replies.groupBy(
        "period",
        "sender",
        F.to_date("replied_at").alias("date"),
        quick_reply(F.col("reply_minutes")).alias("reply_5minutes"),
        office_hours(time_of_day(F.col("replied_at"))).alias("office_hour"),
    ).agg(
        F.count("*").alias("chats"),
        F.count("reply_minutes").alias("timed_chats"),
        F.sum("reply_minutes").alias("minutes"),
    )
    last_sales = (
        read_shopee_order_rows(landing)
        .filter(~F.col("cancelled"))
        .groupBy(file_period().alias("period"), F.col("buyer").alias("sender"))
        .agg(F.max(F.to_date("created_at")).alias("last_sale"))
    )
    converted_count = total(F.when(F.col("last_sale") >= F.col("date"), F.col("chats")))
    return (
        chat_stats.join(last_sales, ["period", "sender"], "left")
        .groupBy("period", "reply_5minutes", "office_hour")
        .agg(
            F.sum("chats").alias("chats"),
            converted_count.alias("converted"),
            (converted_count / F.sum("chats")).alias("conversion_rate"),
            F.try_divide(F.sum("minutes"), F.sum("timed_chats")).alias(
                "mean_reply_minutes"
            ),
        )
    )


def chat_keyword_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count occurrences, messages and distinct senders per word and month.

    This shows what customers are being told. Stop words and ASCII punctuation are excluded.
    """

    def flag_repeats(sorted_words: Column) -> Column:
        def flag_word(word: Column, index: Column) -> Column:
            return F.struct(
                word.alias("word"),
                word.eqNullSafe(F.get(sorted_words, index - 1)).alias("is_repeat"),
            )

        return F.transform(sorted_words, flag_word)

    return (
        parse_replies(
            repartition_small_scan(
                Landing(spark, landing_dir).table("chat_replies"), *INPUT_ORDER
            )
        )
        .dropna(subset="period")
        .select(
            "period", "sender", F.inline(bind_once(F.sort_array("words"), flag_repeats))
        )
        .groupBy("period", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.col("is_repeat")).alias("messages"),
            F.count_distinct("sender").alias("senders"),
        )
    )


def order_last_chat(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Attribute each Shopee order to its buyer's last answered chat in the preceding seven days.

    Returns one row per order, from its latest export. The chat columns are null if no chat matches.
    """
    landing = Landing(spark, landing_dir)
    orders = checkpoint(
        latest_per_order(read_shopee_order_rows(landing), "buyer", "created_at")
    )
    chats = parse_replies(landing.table("chat_replies")).select(
        F.col("sender").alias("buyer"),
        F.col("replied_at").alias("chat_at"),
        *INPUT_ORDER,
    )
    deduplicated_chats = last_per_group(chats, ["buyer", "chat_at"], INPUT_ORDER)
    seconds_to_order = (F.col("created_at") - F.col("chat_at")).cast("long")
    return asof_join(
        orders, deduplicated_chats, "buyer", "created_at", "chat_at", ATTRIBUTION_WINDOW
    ).select(
        "order_id",
        "buyer",
        "created_at",
        F.col("file_name").alias("chat_file_name"),
        F.col("row_no").alias("chat_row_no"),
        "chat_at",
        F.floor(seconds_to_order / 60).alias("minutes_to_order"),
    )


def unparsed_reply_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unreadable response times per month, before and after chats are repeated by order lines.

    The repeats are counted by multiplying, so the many-to-many join is never made.
    """
    landing = Landing(spark, landing_dir)
    chat_counts = (
        parse_replies(landing.table("chat_replies"))
        .groupBy("period", "sender")
        .agg(
            F.count("*").alias("chats"),
            F.count_if(F.col("reply_minutes").isNull()).alias("unparsed"),
        )
    )
    line_counts = (
        landing.table("shopee_order_lines")
        .groupBy(file_period().alias("period"), present("username").alias("sender"))
        .agg(F.count("*").alias("lines"))
    )
    fan_out = F.coalesce("lines", F.lit(1))
    return (
        chat_counts.join(line_counts, ["period", "sender"], "left")
        .groupBy("period")
        .agg(
            F.sum("chats").alias("chats"),
            F.sum("unparsed").alias("unparsed_chats"),
            F.sum(F.col("chats") * fan_out).alias("joined_rows"),
            F.sum(F.col("unparsed") * fan_out).alias("unparsed_joined_rows"),
        )
    )
