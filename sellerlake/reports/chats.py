"""Transforms that parse answered Shopee chats and join them to their senders' orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, number, present
from sellerlake.functions.dates import (
    day_first_minute,
    duration_minutes,
    time_of_day,
    timestamp_date,
)
from sellerlake.functions.file_names import file_period
from sellerlake.functions.labels import (
    office_hours,
    order_timing,
    quick_reply,
    single_reply_band,
)
from sellerlake.functions.text import message_words
from sellerlake.operators.joins import salted_join


def parse_replies(chat_replies: DataFrame) -> DataFrame:
    """Parse every chat into typed columns. Missing or unparseable values become null."""
    return chat_replies.select(
        "file_name",
        "row_no",
        "account_id",
        file_period().alias("period"),
        present("sender").alias("sender"),
        day_first_minute(F.col("responded_timestamp")).alias("replied_at"),
        duration_minutes(F.col("response_time")).alias("reply_minutes"),
        message_words(present("responded_message")).alias("words"),
    )


def labelled_chats(chat_replies: DataFrame) -> DataFrame:
    """Return validated chats with cleaned messages and service labels. Chats without a sender are marked as rejected."""
    reply_time = time_of_day(F.col("replied_at"))
    reply_minutes = F.col("reply_minutes")
    return parse_replies(chat_replies).select(
        "file_name",
        "row_no",
        "account_id",
        "period",
        "sender",
        "reply_minutes",
        F.array_join("words", " ").alias("responded_message"),
        reply_time.alias("responded_timestamp_time"),
        F.to_date("replied_at").alias("responded_timestamp"),
        single_reply_band(reply_minutes).alias("time_reply"),
        office_hours(reply_time).alias("office_hour"),
        quick_reply(reply_minutes).alias("reply_5minutes"),
        F.when(F.col("sender").isNull(), "missing_sender").alias("reject_reason"),
        F.lit("").alias("reject_detail"),
    )


def with_order_lines(chats_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Left-join labelled chats to order lines on period and sender.

    The join is many-to-many, so summing an order column over the result double-counts orders.
    """
    parsed_lines_df = order_lines_df.select(
        file_period().alias("period"),
        present("username").alias("sender"),
        F.col("row_no").alias("line_no"),
        *(
            present(name).alias(name)
            for name in ("order_id", "order_status", "product_name", "sku")
        ),
        integer(F.col("quantity")).alias("quantity"),
        number(F.col("total_amount")).alias("total_amount"),
        integer(F.col("no_of_product_in_order")).alias("no_of_product_in_order"),
        timestamp_date(F.col("order_creation_date")).alias("order_creation_date"),
    )
    timing = order_timing(F.col("order_creation_date"), F.col("responded_timestamp"))
    return salted_join(chats_df, parsed_lines_df, ["period", "sender"], "left").select(
        "file_name",
        "row_no",
        "account_id",
        "period",
        "sender",
        "responded_message",
        "order_id",
        "order_status",
        "product_name",
        "sku",
        "quantity",
        "total_amount",
        "no_of_product_in_order",
        "responded_timestamp_time",
        "responded_timestamp",
        "reply_minutes",
        "order_creation_date",
        "time_reply",
        timing.alias("order_response_check"),
        "office_hour",
        "reply_5minutes",
    )
