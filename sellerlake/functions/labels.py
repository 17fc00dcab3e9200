"""Service-level labels for chats. Null inputs always get the least favourable label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFICE_HOURS = ("10:00:00", "19:00:00")


def _reply_time_bucket(minutes: Column, within_two_hours: Column) -> Column:
    return (
        F.when(minutes < 60, "Less than 1 hour")
        .when(within_two_hours, "1-2 hours")
        .otherwise("More than 2 hours")
    )


def average_reply_band(minutes: Column) -> Column:
    """Bucket a daily average reply time. The middle bucket ends at 120 minutes, exclusive."""
    return _reply_time_bucket(minutes, minutes < 120)


def single_reply_band(minutes: Column) -> Column:
    """Bucket a single reply time. The middle bucket ends at 119 minutes, inclusive."""
    return _reply_time_bucket(minutes, minutes <= 119)


def quick_reply(minutes: Column) -> Column:
    """Label whether a reply took under five minutes."""
    return F.when(minutes < 5, "Within 5 minutes").otherwise("More than 5 minutes")


def office_hours(time_of_day: Column) -> Column:
    """Label whether an ``HH:mm:ss`` string is within office hours (inclusive), regardless of the day."""
    in_office_hours = time_of_day.between(*OFFICE_HOURS)
    return F.when(in_office_hours, "Office Hours").otherwise("Outside of Working Hours")


def order_timing(order_date: Column, chat_date: Column) -> Column:
    """Label whether an order was placed before or after a chat. Same-day orders count as after."""
    return (
        F.when(order_date.isNull(), "Haven't ordered")
        .when(order_date >= chat_date, "Order After Chat")
        .otherwise("Order Before Chat")
    )
