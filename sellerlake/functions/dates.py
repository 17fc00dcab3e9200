"""Parsers and helpers for dates, times and durations.

Exports contain local times without a time zone. Every format is normalized to an ISO string and cast
to ``timestamp_ntz``, so results do not depend on the session time zone or on daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
YEAR = r"(?!0000)\d{4}"

# Date formats found in exports: yyyy-M-d, yyyy/M/d, d MMM yyyy, M/d/yyyy, d-M-yyyy, dd/MM/yyyy.
_ISO_DATE = rf"{YEAR}-\d\d?-\d\d?"
_YEAR_FIRST_SLASHED = rf"{YEAR}/\d\d?/\d\d?"
_NAMED_MONTH = rf"(\d\d?) [A-Za-z]{{3}} ({YEAR})"
_MONTH_FIRST_SLASHED = rf"(\d\d?)/(\d\d?)/({YEAR})"
_DAY_FIRST = rf"(\d\d?)-(\d\d?)-({YEAR})"
_DAY_FIRST_SLASHED = rf"(\d\d)/(\d\d)/({YEAR})"

_HOUR_MINUTE = r" \d\d?:\d\d"
_OPTIONAL_TIME = rf"(?:{_HOUR_MINUTE}(?::\d\d)?)?"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A{pattern}\z")


def _named_month_to_iso(cell: Column) -> Column:
    month_name = F.substring_index(F.substring_index(cell, " ", 2), " ", -1)
    month = F.find_in_set(F.lower(month_name), F.lit(",".join(MONTH_NAMES).lower()))
    return F.regexp_replace(
        cell, rf"\A{_NAMED_MONTH}", F.concat(F.lit("$2-"), month, F.lit("-$1"))
    )


def timestamp(cell: Column) -> Column:
    """Parse ``yyyy-M-d``, ``yyyy/M/d``, ``d MMM yyyy`` or ``M/d/yyyy``, with an optional ``H:mm[:ss]``."""
    return (
        F.when(_matches_pattern(cell, _ISO_DATE + _OPTIONAL_TIME), cell)
        .when(
            _matches_pattern(cell, _NAMED_MONTH + _OPTIONAL_TIME),
            _named_month_to_iso(cell),
        )
        .when(
            _matches_pattern(cell, _YEAR_FIRST_SLASHED + _OPTIONAL_TIME),
            F.replace(cell, F.lit("/"), F.lit("-")),
        )
        .when(
            _matches_pattern(cell, _MONTH_FIRST_SLASHED + _OPTIONAL_TIME),
            F.regexp_replace(cell, rf"\A{_MONTH_FIRST_SLASHED}", "$3-$1-$2"),
        )
        .try_cast("timestamp_ntz")
    )


def iso_minute(cell: Column) -> Column:
    """Strictly parse a ``yyyy-M-d H:mm`` timestamp."""
    return F.when(_matches_pattern(cell, _ISO_DATE + _HOUR_MINUTE), cell).try_cast(
        "timestamp_ntz"
    )


def named_month_minute(cell: Column) -> Column:
    """Strictly parse a ``d MMM yyyy H:mm`` timestamp."""
    iso = F.when(
        _matches_pattern(cell, _NAMED_MONTH + _HOUR_MINUTE), _named_month_to_iso(cell)
    )
    return iso.try_cast("timestamp_ntz")


def day_first_minute(cell: Column) -> Column:
    """Strictly parse a ``d-M-yyyy H:mm`` timestamp, as used in Shopee chat logs."""
    iso = F.regexp_replace(cell, rf"\A{_DAY_FIRST}", "$3-$2-$1")
    return F.when(_matches_pattern(cell, _DAY_FIRST + _HOUR_MINUTE), iso).try_cast(
        "timestamp_ntz"
    )


def day_first_second(cell: Column) -> Column:
    """Parse the first 19 characters as ``dd/MM/yyyy HH:mm:ss``, as used in TikTok exports."""
    timestamp_text = F.substring(cell, 1, 19)
    iso = F.regexp_replace(timestamp_text, rf"\A{_DAY_FIRST_SLASHED}", "$3-$2-$1")
    return F.when(cell.rlike(rf"\A{_DAY_FIRST_SLASHED} {_TIME_OF_DAY}"), iso).try_cast(
        "timestamp_ntz"
    )


def iso_date(cell: Column) -> Column:
    """Strictly parse a ``yyyy-M-d`` date."""
    return F.when(_matches_pattern(cell, _ISO_DATE), cell).try_cast("date")


def day(cell: Column) -> Column:
    """Parse ``yyyy-M-d`` or ``d-M-yyyy``, the two formats used in ``Date`` columns."""
    return (
        F.when(_matches_pattern(cell, _ISO_DATE), cell)
        .when(
            _matches_pattern(cell, _DAY_FIRST),
            F.regexp_replace(cell, _DAY_FIRST, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def timestamp_date(cell: Column) -> Column:
    """Parse any :func:`timestamp` format and return the date part."""
    return timestamp(cell).cast("date")


def date_piece(cell: Column) -> Column:
    """Parse the ``yyyy-M-d`` date before the first space, ignoring the rest of the cell."""
    return iso_date(F.substring_index(cell, " ", 1))


def time_piece(cell: Column) -> Column:
    """Return the second space-separated token with ``:00`` appended for seconds, or null if absent."""
    return F.concat(F.get(F.split(cell, " "), 1), F.lit(":00"))


def validate_time_of_day(cell: Column) -> Column:
    """Return the string if it is a valid ``HH:mm:ss`` time of day, otherwise null."""
    return F.when(_matches_pattern(cell, _TIME_OF_DAY), cell)


def clock_piece(cell: Column) -> Column:
    """Return :func:`time_piece` if it is a valid time of day, otherwise null."""
    return validate_time_of_day(time_piece(cell))


def duration_minutes(cell: Column) -> Column:
    """Convert ``H:M:S`` to minutes. This is a duration, so no component has an upper bound."""
    parts = F.split(F.when(_matches_pattern(cell, r"\d++:\d++:\d++"), cell), ":")
    hours, minutes, seconds = (F.get(parts, index).cast("double") for index in range(3))
    return hours * 60 + minutes + seconds / 60


def banner_end_date(banner: Column) -> Column:
    """Parse the end date from a ``start ~ end`` date range banner."""
    return iso_date(F.btrim(F.get(F.split(banner, " ~ "), 1), F.lit("\n")))


def time_of_day(ts: Column) -> Column:
    """Format the time part of a timestamp as ``HH:mm:ss``."""
    return F.substring(ts.cast("string"), 12, 8)


def truncate_to_month(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(ts), "month")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.second(ts))


def epoch_seconds(ts: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, for timestamp arithmetic."""
    return (ts - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")
