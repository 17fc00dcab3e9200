"""Parsers and filters for export file names: ``<Report>_<MonYYYY><any suffix>.<ext>``."""

from __future__ import annotations

import datetime as dt
import operator
import re
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions.dates import MONTH_NAMES, YEAR

_PERIOD_PATTERN = rf"(?:{'|'.join(MONTH_NAMES)}){YEAR}"


def _extract_period_token() -> Column:
    return F.regexp_extract("file_name", rf"_({_PERIOD_PATTERN})", 1)


def file_period() -> Column:
    """Return the first day of the month in ``file_name``, or null if there is none."""
    token = _extract_period_token()
    month = F.find_in_set(F.substring(token, 1, 3), F.lit(",".join(MONTH_NAMES)))
    return F.concat_ws("-", F.substring(token, 4, 4), month).try_cast("date")


def file_report() -> Column:
    """Return the report name preceding the period token in ``file_name``, or null."""
    return F.get(
        F.regexp_extract_all("file_name", F.lit(rf"(?s)\A(.*?)_{_PERIOD_PATTERN}")), 0
    )


def file_stem() -> Column:
    """Return ``file_name`` up to and including its period token, or an empty string if it has none."""
    return F.regexp_extract("file_name", rf"(?s)\A.*?_{_PERIOD_PATTERN}", 0)


def is_report(reports: Collection[str]) -> Column:
    """Check whether ``file_name`` matches one of ``reports``, where a trailing ``*`` is a wildcard.

    The redundant prefix check enables predicate pushdown to the Parquet scan.
    """
    file_name = F.col("file_name")
    has_prefix = reduce(
        operator.or_,
        (file_name.startswith(report.removesuffix("*")) for report in reports),
    )
    patterns = "|".join(re.escape(report).replace(r"\*", ".*?") for report in reports)
    return has_prefix & file_name.rlike(rf"\A(?:{patterns})_{_PERIOD_PATTERN}")


def is_period(periods: Collection[dt.date]) -> Column:
    """Check whether ``file_name`` belongs to one of ``periods``.

    The redundant substring check enables predicate pushdown to the Parquet scan.
    """
    tokens = [format_period_token(period) for period in periods]
    token_filters = (F.col("file_name").contains(token) for token in tokens)
    return reduce(
        operator.or_, token_filters, F.lit(False)
    ) & _extract_period_token().isin(tokens)


def format_period_token(period: dt.date) -> str:
    """Format a period as it appears in file names, such as ``Sep2024``."""
    return f"{MONTH_NAMES[period.month - 1]}{period.year:04d}"


def parse_period(token: str) -> dt.date:
    """Parse a period token such as ``Sep2024`` into the first day of that month."""
    if not re.fullmatch(_PERIOD_PATTERN, token):
        raise ValueError(f"Expected a month such as Sep2024, got {token!r}")
    return dt.date(int(token[3:]), MONTH_NAMES.index(token[:3]) + 1, 1)
