"""Parsers for missing values, numbers, amounts and rates in marketplace exports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions.quoting import quote_name, quote_text

# Null placeholders used by spreadsheets and export tools, matched against the whole cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Validate with regexes first, since Spark's casts also accept strings such as "12d", "0x1p3" and "NaN".
_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = r"\A-?\d{1,300}+(?:\.\d++)?+\z"
_ANY_NUMBER = rf"\A *[+-]?{_MANTISSA}(?:[eE][+-]?\d++)? *\z"
_PLAIN_INTEGER = r"\A *[+-]?\d++(?:\.0*+)? *\z"
_OTHER_INTEGER = rf"\A *[+-]?(?:\.0++|{_MANTISSA}[eE][+-]?0*\d{{1,3}}) *\z"


def present(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the string column ``name`` with ``missing`` tokens replaced by null."""
    column = quote_name(name)
    return F.expr(
        f"IF({column} IN ({', '.join(map(quote_text, missing))}), NULL, {column})"
    )


def text(cell: Column) -> Column:
    """Return the cell unchanged. Used for IDs to preserve leading zeros and full precision."""
    return cell


def number(cell: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return number_text(cell).cast("double")


def number_text(cell: Column) -> Column:
    """Return the original string if it is a valid :func:`number`, otherwise null."""
    is_finite = cell.rlike(_ANY_NUMBER) & (F.abs(cell.try_cast("double")) < math.inf)
    return F.when(cell.rlike(_PLAIN_NUMBER) | is_finite, cell)


def integer(cell: Column) -> Column:
    """Parse a 64-bit integer in plain, decimal or scientific notation: ``12``, ``12.0`` or ``1.2e1``."""
    integer_part = F.substring_index(cell, ".", 1).try_cast("long")
    is_integral = cell.rlike(_OTHER_INTEGER) & (cell.try_cast("double") % 1 == 0)
    return F.when(cell.rlike(_PLAIN_INTEGER), integer_part).when(
        is_integral, cell.try_cast("decimal(38,0)").try_cast("long")
    )


def rate(cell: Column, is_number: Column) -> Column:
    """Parse a rate as a fraction. Numeric cells are fractions; text is a percentage, with or without ``%``."""
    return number(F.replace(cell, F.lit("%"))) / F.when(is_number, 1).otherwise(100)


def marked_rate(cell: Column) -> Column:
    """Parse ``80%`` or ``0.8`` as a fraction. Only values ending in ``%`` are treated as percentages."""
    return number(F.regexp_replace(cell, r"%\z", "")) / F.when(
        cell.endswith("%"), 100
    ).otherwise(1)


def sgd_amount(cell: Column) -> Column:
    """Parse an amount such as ``SGD 12.50``. Values with a thousands separator become null."""
    return number(F.ltrim(cell, F.lit("SGD ")))


def dollar_amount(cell: Column) -> Column:
    """Parse an amount such as ``S$12.50``. Values with a thousands separator become null."""
    return number(F.ltrim(cell, F.lit("S$")))


def grouped_dollar_amount(cell: Column) -> Column:
    """Parse an amount with optional thousands separators, such as ``S$1,234.50``."""
    return number(F.regexp_replace(cell, r"S\$|,", ""))


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents for exact sums and ranks, rounding half away from zero."""
    return (amount.cast("decimal(30,2)") * 100).cast("long")


def percent_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded half to even to two decimals; null if ``denominator`` is 0."""
    return F.rint(F.try_divide(numerator, denominator) * 100 * 100) / 100


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
