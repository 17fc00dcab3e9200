"""Tokenization of chat messages and product names, and normalization of report headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greetings, filler words and canned phrases that carry no information about a chat's topic.
STOP_WORDS = tuple("""
    1 2 a about an and are as ask assist at be but by can chat check content do don't for from has
    have hello help hi how i if in into is it let may me message my no not now of on or our please
    really shopee so soon sorry such supported take tell that the their then there these they this
    to today try type us waiting was we what when where which will with ya yes yet you your
    """.split())


def _split_on_whitespace(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def message_words(message: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokenize a message into lowercase words, in order, removing ASCII punctuation and stop words.

    Punctuation is stripped first, without inserting a space, so "don't" becomes "dont" and no
    longer matches its stop word.
    """
    normalized = F.regexp_replace(F.lower(message), r"\p{Punct}", "")
    return F.filter(
        _split_on_whitespace(normalized), lambda word: ~word.isin(*stop_words)
    )


def name_tokens(name: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens of a name, sorted."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def header_key(header: Column) -> Column:
    """Normalize a header for matching: lowercase ASCII letters and digits, without the currency label."""
    return F.regexp_replace(F.lower(header), r"\(sgd\)|\(s\$\)|[^a-z0-9]", "")


def underscored(header: Column) -> Column:
    """Replace spaces and hyphens with underscores and remove parentheses.

    ``Response Rate (Holiday Mode)`` becomes ``Response_Rate_Holiday_Mode``.
    """
    return F.translate(header, " -()", "__")


def capitalized(header: Column) -> Column:
    """``Est. commission`` becomes ``Est_Commission``; ``CTR`` keeps its capitals."""
    words = F.transform(
        _split_on_whitespace(F.replace(header, F.lit("."))),
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(words, "_")


def id_sort_keys(identifier: Column) -> list[Column]:
    """Return sort keys that order numeric IDs by value, then other IDs lexicographically, then nulls."""
    is_numeric = identifier.rlike(r"\A\d{1,38}\z")
    return [
        F.when(is_numeric, 0).when(identifier.isNotNull(), 1).otherwise(2),
        F.when(is_numeric, F.lpad(identifier, 38, "0")).otherwise(identifier),
    ]
