"""Small test corpora. All texts, insults and personal data in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import create_small_df

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "text_hash",
    "kept",
    "score",
    "words",
    "kind",
    "start",
    "name",
    "source_id",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no word trigrams."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfglmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: str = "x") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"{tag}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, adding a null column and columns with conflicting names."""
    df = create_small_df(spark, "doc_id long, text string", rows).coalesce(2)
    return df.select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        *(F.lit(7).alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


LONG_TEXT = generate_text(99, 60_000)
# Null, empty, blank and very long texts, a duplicate row, an ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, LONG_TEXT),
    (905, generate_text(905, 80)),
    (905, generate_text(905, 80)),
    (906, generate_text(906, 70)),
    (906, generate_text(907, 70)),
    (None, generate_text(908, 70)),
    (None, None),
    (-(2**63), "naïve İstanbul ΟΔΟΣ 漢字 🙂 \x00 end"),
]
