"""Tests for block-based exact deduplication against grouping directly by text."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sellerlake.llm import exact_dedup
from sellerlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            yield doc_id, min(members)[2], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def test_groups_duplicates_across_multiple_block_levels(spark, any_scale):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé \n", [6, 1, 1, 1], k=rng.randrange(12)))
        for _ in range(300)
    ]
    rows = list(enumerate(texts + ["abcdef", "defabc", "abcabc", "abc", "a bc"]))
    assert_rows(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=3).drop(
            "text_hash"
        ),
        brute_force_exact_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT.replace(" ", "\r\n")),
        (2, LONG_TEXT[:-1] + "!"),
    ]
    assert_rows(
        find_exact_duplicates(make_documents(spark, rows)).drop("text_hash"),
        brute_force_exact_dedup(rows),
    )


def test_hash_collisions_do_not_affect_grouping(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    rows = list(enumerate(["ab cd", "abcd", "abdc", "ab", "cd"]))
    assert_rows(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2).drop(
            "text_hash"
        ),
        brute_force_exact_dedup(rows),
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    documents_df = make_documents(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (3, "c"),
            (3, "c"),
            (3, "d"),
            (None, "e"),
            (None, "ab"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "a  b"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    landing_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        exact_dedup.exact_duplicates(spark, landing_dir),
        landing_dir,
        exact_dedup.EXACT_DUPLICATES_SQL,
    )
