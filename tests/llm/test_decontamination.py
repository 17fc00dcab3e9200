"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from sellerlake.llm import decontamination
from sellerlake.llm.decontamination import find_contamination
from sellerlake.operators.rows import create_small_df
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_leaks(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), sorted(hit_positions), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def run_find_leaks(spark, rows, items):
    benchmark_df = create_small_df(spark, "item_id long, text string", items)
    return find_contamination(make_documents(spark, rows), benchmark_df).drop(
        "text_hash"
    )


def test_finds_all_shared_ngrams(spark, any_scale):
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, random_text(num_words))
        for item_id, num_words in enumerate([10, 11, 25, 9, 7, 40, 6, 12, 10, 13, 30])
    ]
    items += [
        (20, "ΟΔΟΣ 漢字"),
        (21, "οδος"),
        (22, None),
        (23, "?!"),
        (None, generate_text(908, 12)),
        (24, LONG_TEXT[-200:]),
    ]
    items += [
        (25, generate_text(905, 10)),
        (25, generate_text(905, 10)),
        (26, generate_text(907, 15)),
        (27, "END"),
    ]
    rows = [
        (doc_id, random_text(rng.randrange(60))) for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    assert_rows(run_find_leaks(spark, rows, items), brute_force_leaks(rows, items))


def test_nine_word_overlap_is_not_flagged(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        (
            count,
            f"{generate_text(2, 5)} {' '.join(item_words[7 : 7 + count]).upper()}! {generate_text(3, 5)}",
        )
        for count in (9, 10)
    ]
    assert collect_sorted_rows(
        run_find_leaks(spark, rows, [(1, " ".join(item_words))]), "doc_id", "hit_words"
    ) == [(9, []), (10, [*range(5, 15)])]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(spark, rows, items):
    assert_rows(run_find_leaks(spark, rows, items), brute_force_leaks(rows, items))


def test_query_matches_reference_sql(spark, data_dir):
    landing_dir = str(data_dir / "sf0.01")
    result_df = decontamination.benchmark_contamination(spark, landing_dir)
    assert_matches_sql(
        result_df, landing_dir, decontamination.BENCHMARK_CONTAMINATION_SQL
    )
