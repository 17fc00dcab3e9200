"""Tests for array-based BPE token counting against the SentencePiece library."""

import random

import pytest
import sentencepiece

from sellerlake.llm.corpus import resolve_tokenizer_path
from sellerlake.llm.token_counts import (
    MODEL_FILE,
    OVERLAP_SYMBOLS,
    WINDOW_SYMBOLS,
    count_tokens,
    token_counts,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_rows, query_landing


@pytest.fixture(scope="module")
def counted():
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(MODEL_FILE)
    )
    return lambda rows: [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


def test_counts_match_sentencepiece_on_edge_cases(spark, counted):
    rng = random.Random(1)
    fragments = [
        *"aaeinst=-.;01 \t\r\n▁é漢字𝔘🙂́�",
        "  ",
        " " * 17,
        "the",
        "ing",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    texts += [
        character * length
        for character in " a=漢"
        for length in (*range(1, 300), 100_000)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_rows(
        count_tokens(make_documents(spark, rows), resolve_tokenizer_path(MODEL_FILE)),
        counted(rows),
    )


@pytest.mark.parametrize(
    ("window", "overlap"), [(WINDOW_SYMBOLS, OVERLAP_SYMBOLS), (12, 2)]
)
def test_counts_are_exact_for_pre_tokens_spanning_windows(
    spark, counted, monkeypatch, window, overlap
):
    monkeypatch.setattr("sellerlake.llm.token_counts.WINDOW_SYMBOLS", window)
    monkeypatch.setattr("sellerlake.llm.token_counts.OVERLAP_SYMBOLS", overlap)
    rng = random.Random(2)
    alphabets = [
        "acgt",
        "ab",
        "-=*",
        "漢字𝔘é",
        ["inter", "nation", "al", "ization"],
        ["-" * 37, "=" * 50, "a" * 9],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 400)))
        for alphabet in alphabets
        for _ in range(10)
    ]
    texts += [
        " " * num_spaces + suffix
        for num_spaces in (127, 128, 129, 500)
        for suffix in ("", "the", "ab" * 200)
    ]
    rows = list(enumerate(texts))
    assert_rows(
        count_tokens(make_documents(spark, rows), resolve_tokenizer_path(MODEL_FILE)),
        counted(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a" * 300)]])
def test_handles_batches_with_nothing_to_merge(spark, counted, rows):
    assert_rows(
        count_tokens(make_documents(spark, rows), resolve_tokenizer_path(MODEL_FILE)),
        counted(rows),
    )


def test_query_flags_documents_exceeding_context_length(spark, counted, data_dir):
    landing_dir = data_dir / "sf0.01"
    expected = counted(
        query_landing(landing_dir, "SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows(
        token_counts(spark, str(landing_dir)),
        [(*row, row[2] > 4096) for row in expected],
    )
