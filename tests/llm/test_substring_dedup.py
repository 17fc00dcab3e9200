"""Tests that substring deduplication finds injected passages and leaves no long cross-document duplicates."""

import random

import pytest

from sellerlake.llm.chaining import GAP_COST, Match, chain_matches
from sellerlake.llm.substring_dedup import (
    remove_passages,
    find_duplicate_passages,
    repeated_passages,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
)
from tests.support.compare import query_landing, collect_sorted_rows


def find_remaining_duplicates(rows, passages):
    """Yield the document ID for each remaining 50-gram that also remains in an earlier document."""
    removed_positions = {
        (doc_id, position)
        for doc_id, start, end in passages
        for position in range(start, end)
    }
    first_doc_by_hash = {}
    for doc_id, text in sorted(rows):
        words = [
            None if (doc_id, position) in removed_positions else word
            for position, word in enumerate(text.encode().lower().split())
        ]
        ngrams = (tuple(words[start : start + 50]) for start in range(len(words) - 49))
        yield from (
            doc_id
            for ngram in ngrams
            if None not in ngram
            and first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id
        )


def test_removes_exact_and_edited_passages_from_later_documents(spark, any_scale):
    passage = generate_text(1, 90)
    words = generate_text(1, 90).split()
    variants = {
        1: passage,
        2: passage.upper().replace(" ", "\n"),
        3: replace_words(passage, 25, 60),
        4: " ".join(words[:30] + ["new"] * 9 + words[30:60] + words[63:]),
        5: " ".join(words[20:70]),
        6: " ".join(words[20:69]),
        7: " ".join(reversed(words)),
    }
    documents_df = make_documents(
        spark,
        [
            (n, f"{generate_text(10 + n, n)} {text} {generate_text(20 + n, 20)}")
            for n, text in variants.items()
        ],
    )
    passages_df = find_duplicate_passages(documents_df)
    assert collect_sorted_rows(
        passages_df, "doc_id", "start", "end", "source_id", "source_start", "source_end"
    ) == [
        (2, 2, 92, 1, 1, 91),
        (3, 3, 93, 1, 1, 91),
        (4, 4, 100, 1, 1, 91),
        (5, 5, 55, 1, 21, 71),
    ]
    result = {
        row.doc_id: row for row in remove_passages(documents_df, passages_df).collect()
    }
    assert result[3].text == f"{generate_text(13, 3)} {generate_text(23, 20)}"
    assert [(result[n].n_cut_words, result[n].has_repeats) for n in (1, 2, 6)] == [
        (0, True),
        (90, True),
        (0, False),
    ]


def test_finds_passage_despite_partial_matches_in_earlier_documents(spark):
    words = generate_text(1, 70).split()
    fragment_rows = [
        (start, f"{generate_text(start + 2, 30)} {' '.join(words[start : start + 30])}")
        for start in range(0, 45, 5)
    ]
    rows = fragment_rows + [
        (doc_id, f"{generate_text(doc_id, 10)} {' '.join(words)}")
        for doc_id in (100, 101)
    ]
    assert collect_sorted_rows(
        find_duplicate_passages(make_documents(spark, rows)),
        "doc_id",
        "source_id",
        "start",
        "end",
    ) == [(101, 100, 10, 80)]


def test_removed_passage_can_be_source_of_later_match(spark, any_scale):
    words = generate_text(1, 90).split()
    excerpts = {1: words[:60], 2: words, 3: words[12:63]}
    documents_df = make_documents(
        spark,
        [
            (n, f"{generate_text(10 + n, 10)} {' '.join(excerpt)}")
            for n, excerpt in excerpts.items()
        ],
    )
    assert collect_sorted_rows(
        find_duplicate_passages(documents_df), "doc_id", "source_id", "start", "end"
    ) == [(2, 1, 10, 70), (3, 2, 10, 61)]


def test_passages_exactly_cover_ngrams_seen_in_earlier_documents(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words, start = generate_text(1000 + doc_id % 40, 220).split(), rng.randrange(
            150
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7)} {' '.join(words[start : start + rng.randint(40, 110)])}",
            )
        )
    passages = collect_sorted_rows(
        find_duplicate_passages(make_documents(spark, rows)), "doc_id", "start", "end"
    )
    first_doc_by_ngram = {}
    duplicate_positions = set()
    for doc_id, text in rows:
        words = text.split()
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                duplicate_positions.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    assert {
        (doc_id, position)
        for doc_id, start, end in passages
        for position in range(start, end)
    } == duplicate_positions


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1000, replace_words(LONG_TEXT, 30_000)),
        (1, generate_text(905, 60)),
        (2, generate_text(906, 70)),
        (3, generate_text(908, 70)),
    ]
    documents_df = make_documents(spark, rows)
    result_df = remove_passages(documents_df, find_duplicate_passages(documents_df))
    assert collect_sorted_rows(
        result_df.filter("n_cut_words > 0"), "doc_id", "n_cut_words"
    ) == [(905, 60), (905, 60), (1000, 60_000)]
    unchanged_rows = {
        (doc_id, text or "") for doc_id, text in rows if doc_id not in (905, 1000)
    }
    assert (
        set(collect_sorted_rows(result_df.filter("n_cut_words = 0"), "doc_id", "text"))
        == unchanged_rows
    )


def test_handles_empty_input(spark):
    documents_df = make_documents(spark, [])
    assert remove_passages(
        documents_df, find_duplicate_passages(documents_df)
    ).isEmpty()


def test_query_finds_all_long_duplicates_with_valid_sources(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    texts = dict(
        query_landing(landing_dir, "SELECT doc_id, text FROM documents").fetchall()
    )
    passages = (
        repeated_passages(spark, str(landing_dir))
        .selectExpr("doc_id", "inline(passages)")
        .collect()
    )
    assert any(find_remaining_duplicates(texts.items(), []))
    assert not list(
        find_remaining_duplicates(texts.items(), [row[:3] for row in passages])
    )
    for row in passages:
        source_words = set(
            texts[row.source_id].lower().split()[row.source_start : row.source_end]
        )
        shared_word_count = sum(
            word in source_words
            for word in texts[row.doc_id].lower().split()[row.start : row.end]
        )
        assert shared_word_count >= row.matches >= max(50, 0.6 * (row.end - row.start))


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_highest_score(seed):
    rng = random.Random(seed)
    matches = [
        Match(x, rng.randrange(900), rng.randrange(10))
        for x in sorted(rng.sample(range(0, 900, 10), 30))
    ]

    def score_transition(prev, curr):
        return (
            curr.reach
            + 8
            - GAP_COST * (curr.x - prev.x + curr.y - prev.y - 2 * prev.reach)
        )

    best_scores = {}
    for match in matches:
        best_scores[match] = max(
            [
                match.reach + 8,
                *(
                    best_scores[prev] + score_transition(prev, match)
                    for prev in best_scores
                    if prev.y + prev.reach < match.y
                ),
            ]
        )
    chain = next(chain_matches(matches, 8))
    assert chain[0].reach + 8 + sum(
        map(score_transition, chain, chain[1:])
    ) == pytest.approx(max(best_scores.values()))
