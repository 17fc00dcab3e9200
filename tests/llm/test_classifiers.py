"""Tests for the toxicity and quality classifiers: grammar rules, gradients and held-out accuracy."""

import zlib

import numpy as np
import pytest

from sellerlake.llm import quality, toxicity
from sellerlake.llm.attention import GatedAttention
from sellerlake.operators.rows import create_small_df
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support.compare import query_landing, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_toxicity_score_depends_on_clause_structure(spark):
    # Synthetic abusive examples, paired with benign uses of the same words.
    cases = {
        "You are an idiot.": True,
        "You are not an idiot.": False,
        "She said you are an idiot.": False,
        'The note read "you are an idiot".': False,
        "I'm not sorry. You’re such MORONS!": True,
        "Take out the trash.": False,
        "I will kill you.": True,
        "I will never hurt you.": False,
        "You will kill the process.": False,
        "Je vais te tuer.": True,
        f"{LONG_TEXT}. Kill yourself": True,
    }
    scored = toxicity.score_toxicity(make_documents(spark, enumerate(cases)))
    assert collect_sorted_rows(scored.selectExpr("doc_id", "score >= 0.5")) == list(
        enumerate(cases.values())
    )
    assert collect_sorted_rows(
        scored.filter("doc_id = 4").selectExpr("inline(clauses)"), "start", "end"
    ) == [(14, 34)]


def test_clean_text_does_not_dilute_an_abusive_passage(spark):
    # Synthetic abuse: a short paragraph, a longer passage, and the same insults far apart in one clause.
    short = "What a stupid plan. Only a moron likes such trash."
    longer = f" {generate_text(1, 60)} ".join(["idiot"] * 6)
    scattered = f" {generate_text(2, 5000)} ".join(["stupid", "moron", "trash"])
    padded = [
        f"{LONG_TEXT}\n\n{text}\n\n{generate_text(3, 9000)} trash"
        for text in (short, longer)
    ]
    texts = [short, longer, *padded, scattered]
    scored = toxicity.score_toxicity(make_documents(spark, enumerate(texts)))
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert scores[2:4] == pytest.approx(scores[:2])
    assert collect_sorted_rows(
        toxicity.drop_toxic(make_documents(spark, enumerate(texts))), "doc_id"
    ) == [(4,)]


def test_lexicon_learns_insults_from_training_labels_only(spark):
    def make_text(doc_id):
        stem = "wexq" if is_held_out(doc_id) else "qwyx"
        return generate_text(doc_id, 60) + (
            f" {stem}{doc_id} and {stem}y" if doc_id % 4 == 0 else ""
        )

    documents = make_documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)]
    )
    labels = create_small_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)],
    )
    flagged = toxicity.score_toxicity(
        documents, toxicity.fit_lexicon(documents, labels)
    ).filter("score >= 0.5")
    assert collect_sorted_rows(flagged, "doc_id") == [
        (doc_id,) for doc_id in range(0, 200, 4) if not is_held_out(doc_id)
    ]


def test_lexicon_learns_benign_word_with_insult_prefix(spark):
    endings = [". You scumbag.", ". You scumble the paint.", ""]
    documents = make_documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40) + endings[doc_id % 3])
            for doc_id in range(90)
        ],
    )
    labels = create_small_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(90)],
    )
    lexicon = toxicity.fit_lexicon(documents, labels)
    assert lexicon["scumble"] == 0 < lexicon["scum*"]
    scored = toxicity.score_toxicity(
        make_documents(spark, enumerate(["You scumbags!", "You scumble it."])), lexicon
    )
    assert collect_sorted_rows(
        scored.selectExpr("doc_id", "score >= 0.5", "size(clauses)")
    ) == [(0, True, 1), (1, False, 0)]


def test_attention_locates_low_quality_passage(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 320).split()
        if doc_id % 3 == 0:
            words[32 * (doc_id % 10) : 32 * (doc_id % 10 + 1)] = ["BUY!!", "$$$"] * 16
        return " ".join(words)

    documents = make_documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(150)]
    )
    # Held-out labels are deliberately flipped and must not affect training.
    labels = create_small_df(
        spark,
        LABELS_SCHEMA,
        [(n, int((n % 3 != 0) != is_held_out(n)), 0) for n in range(150)],
    )
    for row in quality.score_quality(
        documents, quality.fit_quality(documents, labels)
    ).collect():
        assert (
            row.score > 0.9
            if row.doc_id % 3
            else (row.score < 0.1 and row.focus_word == 32 * (row.doc_id % 10))
        )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention(3)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)
    passages = rng.normal(size=(9, 3))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.predict(passages, sizes)[0])).mean()

    for name, gradient in network.gradients(passages, sizes, labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (toxicity.fit_lexicon, toxicity.score_toxicity),
        (quality.fit_quality, quality.score_quality),
    ],
)
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_labels(spark, fit, score, rows):
    labels = [
        (doc_id, label, label)
        for doc_id, _ in rows
        for label in (None, 0, (doc_id or 0) % 2)
    ]
    documents = make_documents(spark, rows)
    scores = collect_sorted_rows(
        score(documents, fit(documents, create_small_df(spark, LABELS_SCHEMA, labels))),
        "score",
    )
    assert len(scores) == len(rows) and all(0 <= value <= 1 for (value,) in scores)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [
        (toxicity.toxicity_scores, "toxic", 0.9),
        (quality.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_accuracy_in_both_classes(spark, data_dir, job, label, least):
    folder = data_dir / "sf0.1"
    true_labels = dict(
        query_landing(folder, f"SELECT doc_id, {label} FROM labels").fetchall()
    )
    rows = job(spark, str(folder)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    for class_label in (0, 1):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predicted.count(class_label) >= least * len(predicted) > 0
