"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from sellerlake.llm.boosting import BoostedTrees, find_min_cost_threshold
from sellerlake.llm.pii import find_pii, fit_span_model, personal_data, redact
from sellerlake.llm.pii_examples import generate_example_sentences
from sellerlake.operators.rows import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_rows, query_landing, collect_sorted_rows


def is_card(value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def expected_base_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def select_base_spans(pii_df):
    return pii_df.selectExpr(
        "doc_id",
        "transform(filter(spans, s -> s.is_base), s -> concat_ws(':', s.kind, s.start, s.end))",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_example_sentences(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"..  @+-_(a0🙂\n",
        "a@b.c",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "0007",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "x@y.z"),
        (None, "x@y.z"),
        (0, "é x@y.z"),
    ]
    pii_df = find_pii(make_documents(spark, rows), model)
    assert_rows(
        select_base_spans(pii_df),
        [(doc_id, expected_base_spans(text)) for doc_id, text in rows],
    )


def test_scans_long_repetitive_text_in_linear_time(spark, model):
    texts = [
        "a" * 300_000 + " @1",
        "1" * 300_000,
        "1-" * 150_000,
        "x@y" + ".z" * 150_000,
    ]
    texts += ["+1" + " " * 300_000, "a@b.c " * 20_000]
    span_rows = collect_sorted_rows(
        select_base_spans(find_pii(make_documents(spark, enumerate(texts)), model))
    )
    assert [len(spans) for _, spans in span_rows] == [0, 0, 0, 1, 0, 20_000]


def test_redaction_depends_on_context(spark, model):
    cases = {
        "ring my cell at 415 555 0134 or (212) 555-0199": "ring my cell at <TELEPHONE> or <TELEPHONE>",
        "Née? She was born 03/04/1988, ssn 078-05-1120.": "Née? She was born <BIRTHDATE>, ssn <IDENTITY>.",
        "x@y.example or jo [at] example [dot] org": "<EMAIL> or <MAILBOX>",
        "api_key: 'Zx81kLmm20Qpa77rTT0' from 2001:db8::8a2e:370:7334": "api_key: '<SECRET>' from <HOST>",
        "visa 4111 1111 1111 1112 and 4111 1111 1111 1111": "visa <ACCOUNT> and <CARD>",
        "+49 10.20.30.40 ends": "<PHONE> ends",
    }
    non_pii_texts = [
        "order 4155550134 shipped 2024-03-01 at 12:30:45",
        "commit " + "04dbebab91" * 4,
        "it is 4111111111111112",
        None,
    ]
    cases |= zip(non_pii_texts, non_pii_texts)
    documents_df = make_documents(spark, enumerate(cases))
    redacted_df = redact(documents_df, find_pii(documents_df, model))
    assert redacted_df.columns == documents_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_handles_empty_input(spark, model):
    assert find_pii(make_documents(spark, []), model).isEmpty()


def test_boosted_trees_learn_interaction_and_match_sql_scores(spark):
    features = np.random.default_rng(1).integers(10, size=(900, 2)).astype(float)
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    trees = BoostedTrees.fit(["a", "b"], features[:700], labels[:700])
    scores = trees.predict(features[700:])
    assert ((scores > 0.5) == labels[700:]).all()
    assert_rows(
        create_small_df(spark, "a double, b double", features[700:].tolist()).select(
            trees.column()
        ),
        zip(scores.tolist()),
    )


def test_selects_threshold_from_held_out_scores():
    scores = np.array([0.1, 0.5, 0.6, 0.8])
    assert find_min_cost_threshold(scores, scores > 0.75, miss_cost=2) == pytest.approx(
        0.7
    )


def test_query_hashes_and_counts_base_spans(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    texts = dict(
        query_landing(landing_dir, "SELECT doc_id, text FROM documents").fetchall()
    )
    result = personal_data(spark, str(landing_dir)).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = expected_base_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.spans.startswith(",".join(spans))
        assert row.spans.count("secret") == texts[row.doc_id].lower().count('token = "')
