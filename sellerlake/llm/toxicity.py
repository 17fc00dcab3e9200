"""Toxicity scores from a weighted finite-state grammar whose lexicon is learned from labels.

The grammar weights each clause by its structure: who is addressed, and whether it is negated or
reported speech. The lexicon weights the insult or threat in it. A document's score is the logistic
function of the sum over its clauses.

Untargeted insults are scored by density: they have full weight within 100 words, and in a longer
passage are divided by sqrt(word count / 100). Each document uses its highest-scoring passage, of
any length, so clean text around a passage never lowers the score.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.batches import map_rows
from sellerlake.llm.toxicity_grammar import (
    ABUSE,
    HARM_VERBS,
    KNOWN_INSULTS,
    STEM_LENGTHS,
    ClauseMatcher,
    build_clause_grammar,
    get_term_variants,
    tokenize,
)
from sellerlake.storage import cached, checkpoint

THRESHOLD = 0.5
TRAINING_DOCUMENTS = 10_000
MAX_CANDIDATE_TERMS = 1000
# Without labels, one targeted insult or one threat makes a text toxic, but one untargeted insult does not.
DEFAULT_LEXICON = dict.fromkeys(KNOWN_INSULTS, 1.3) | dict.fromkeys(HARM_VERBS, 5.0)

_DOCUMENTS_PER_BATCH = 200
_CLEAN_LOG_ODDS = -3.0
# Untargeted insults get a length penalty in passages longer than this.
_SHORT_PASSAGE_WORDS = 100
_WEIGHT_GRID = (0.0, 1.0, 1.7, 2.5, 3.5, 4.5, 6.0, 8.0)
# The log-likelihood gain required to add a term, and the L2 penalty on deviation from the prior weights.
_NEW_TERM_PENALTY = 4.0
_WEIGHT_PENALTY = 0.01


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon fitted on the labels that are not held out."""
    documents, labels = (
        corpus.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(documents, fit_lexicon(documents, labels))
    return scored_df.select(
        "doc_id", corpus.held_out().alias("held_out"), "score", predicted
    )


def score_toxicity(
    documents: DataFrame, lexicon: Mapping[str, float] = DEFAULT_LEXICON
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, a ``score`` from 0 to 1 and the matched ``clauses`` for each input row.

    Each clause has ``start`` and ``end`` code point offsets and a ``weight``. Text with no matches,
    including null or empty text, scores 0.047. Rows with null or duplicate ids are preserved, and long
    text is never truncated. A word with weight 0 in ``lexicon`` is benign even if it matches a stem.
    Untargeted insults count only in the most toxic passage, and are listed with weight 0 elsewhere.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (build_clause_grammar(), dict(lexicon))
    )

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        grammar, weights = model_bc.value
        matcher = ClauseMatcher(
            grammar, weights, (word for word, weight in weights.items() if not weight)
        )
        for doc_id, text, text_hash in rows:
            clause_weights: Counter = Counter()
            for span, term, strength in _iter_term_matches(matcher, text, weights):
                clause_weights[span] += weights.get(term, 0.0) * strength
            probability = 1 / (1 + math.exp(-_CLEAN_LOG_ODDS - clause_weights.total()))
            yield doc_id, text_hash, probability, [
                (*span, weight) for span, weight in clause_weights.items()
            ]

    schema = "doc_id long, text_hash long, score double, clauses array<struct<start: int, end: int, weight: double>>"
    return map_rows(corpus.select_texts(documents), score_rows, schema)


def drop_toxic(
    documents: DataFrame, lexicon: Mapping[str, float] = DEFAULT_LEXICON
) -> DataFrame:
    """Filter out documents that score 0.5 or more, preserving all columns."""
    return corpus.drop_rejected(
        documents,
        score_toxicity(documents, lexicon).filter(F.col("score") >= THRESHOLD),
    )


def fit_lexicon(
    documents: DataFrame, labels: DataFrame, sample_size: int = TRAINING_DOCUMENTS
) -> dict[str, float]:
    """Fit known term weights and learn new words, stems and exceptions from ``labels`` ``(doc_id, toxic)``.

    Trains on at most ``sample_size`` labelled documents, excluding the held-out set. Returns the
    default lexicon if there are none.
    """
    sample_df = checkpoint(
        corpus.sample_training_documents(documents, labels, "toxic", sample_size)
    )
    with cached(_count_document_frequencies(sample_df)) as counts_df:
        terms = list(
            dict.fromkeys([*DEFAULT_LEXICON, *_select_candidate_terms(counts_df)])
        )
        benign_words = _find_benign_words(counts_df, terms)
    grammar_bc = documents.sparkSession.sparkContext.broadcast(build_clause_grammar())

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        matcher = ClauseMatcher(grammar_bc.value, terms, benign_words)
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}
        # Weights are not fitted yet, so the most toxic passage is chosen by term density.
        uniform_weights = dict.fromkeys(terms, 1.0)
        for doc_id, label, text in rows:
            strengths: Counter = Counter()
            for _, term, strength in _iter_term_matches(matcher, text, uniform_weights):
                strengths[term_to_id[term]] += strength
            yield from ((doc_id, label, *entry) for entry in strengths.items())

    # At most one row for each sampled document and term.
    features_df = map_rows(
        sample_df.select("doc_id", "label", "text"),
        extract_features,
        "doc_id long, label int, term int, strength double",
    )
    feature_table = features_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )
    prior = np.array([DEFAULT_LEXICON.get(term, 0.0) for term in terms])
    weights = _fit_weights(
        *(column.to_numpy() for column in feature_table.columns), prior
    )
    lexicon = {term: float(weight) for term, weight in zip(terms, weights) if weight}
    return lexicon | {
        word: 0.0 for word in benign_words if lexicon.keys() & get_term_variants(word)
    }


def _iter_term_matches(
    matcher: ClauseMatcher, text: str, weights: Mapping[str, float]
) -> Iterator[tuple[tuple[int, int], str, float]]:
    """Yield the clause span, term and term weight multiplier for each match."""
    matches = list(matcher.matches(text))
    untargeted: Counter = Counter()
    for _, position, terms, kind, weight in matches:
        if kind == ABUSE:
            untargeted[position] += weight * sum(
                weights.get(term, 0.0) for term in terms
            )
    first, last = (
        _find_most_toxic_passage(
            np.array(list(untargeted)), np.array(list(untargeted.values()))
        )
        if untargeted
        else (0, 0)
    )
    scale = 1 / float(_length_penalty(last - first + 1))
    for span, position, terms, kind, weight in matches:
        strength = (
            weight * scale * (first <= position <= last) if kind == ABUSE else weight
        )
        yield from ((span, term, strength) for term in terms)


def _find_most_toxic_passage(
    positions: np.ndarray, weights: np.ndarray
) -> tuple[int, int]:
    """Return the inclusive range of the ascending ``positions`` with the highest length-penalised weight sum."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    best_passage = (-math.inf, 0, 0)
    for i, first in enumerate(positions.tolist()):
        scores = (prefix_sums[i + 1 :] - prefix_sums[i]) / _length_penalty(
            positions[i:] - first + 1
        )
        best_idx = scores.argmax()
        if scores[best_idx] > best_passage[0]:
            best_passage = scores[best_idx], first, int(positions[i + best_idx])
    return best_passage[1:]


def _length_penalty(n_words: np.ndarray | int) -> np.ndarray:
    return np.sqrt(np.maximum(n_words / _SHORT_PASSAGE_WORDS, 1))


def _count_document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` documents for each word or stem that occurs in more than one document."""

    def count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in itertools.batched(rows, _DOCUMENTS_PER_BATCH):
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for label, text in batch:
                counts[label].update(
                    {
                        term
                        for word in set(tokenize(text))
                        for term in get_term_variants(word)
                    }
                )
            yield from (
                (term, counts[0][term], counts[1][term])
                for term in counts[0].keys() | counts[1].keys()
            )

    counts_df = map_rows(
        sample_df.select("label", "text"),
        count_terms,
        "term string, clean int, toxic int",
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    return totals_df.filter("clean + toxic > 1")


def _select_candidate_terms(counts_df: DataFrame) -> list[str]:
    """Return the words and stems most strongly associated with toxic documents."""
    association_score = F.expr("toxic * pow(toxic / (toxic + clean + 1), 2)")
    return _get_top_terms(
        counts_df.filter("toxic > 1 AND 2 * toxic > clean"), association_score
    )


def _find_benign_words(counts_df: DataFrame, terms: list[str]) -> list[str]:
    """Return words that match an insult stem but occur mostly in clean documents, such as "scumble"."""
    word = F.col("term")
    stems = F.array(
        *(F.concat(F.left(word, F.lit(length)), F.lit("*")) for length in STEM_LENGTHS)
    )
    matches_df = counts_df.filter(
        ~word.endswith("*")
        & ~word.isin(terms)
        & F.exists(stems, lambda stem: stem.isin(terms))
    )
    return _get_top_terms(matches_df.filter("clean > 3 * (toxic + 1)"), F.col("clean"))


def _get_top_terms(counts_df: DataFrame, score: Column) -> list[str]:
    return [
        row.term
        for row in counts_df.orderBy(score.desc(), "term")
        .limit(MAX_CANDIDATE_TERMS)
        .collect()
    ]


def _fit_weights(
    doc_ids: np.ndarray,
    labels: np.ndarray,
    term_ids: np.ndarray,
    strengths: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit a sparse logistic regression by greedy coordinate descent.

    A word that only co-occurs with insults adds no gain once they are weighted, so it is not selected.
    """
    _, doc_indices = np.unique(doc_ids, return_inverse=True)
    signs, weights = 1.0 - 2 * labels, prior.copy()

    def objective(candidate_weights: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        losses = np.logaddexp(
            0, signs * (log_odds + (candidate_weights - weights)[term_ids] * strengths)
        )
        penalty = _WEIGHT_PENALTY * (
            candidate_weights - prior
        ) ** 2 + _NEW_TERM_PENALTY * ((candidate_weights > 0) & (prior == 0))
        return np.bincount(term_ids, losses, len(prior)) + penalty

    while True:
        log_odds = (
            _CLEAN_LOG_ODDS
            + np.bincount(doc_indices, weights[term_ids] * strengths)[doc_indices]
        )
        gains = objective(weights, log_odds) - [
            objective(np.full(len(prior), weight), log_odds) for weight in _WEIGHT_GRID
        ]
        if gains.max() < 0.01:
            return weights
        grid_idx, term_id = np.unravel_index(gains.argmax(), gains.shape)
        weights[term_id] = _WEIGHT_GRID[grid_idx]
