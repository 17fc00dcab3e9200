"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, and only whole documents have labels. The network learns which
passages determine the label, so a low-quality passage affects the score even if the rest of the text
is clean. The passage features are structural rather than lexical, so they transfer across languages.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.attention import GatedAttention
from sellerlake.llm.batches import map_rows
from sellerlake.llm.hashing import hash_ngrams, hash_words

THRESHOLD = 0.3
PASSAGE_WORDS = 32
TRAINING_DOCUMENTS = 8000
TRAINING_PASSAGES_PER_DOCUMENT = 128

# Classes for the byte histogram, whitespace first. All other bytes, such as non-ASCII, share one extra class.
_BYTE_CLASSES = (
    " \t\x0b\x0c",
    "\r\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "|",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_N_FEATURES = _N_BYTE_CLASSES + 8


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the labels that are not held out, then score the quality of every document."""
    documents, labels = (
        corpus.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id", corpus.held_out().alias("held_out"), "score", predicted
    )


def score_quality(documents: DataFrame, network: GatedAttention) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``score`` from 0 to 1 for each input row; higher is better.

    ``focus_word`` is the word offset of the passage with the highest attention, the earliest on ties.
    Every passage is encoded, regardless of text length. A null or empty text is treated as a single
    empty passage. Rows with null or duplicate ids are preserved.
    """

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            features, passage_starts = extract_passage_features(text)
            scores, attention = network.predict(features, np.array([len(features)]))
            yield doc_id, text_hash, float(scores[0]), int(
                passage_starts[attention.argmax()]
            )

    texts = corpus.select_texts(documents).select(
        *corpus.ROW_KEY, F.col("text").cast("binary")
    )
    return map_rows(
        texts, score_rows, "doc_id long, text_hash long, score double, focus_word long"
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = TRAINING_DOCUMENTS,
    sample_passages: int = TRAINING_PASSAGES_PER_DOCUMENT,
) -> GatedAttention:
    """Train the network on ``labels`` ``(doc_id, quality)``. With no labels, every document scores 0.5.

    The training sample has at most ``sample_size`` documents, none of them held out. Each contributes
    at most ``sample_passages`` passages, evenly spaced over its whole text.
    """

    def extract_bags(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, label, text in rows:
            features, _ = extract_passage_features(text)
            indices = (
                np.linspace(0, len(features) - 1, min(len(features), sample_passages))
                .round()
                .astype(int)
            )
            yield doc_id, label, features[indices].tobytes()

    sample = corpus.sample_training_documents(documents, labels, "quality", sample_size)
    labeled_bags = map_rows(
        sample.select("doc_id", "label", F.col("text").cast("binary")),
        extract_bags,
        "doc_id long, label int, bag binary",
    )
    rows = sorted(labeled_bags.collect())
    network = GatedAttention(_N_FEATURES)
    bags = [np.frombuffer(row.bag, np.float32).reshape(-1, _N_FEATURES) for row in rows]
    network.fit(bags, np.array([row.label for row in rows]))
    return network


def extract_passage_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split the text evenly into passages and return their feature matrix and starting word offsets."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return np.zeros((1, _N_FEATURES), np.float32), np.zeros(1, int)
    byte_classes = _BYTE_TO_CLASS[np.frombuffer(text, np.uint8)]
    word_starts, word_ends = (
        np.flatnonzero(np.diff(byte_classes > 1, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    n_passages = -(-len(word_hashes) // PASSAGE_WORDS)
    bounds = np.arange(n_passages + 1) * len(word_hashes) // n_passages
    passage_starts = bounds[:-1]
    n_words = np.diff(bounds)

    n_bytes = np.diff(word_starts[passage_starts], append=len(text))
    bins = (
        np.repeat(np.arange(n_passages) * _N_BYTE_CLASSES, n_bytes)
        + byte_classes[word_starts[0] :]
    )
    byte_freqs = (
        np.bincount(bins, minlength=n_passages * _N_BYTE_CLASSES).reshape(
            n_passages, _N_BYTE_CLASSES
        )
        / n_bytes[:, None]
    )

    lengths = word_ends - word_starts
    word_features = np.zeros((7, len(word_hashes)), np.float32)
    word_features[:3] = np.log(lengths), lengths <= 3, lengths > 15
    word_features[3] = byte_classes[word_starts] == _BYTE_CLASSES.index(
        string.ascii_uppercase
    )
    word_features[4, 1:] = word_hashes[1:] == word_hashes[:-1]
    word_features[5, 2:] = word_hashes[2:] == word_hashes[:-2]
    word_features[6, 3:] = _is_repeated(hash_ngrams(word_hashes, 4))
    word_means = np.add.reduceat(word_features, passage_starts, axis=1) / n_words
    features = np.column_stack(
        [np.sqrt(byte_freqs), word_means.T, n_words / PASSAGE_WORDS]
    )
    return features.astype(np.float32), passage_starts


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
