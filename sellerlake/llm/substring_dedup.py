"""Deduplicate exact and near-duplicate passages across documents using collinear chaining.

Seeds are word n-grams sampled as minimizers. Each is joined to its first occurrence, so the number of
matches is linear, not quadratic, in the number of documents that contain a passage. The seeds that a
document shares with one source are chained, and the chains are aligned word by word.

A seed's first occurrence may contain only a fragment of the passage. As a fallback, wherever a run of
shared seeds spans a passage's length and no alignment covers it, every window of that length becomes
a seed too. These windows are matched against all runs of the same seeds, even in text that is itself removed.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.batches import map_rows, iter_prepared_pairs
from sellerlake.llm.chaining import align, chain_matches, merge_diagonal_seeds
from sellerlake.llm.hashing import hash_ngrams, hash_words
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import union_by_name
from sellerlake.storage import checkpoint, materialize_to_parquet

_MATCH_FORMAT = "<3i"
_PASSAGE_SCHEMA = (
    "source_id long, start int, end int, source_start int, source_end int, matches int"
)
_SEEDS_SCHEMA = (
    "doc_id long, text_hash long, n_words int, places array<int>, seeds array<long>"
)
_WINDOWS_SCHEMA = (
    "doc_id long, places array<int>, seeds array<long>, is_open array<boolean>"
)


@dataclass(frozen=True)
class SeedConfig:
    """Minimum matching words per passage (``passage_words``) and seed n-gram size (``seed_words``)."""

    passage_words: int = 50
    seed_words: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.seed_words <= self.passage_words // 2:
            raise ValueError(
                "A seed must have at least two words, and at most half of a passage's"
            )

    @property
    def spacing(self) -> int:
        """The maximum distance between consecutive seeds."""
        return self.passage_words // 4

    def minimizers(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the minimum hash in each sliding window of ``spacing`` n-grams."""
        hashes = hash_ngrams(word_hashes, self.seed_words)
        min_indices = sliding_window_view(hashes, self.spacing).argmin(axis=1)
        min_indices += np.arange(len(min_indices))
        positions = min_indices[np.diff(min_indices, prepend=-1) > 0]
        return positions.astype(np.int32), hashes[positions]

    def stretches(self, positions: Iterable[int]) -> list[tuple[int, int]]:
        """Return ``(start, end)`` word spans for runs of seed ``positions`` long enough to contain a passage."""
        padding = self.spacing - 1
        return [
            (max(first - padding, 0), last + padding + self.seed_words)
            for first, last in _cluster_positions(
                np.array(sorted(positions)), self.spacing
            )
            if last - first >= self.passage_words - self.seed_words - 2 * padding
        ]


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document after removing passages of 50 or more words that occur in an earlier document."""
    documents = corpus.read_table(spark, corpus_dir, "documents")
    return remove_passages(documents, find_duplicate_passages(documents))


def find_duplicate_passages(
    documents: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per passage that duplicates part of a document with a lower id.

    Columns are ``doc_id``, ``source_id``, the 0-based word offsets ``start`` to ``end`` and
    ``source_start`` to ``source_end`` (ends exclusive), and the matching word count ``matches``.
    Words are split on ASCII whitespace, with A-Z lowercased. The passages cover every run of
    ``passage_words`` words that also occurs in a document with a lower id, even if it is removed there.
    Passages may overlap. Duplicates within a single document are ignored.

    Texts are never truncated, and those shorter than a passage yield no results. Rows whose id is
    null or maps to multiple texts are not compared. Duplicate rows count once.
    """
    texts = corpus.select_texts(documents)
    with corpus.workspace(documents, "passages") as work_dir:
        seeds = corpus.filter_unambiguous_ids(
            materialize_to_parquet(_sample_seeds(texts, config), f"{work_dir}/seeds")
        )
        anchors = (
            _join_first_occurrence(seeds)
            .groupBy("source_id", "doc_id")
            .agg(F.collect_set(F.struct("x", "y")).alias("at"))
        )
        anchors = materialize_to_parquet(
            anchors.select("source_id", "doc_id", "at.x", "at.y"), f"{work_dir}/anchors"
        )
        chained = materialize_to_parquet(
            _chain_anchors(anchors.filter("doc_id != source_id"), config),
            f"{work_dir}/chains",
        )
        aligned = materialize_to_parquet(
            _align_chains(texts, chained, config), f"{work_dir}/aligned"
        )
        unresolved = materialize_to_parquet(
            _find_unresolved_spans(seeds, anchors, aligned, config), f"{work_dir}/open"
        )
        related_spans = _find_related_spans(anchors, unresolved, config)
        windows = materialize_to_parquet(
            _hash_windows(texts, related_spans, config), f"{work_dir}/windows"
        )
        return checkpoint(aligned.unionByName(_match_exact_windows(windows, config)))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove duplicate ``passages`` from each input row's ``text``, leaving them in their source documents.

    Also returns ``doc_id``, ``n_words``, ``n_cut_words``, and ``has_repeats``, which is true for
    sources as well. All other bytes are preserved. Null and fully duplicated texts become empty.
    """
    passage = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "matches"
    ).alias("passage")
    matched_docs = union_by_name(
        [
            passages.select("doc_id", passage),
            passages.select(F.col("source_id").alias("doc_id")),
        ]
    )
    lookup = Lookup(
        matched_docs.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("passage")).alias("passages")
        ),
        ["doc_id"],
    )

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans in rows:
            keep_mask = np.ones(len(text.split()), bool)
            for span in spans or ():
                keep_mask[span["start"] : span["end"]] = False
            if spans:
                indent, words = text[: len(text) - len(text.lstrip())], re.findall(
                    rb"\S+\s*", text
                )
                text = indent + b"".join(
                    word for word, keep in zip(words, keep_mask.tolist()) if keep
                )
            yield doc_id, len(keep_mask), int(
                (~keep_mask).sum()
            ), spans is not None, spans or [], text.decode()

    passages_type = lookup.rows.schema["passages"].dataType.simpleString()
    schema = f"doc_id long, n_words long, n_cut_words long, has_repeats boolean, passages {passages_type}, text string"
    joined = lookup.join(corpus.select_texts(documents), "left")
    return map_rows(
        joined.select("doc_id", F.col("text").cast("binary"), "passages"),
        remove_spans,
        schema,
    )


def _sample_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            word_hashes = hash_words(text)
            positions, seeds = (
                config.minimizers(word_hashes)
                if len(word_hashes) >= config.passage_words
                else ([], [])
            )
            yield doc_id, text_hash, len(word_hashes), positions, seeds

    return map_rows(
        texts.select(*corpus.ROW_KEY, F.col("text").cast("binary")),
        extract_seeds,
        _SEEDS_SCHEMA,
    )


def _join_first_occurrence(seeds: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each position ``x`` of a seed shared across documents to its first position ``y`` in ``source_id``.

    ``extra_cols`` names additional array columns, with one value per position, to pass through.
    """
    occurrences = seeds.select(
        "doc_id",
        F.inline(F.arrays_zip("seeds", "places", *extra_cols)).alias(
            "seed", "x", *extra_cols
        ),
    )
    first_occurrences = (
        occurrences.groupBy("seed")
        .agg(
            F.min(F.struct("doc_id", "x")).alias("first"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("group_size"),
        )
        .filter("first.doc_id != last")
        .selectExpr("seed", "first.doc_id AS source_id", "first.x AS y", "group_size")
    )
    return corpus.join_group_aggregates(occurrences, first_occurrences, "seed").select(
        "source_id", "doc_id", "x", "y", *extra_cols
    )


def _chain_anchors(anchors: DataFrame, config: SeedConfig) -> DataFrame:
    """Return the document pairs with chains long enough to align, with each chain packed as bytes."""

    def build_chains(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source_id, doc_id, xs, ys in rows:
            long_chains = [
                b"".join(struct.pack(_MATCH_FORMAT, *match) for match in chain)
                for chain in chain_matches(
                    merge_diagonal_seeds(zip(xs, ys), config.spacing), config.seed_words
                )
                if 3 * (chain[-1].x + chain[-1].reach + config.seed_words - chain[0].x)
                >= config.passage_words
            ]
            if long_chains:
                yield source_id, doc_id, long_chains

    return map_rows(
        anchors.filter(F.size("x") > 1),
        build_chains,
        "source_id long, doc_id long, chains array<binary>",
    )


def _align_chains(
    texts: DataFrame, chained: DataFrame, config: SeedConfig
) -> DataFrame:
    def align_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source_id, doc_id, chains, source, words in iter_prepared_pairs(
            rows, lambda text: text.lower().split()
        ):
            for chain in chains:
                for passage in align(
                    words,
                    source,
                    struct.iter_unpack(_MATCH_FORMAT, chain),
                    config.spacing,
                ):
                    if passage.matches >= config.passage_words:
                        yield doc_id, source_id, *passage

    return map_rows(
        corpus.colocate_pair_texts(texts, chained),
        align_pairs,
        f"doc_id long, {_PASSAGE_SCHEMA}",
    )


def _cluster_positions(
    positions: np.ndarray, max_gap: int
) -> Iterator[tuple[int, int]]:
    """Split sorted ``positions`` at gaps larger than ``max_gap`` and return each cluster's first and last position."""
    breaks = np.flatnonzero(np.diff(positions) > max_gap)
    return zip(
        positions[:1].tolist() + positions[breaks + 1].tolist(),
        positions[breaks].tolist() + positions[-1:].tolist(),
    )


def _find_unresolved_spans(
    seeds: DataFrame, anchors: DataFrame, aligned: DataFrame, config: SeedConfig
) -> DataFrame:
    """Find spans with unaligned words that may duplicate an earlier document, and their seeds' first occurrences."""
    window_size = config.passage_words
    parts = [
        anchors.filter("doc_id != source_id").select(
            "doc_id", F.struct("source_id", "x", "y").alias("shared")
        ),
        aligned.select("doc_id", F.array("start", "end").alias("cuts")),
        seeds.select("doc_id", "n_words"),
    ]
    aggregations = (F.collect_list(name).alias(name) for name in ("shared", "cuts"))

    def find_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, anchor_groups, aligned_spans, n_words in rows:
            sources = {
                x: (group["source_id"], y)
                for group in anchor_groups
                for x, y in zip(group["x"], group["y"])
            }
            is_unaligned, is_unresolved, unresolved_spans = (
                np.ones(n_words, bool),
                np.zeros(n_words, bool),
                [],
            )
            for start, end in aligned_spans:
                is_unaligned[start:end] = False
            for low, high in config.stretches(sources):
                for first, last in _cluster_positions(
                    low + np.flatnonzero(is_unaligned[low:high]), window_size
                ):
                    start = max(first - window_size + 1, low)
                    end = min(last + window_size, high, n_words)
                    if end - start >= window_size:
                        unresolved_spans.append((start, end))
                        is_unresolved[start:end] = True
            if unresolved_spans:
                yield doc_id, unresolved_spans, list(
                    {source for x, source in sources.items() if is_unresolved[x]}
                )

    documents = (
        union_by_name(parts)
        .groupBy("doc_id")
        .agg(*aggregations, F.max("n_words").alias("n_words"))
    )
    schema = "doc_id long, opened array<array<int>>, firsts array<struct<source_id: long, y: int>>"
    return map_rows(
        documents.filter(F.size(F.flatten("shared.x")) > 1), find_spans, schema
    )


def _find_related_spans(
    anchors: DataFrame, unresolved: DataFrame, config: SeedConfig
) -> DataFrame:
    """Find the spans, aligned or not, that share a run of seeds with any unresolved span.

    Returns them per document as ``stretches``, alongside the document's own unresolved spans in ``opened``.
    """
    unresolved_seeds = Lookup(
        unresolved.select(F.inline("firsts")).distinct(), ["source_id", "y"]
    )
    occurrences = anchors.select(
        "doc_id", "source_id", F.inline(F.arrays_zip("x", "y"))
    )
    parts = [
        unresolved_seeds.join(occurrences, "left_semi").select("doc_id", "x"),
        unresolved.select("doc_id", "opened"),
    ]
    aggregations = F.collect_list("x").alias("places"), F.flatten(
        F.collect_list("opened")
    ).alias("opened")

    def find_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, positions, unresolved_spans in rows:
            if spans := config.stretches(positions):
                yield doc_id, spans, unresolved_spans

    documents = (
        union_by_name(parts)
        .groupBy("doc_id")
        .agg(*aggregations)
        .filter(F.size("places") > 1)
    )
    return map_rows(
        documents,
        find_spans,
        "doc_id long, stretches array<array<int>>, opened array<array<int>>",
    )


def _hash_windows(
    texts: DataFrame, related_spans: DataFrame, config: SeedConfig
) -> DataFrame:
    """Hash every passage-length window in the spans as a seed.

    ``is_open`` marks the unresolved windows. The others serve only as sources.
    """

    def hash_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans, unresolved_spans in rows:
            word_hashes = hash_words(text)
            is_unresolved = np.zeros(len(word_hashes), bool)
            for start, end in unresolved_spans:
                is_unresolved[start : end - config.passage_words + 1] = True
            for start, end in spans:
                seeds = hash_ngrams(word_hashes[start:end], config.passage_words)
                positions = np.arange(start, start + len(seeds), dtype=np.int32)
                yield doc_id, positions, seeds, is_unresolved[positions].tolist()

    joined = Lookup(related_spans, ["doc_id"]).join(texts)
    return map_rows(
        joined.select("doc_id", F.col("text").cast("binary"), "stretches", "opened"),
        hash_spans,
        _WINDOWS_SCHEMA,
    )


def _match_exact_windows(windows: DataFrame, config: SeedConfig) -> DataFrame:
    """Build passages from unresolved windows that match exactly, merging consecutive windows with the same source."""
    by_position = Window.partitionBy("doc_id", "source_id").orderBy("x")
    window_size = config.passage_words
    return (
        _join_first_occurrence(windows, "is_open")
        .filter("is_open AND doc_id != source_id")
        .withColumn("run", F.col("x") - F.dense_rank().over(by_position))
        .groupBy("doc_id", "source_id", "run")
        .agg(
            F.min("x").alias("start"),
            (F.max("x") + window_size).alias("end"),
            F.min("y").alias("source_start"),
            (F.max("y") + window_size).alias("source_end"),
        )
        .withColumn("matches", F.col("end") - F.col("start"))
        .drop("run")
    )
