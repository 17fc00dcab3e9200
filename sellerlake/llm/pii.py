"""PII detection and redaction in pure Spark SQL, using candidate generation and gradient boosting.

Strict patterns with validation produce the *base* spans: email addresses, IP addresses, card numbers
and international phone numbers. Loose patterns generate candidates with many false positives, often
of several kinds for the same string. Gradient-boosted trees score these candidates on format and
context features, and a per-kind threshold determines which are kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.boosting import BoostedTrees, find_min_cost_threshold
from sellerlake.llm.pii_candidates import (
    BASE_GENERATORS,
    GENERATORS,
    LOOSE_GENERATORS,
    generate_candidates,
    features,
    is_base,
)
from sellerlake.llm.pii_examples import generate_example_sentences
from sellerlake.operators.joins import Lookup

TRAINING_SPANS = 50_000
# Cost of missed PII relative to an unnecessary redaction (false positive).
FALSE_NEGATIVE_COST = 2.0

_LOOSE_KINDS = [generator.kind for generator in LOOSE_GENERATORS]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees for scoring loose-pattern candidates, with a decision threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of its base spans."""

    def format_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = corpus.read_table(spark, corpus_dir, "documents")
    detections = find_pii(documents, fit_span_model(generate_example_sentences(spark)))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(count_base_spans(generator.kind) for generator in BASE_GENERATORS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def find_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and PII ``spans`` (sorted by kind, then start) for each input row.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``score`` and
    ``is_base``. Base spans are always kept, with score 1. Other spans are dropped if contained in a
    selected span. Spans with identical offsets are resolved by highest score, then by kind order.
    Null or empty text has no spans, rows with null or duplicate ids are preserved, and text is
    never truncated.
    """
    kind = F.col("kind")
    kind_index = F.array_position(
        F.lit([generator.kind for generator in GENERATORS]), kind
    ).alias("kind_no")
    threshold = F.coalesce(
        *(F.when(kind == name, value) for name, value in model.thresholds.items())
    )
    span_window = Window.partitionBy(*corpus.ROW_KEY).orderBy(
        "start", F.desc("end"), F.desc("score"), kind_index
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_struct = F.when(
        kind.isNotNull(),
        F.struct(kind_index, "kind", "start", "end", "score", "is_base"),
    )
    return (
        generate_candidates(corpus.select_texts(documents))
        .withColumns(
            {
                name: F.when(kind.isin(_LOOSE_KINDS), value)
                for name, value in features().items()
            }
        )
        .withColumn("is_base", is_base())
        .withColumn(
            "score",
            F.when(F.col("is_base"), 1.0).when(
                kind.isin(_LOOSE_KINDS), model.trees.column()
            ),
        )
        .withColumn(
            "end",
            F.when(F.col("is_base") | (F.col("score") >= threshold), F.col("end")),
        )
        .withColumn(
            "stands_out",
            F.col("is_base") | (F.col("end") > F.coalesce(prev_max_end, F.lit(0))),
        )
        .groupBy(*corpus.ROW_KEY, "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("stands_out"), span_struct))
            ).alias("spans")
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *corpus.ROW_KEY,
            F.transform("spans", lambda span: span.dropFields("kind_no")).alias(
                "spans"
            ),
        )
    )


def redact(documents: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each span in ``detections`` with a tag such as ``<EMAIL>``, preserving all ``documents`` columns.

    Overlapping spans are merged under the first span's tag. Texts with no spans, including nulls, are unchanged.
    """
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.place + 1, span.start - acc.place)
        tagged_text = F.concat(
            acc.text, preceding_text, F.lit("<"), F.upper(span.kind), F.lit(">")
        )
        return F.struct(
            F.when(span.start >= acc.place, tagged_text)
            .otherwise(acc.text)
            .alias("text"),
            F.greatest(acc.place, span.end).alias("place"),
        )

    sorted_spans = F.sort_array(
        F.transform(
            "spans", lambda span: F.struct(span.start, -span.end, span.end, span.kind)
        )
    )
    redacted_text = F.aggregate(
        sorted_spans,
        F.expr("struct('' AS text, 0L AS place)"),
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.place + 1)),
    )
    span_lookup = Lookup(
        detections.filter(F.size("spans") > 0)
        .select(corpus.row_key(), "spans")
        .distinct(),
        ["key"],
    )
    row = F.col("row").withField("text", F.coalesce(redacted_text, text))
    return (
        span_lookup.join(corpus.wrap_with_key(documents), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def fit_span_model(
    annotated_docs: DataFrame,
    sample_size: int = TRAINING_SPANS,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Train a span model on rows of ``doc_id``, ``text`` and ground-truth ``spans`` ``(kind, start, end)``.

    Samples at most ``sample_size`` candidates. Candidates from 80% of the documents train the trees,
    and the holdout set calibrates the thresholds.
    """
    feature_columns = features()
    ground_truth = (
        corpus.wrap_with_key(annotated_docs)
        .select("key.*", F.inline("row.spans"))
        .distinct()
    )
    join_keys = [*corpus.ROW_KEY, "kind", "start", "end"]
    kind_index = F.array_position(F.lit(_LOOSE_KINDS), F.col("kind"))
    sample = (
        generate_candidates(corpus.select_texts(annotated_docs))
        .filter(F.col("kind").isin(_LOOSE_KINDS))
        .join(
            ground_truth.select(*join_keys, F.lit(1).alias("label")).hint("merge"),
            join_keys,
            "left",
        )
        .orderBy(F.xxhash64(*join_keys))
        .limit(sample_size)
        .select(
            kind_index,
            corpus.held_out(),
            F.isnotnull("label"),
            *feature_columns.values(),
        )
    )
    matrix = np.array(sample.collect(), float).reshape(-1, 3 + len(feature_columns))
    kind_indices = matrix[:, 0]
    is_holdout = matrix[:, 1] > 0
    labels = matrix[:, 2] > 0
    feature_matrix = matrix[:, 3:]
    trees = BoostedTrees.fit(
        list(feature_columns), feature_matrix[~is_holdout], labels[~is_holdout]
    )
    scores = trees.predict(feature_matrix)
    holdout_masks = {
        kind: is_holdout & (kind_indices == index)
        for index, kind in enumerate(_LOOSE_KINDS, 1)
    }
    return SpanModel(
        trees,
        {
            kind: find_min_cost_threshold(
                scores[mask], labels[mask], false_negative_cost
            )
            for kind, mask in holdout_masks.items()
        },
    )
