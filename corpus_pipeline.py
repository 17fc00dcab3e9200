"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The four filters return retained rows unchanged,
including any extra columns. Null text is treated as empty, so blank documents are deduplicated to
one; duplicate rows are kept once; and empty input produces empty output.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from sellerlake.llm import (
    corpus,
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    toxicity,
)
from sellerlake.storage import has_files, new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``."""
    documents, labels = (
        corpus.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_lexicon(documents, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest (lowest ID on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 80% five-word shingle similarity."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2048 tokens."""
    return packing.build_packing_plan(
        docs, corpus.resolve_tokenizer_path(packing.TOKENIZER_FILE)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet under ``output_dir`` (a new shared directory by default) and
    read back. Rerunning with the same ``output_dir`` resumes after the last completed stage;
    partial output from failed attempts is left in place.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = _resolve_stage_path(spark, f"{output_dir}/{name}")
        if not has_files(spark, stage_path):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _resolve_stage_path(spark: SparkSession, stage_dir: str) -> str:
    attempt_paths = (f"{stage_dir}/attempt-{attempt}" for attempt in itertools.count(1))
    return next(
        path
        for path in attempt_paths
        if has_files(spark, f"{path}/_SUCCESS") or not has_files(spark, path)
    )
