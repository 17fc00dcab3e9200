"""Shared helpers for corpus operators: input preparation, held-out folds and skew-resistant joins."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import union_by_name
from sellerlake.session import (
    parallelism,
    estimate_partitions,
    estimate_input_bytes,
    session_defaults,
)
from sellerlake.storage import checkpoint, scratch_folder

# Composite key that distinguishes rows even when their ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")
# Hot-key threshold: a key with more rows than this is never sent to a single task.
CROWD_ROWS = 500
# A source text is shuffled once per this many of its pairs.
SLICE_PAIRS = 100
FOLDS = 5

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
# Each operator step is materialized before the next starts, so its shuffle files can be deleted immediately.
_STEPWISE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and ``text_hash``."""
    texts = _select_id_and_text(documents)
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if 0 < estimate_input_bytes(documents) < cores * _SMALLEST_SPLIT_BYTES:
        # Text processing is CPU-heavy, and Spark would leave most cores idle on an input this small.
        texts = texts.repartition(cores)
    return texts.withColumn("text_hash", F.xxhash64("text"))


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its join ``key`` to avoid column name collisions."""
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_sanitized_text()).alias("text_hash"),
    )
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def row_key() -> Column:
    """Return the join ``key`` of an operator's result row. It is a struct, so null ids also match."""
    return F.struct(*ROW_KEY).alias("key")


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the ``documents`` whose row key appears in ``rejected``, preserving all columns."""
    rejected_keys = Lookup(rejected.select(row_key()).distinct(), ["key"])
    return rejected_keys.join(wrap_with_key(documents), "left_anti").select("row.*")


def filter_kept(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` by the ``kept`` flag in ``decisions``, preserving all columns.

    Row keys that repeat in ``decisions`` are deduplicated. Rows without a decision pass through.
    """
    decisions_by_key = decisions.groupBy(row_key()).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    excluded_keys = Lookup(
        decisions_by_key.filter("NOT kept OR copies > 1").drop("copies"), ["key"]
    )
    duplicate_keys = Lookup(excluded_keys.rows.filter("kept"), ["key"])
    rows = wrap_with_key(documents)
    kept_rows = excluded_keys.join(rows, "left_anti")
    if duplicate_keys.count:
        kept_rows = kept_rows.unionByName(
            duplicate_keys.join(rows, "left_semi").dropDuplicates(["key"])
        )
    return kept_rows.select("row.*")


def filter_unambiguous_ids(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is non-null and maps to a single text, so it is safe to reference."""
    rows_with_id = rows.filter(F.col("doc_id").isNotNull())
    conflict_flags = rows_with_id.groupBy("doc_id").agg(
        (F.min("text_hash") != F.max("text_hash")).alias("differ")
    )
    return Lookup(conflict_flags.filter("differ"), ["doc_id"]).join(
        rows_with_id, "left_anti"
    )


def join_group_aggregates(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to their aggregates in ``groups``, which has one row per ``key`` and a ``group_size``.

    The group sizes identify hot keys. These are few, so their rows are joined by lookup without a
    shuffle, and only the remaining rows are shuffled. ``how`` is ``inner`` or ``left``.
    """
    groups = checkpoint(groups)
    hot_keys = Lookup(groups.filter(F.col("group_size") > CROWD_ROWS), [key])
    non_skewed = hot_keys.join(rows, "left_anti").join(groups.hint("merge"), key, how)
    return non_skewed.unionByName(hot_keys.join(rows)) if hot_keys.count else non_skewed


def colocate_pair_texts(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Co-locate the texts of materialized ``pairs`` ``(source_id, doc_id, ...)``.

    Returns the pairs' columns and the ``text`` of ``doc_id`` as bytes. Within a partition, each
    source appears first as a self-pair, followed by its pairs, so its text is shuffled once for
    many pairs. A source with a large number of pairs is salted across several tasks.
    """
    n_partitions = estimate_partitions(rows)
    n_salts = F.least(F.ceil(F.count("*") / SLICE_PAIRS), F.lit(n_partitions))
    salt_counts = pairs.groupBy("source_id").agg(n_salts.alias("slices"))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))
    salted_pairs = (
        Lookup(salt_counts.filter("slices > 1"), ["source_id"])
        .join(pairs, "left")
        .withColumn("slice", salt)
    )
    self_pairs = (
        salted_pairs.select("source_id", "slice")
        .distinct()
        .withColumn("doc_id", F.col("source_id"))
    )
    return (
        Lookup(union_by_name([salted_pairs.drop("slices"), self_pairs]), ["doc_id"])
        .join(rows.select("doc_id", F.col("text").cast("binary")))
        .repartitionById(
            n_partitions,
            F.pmod(F.hash("source_id") + F.col("slice"), F.lit(n_partitions)).cast(
                "int"
            ),
        )
        .sortWithinPartitions(
            "source_id", F.col("doc_id") != F.col("source_id"), "doc_id"
        )
        .select(*pairs.columns, "text")
    )


def held_out() -> Column:
    """Return whether a document is in the fold (one in five) excluded from training. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` documents outside the held-out fold as ``doc_id``, ``text`` and a 0/1 ``label``.

    Sampling depends only on the ids, and texts are deduplicated. Null labels are ignored,
    conflicting labels resolve to 1, and an id with several texts keeps the one that sorts last.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col(label_col).cast("int") > 0).cast("int").alias("label"),
        )
        .filter(~held_out() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return (
        _select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .repartition(parallelism(documents.sparkSession), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )


@contextmanager
def workspace(documents: DataFrame, purpose: str) -> Iterator[str]:
    """Yield a scratch folder on shared storage for intermediate data. Store the final result elsewhere."""
    spark = documents.sparkSession
    with session_defaults(spark, _STEPWISE), scratch_folder(spark, purpose) as folder:
        yield folder


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), _sanitized_text().alias("text")
    )


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
