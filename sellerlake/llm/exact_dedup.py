"""Exact deduplication by deterministic block ranking, in pure Spark SQL.

Each text is split into fixed-size blocks. Sorting assigns each distinct block a unique integer
rank. Adjacent ranks are then paired and the pairs ranked in turn, until each document has a single
rank (Karp, Miller and Rosenberg, 1972). Hashes only determine where a block is sorted, so hash
collisions cannot cause different texts to be treated as duplicates.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import union_by_name
from sellerlake.session import parallelism, estimate_partitions
from sellerlake.storage import checkpoint, materialize_to_parquet

BLOCK_BYTES = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"

EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS letters
    FROM documents
), grouped AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY letters ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY letters) AS group_size
    FROM plain
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(letters) AS text_sha256 FROM grouped
"""


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document among those that differ only in whitespace."""
    return find_exact_duplicates(
        corpus.read_table(spark, corpus_dir, "documents")
    ).drop("text_hash")


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Returns, for each input row, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the text without whitespace) and ``text_hash``. The row with the most characters is kept,
    with ties broken by lowest id, nulls last. Exactly one row per group is ``kept``, even if rows
    are identical. Null, empty and blank texts form one group. Long texts are never truncated.
    """
    with corpus.workspace(documents, "block-names") as folder:
        rows = _assign_content_ids(corpus.select_texts(documents), block_bytes, folder)
        sort_key = F.struct(
            (-F.col("n_chars")).alias("shortness"),
            F.isnull("doc_id").alias("no_id"),
            "doc_id",
            "slot",
        )
        groups = rows.groupBy("identity").agg(
            F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")
        )
        is_unique = F.col("keeper").isNull()
        result = corpus.join_group_aggregates(
            rows, groups.filter("group_size > 1"), "identity", "left"
        ).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("slot") == F.col("keeper.slot"))).alias("kept"),
            "text_sha256",
            "text_hash",
        )
        return checkpoint(result)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` using :func:`find_exact_duplicates`, preserving all columns."""
    return corpus.filter_kept(
        documents, find_exact_duplicates(documents).filter("group_size > 1")
    )


def _assign_content_ids(texts: DataFrame, block_bytes: int, folder: str) -> DataFrame:
    """Assign each row a content id, ``identity``: the level at which it reduces to one rank, and that rank."""
    parts = _split_into_blocks(texts, block_bytes)
    n_partitions = estimate_partitions(texts)
    levels = []
    for level in itertools.count():
        ranked, n_pending = _rank_parts(parts, n_partitions, f"{folder}/{level}")
        levels.append(
            ranked.withColumn("identity", F.struct(F.lit(level).alias("level"), "name"))
        )
        if not n_pending:
            break
        parts = _pair_adjacent_ranks(ranked.filter("n_parts > 1"))
        n_partitions = parallelism(texts.sparkSession, rows=n_pending)
    rows = (
        levels[0]
        .filter("place = 0")
        .select("key", "n_parts", "identity", "slot", "facts")
    )
    if level:
        final_ids = (
            union_by_name(levels[1:]).filter("n_parts = 1").select("key", "identity")
        )
        multi_block_rows = Lookup(final_ids, ["key"]).join(
            rows.filter("n_parts > 1").drop("identity")
        )
        rows = rows.filter("n_parts = 1").unionByName(multi_block_rows)
    return rows.select("key.*", "identity", "slot", "facts.*")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with document metadata (``facts``) on the first. Empty text yields one empty block."""
    stripped_text = F.col("text")
    for character in WHITE_SPACE:
        stripped_text = F.replace(stripped_text, F.lit(character))
    metadata = F.struct(
        F.length("text").alias("n_chars"), F.sha2("letters", 256).alias("text_sha256")
    )
    n_parts = F.greatest(
        F.ceil(F.octet_length("letters") / block_bytes), F.lit(1)
    ).cast("int")
    return (
        texts.withColumn("letters", stripped_text.cast("binary"))
        .select(
            corpus.row_key(),
            "letters",
            metadata.alias("facts"),
            n_parts.alias("n_parts"),
        )
        .withColumn(
            "place", F.explode_outer(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        .select(
            "key",
            "place",
            "n_parts",
            F.when(F.col("place") == 0, F.col("facts")).alias("facts"),
            F.substring("letters", F.col("place") * block_bytes + 1, block_bytes).alias(
                "part"
            ),
        )
    )


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Pair adjacent ranks to form the next level's parts. A trailing unpaired rank is padded with null."""

    def get_rank(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("name")))

    return (
        ranked.selectExpr(
            "key",
            "name",
            "place % 2 AS side",
            "place DIV 2 AS place",
            "(n_parts + 1) DIV 2 AS n_parts",
        )
        .groupBy("key", "place", "n_parts")
        .agg(
            F.struct(get_rank(0).alias("first"), get_rank(1).alias("second")).alias(
                "part"
            )
        )
    )


def _rank_parts(
    parts: DataFrame, n_partitions: int, folder: str
) -> tuple[DataFrame, int]:
    """Replace ``part`` with its rank (``name``), and count the parts whose documents need another level.

    A rank is the ``slot`` of the part's first occurrence in sorted order. Hot keys are salted into
    several slices that are sorted separately, and their per-slice ranks are merged afterwards.
    """
    parts = parts.withColumn("route", F.xxhash64("part"))
    salt_counts = parts.groupBy("route").agg(
        F.ceil(F.count("*") / corpus.CROWD_ROWS).alias("slices")
    )
    hot_keys = Lookup(salt_counts.filter("slices > 1"), ["route"])
    is_first_in_hot_slice = F.col("slices").isNotNull() & (
        F.col("slot") == F.col("name")
    )
    observation = Observation()
    salted = (
        hot_keys.join(parts, "left")
        .withColumn(
            "slice", F.pmod(F.xxhash64("key", "place"), F.coalesce("slices", F.lit(1)))
        )
        .repartition(n_partitions, "route", "slice")
        .sortWithinPartitions("route", "slice", "part")
        .withColumn("slot", F.monotonically_increasing_id())
        .withColumn(
            "name", F.min("slot").over(Window.partitionBy("route", "slice", "part"))
        )
        .withColumn("part", F.when(is_first_in_hot_slice, F.col("part")))
        .drop("route", "slice", "slices")
        .observe(observation, F.count_if(F.col("n_parts") > 1).alias("unfinished"))
    )
    ranked = materialize_to_parquet(salted, folder)
    if hot_keys.count:
        slice_ranks = ranked.filter("part IS NOT NULL").select("part", "name")
        min_ranks = Lookup(
            slice_ranks.groupBy("part").agg(F.min("name").alias("least")), ["part"]
        )
        merged = Lookup(min_ranks.join(slice_ranks).drop("part"), ["name"]).join(
            ranked, "left"
        )
        ranked = merged.withColumn("name", F.coalesce("least", "name")).drop("least")
    return ranked.drop("part"), observation.get["unfinished"]
