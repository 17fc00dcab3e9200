"""Detect benchmark contamination in training documents using winnowing, in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding window
of words. The selected k-gram depends only on the window, so a window shared by a document and a
benchmark item always has the same fingerprint in both. Each matched fingerprint is expanded to its
full window and compared word for word, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.llm import corpus
from sellerlake.operators.joins import Lookup

WINDOW_WORDS = 10
NGRAM_WORDS = 5

_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A k-gram is ranked by hash, then position, packed into one long. Any word position fits in this many bits.
_POSITION_BITS = 30

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{_UPPER_CASE}', '{_UPPER_CASE.lower()}'), '{_WORD}') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(translate(text, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}'), '{_WORD}') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[i : i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS i FROM item_words WHERE len(words) > 0)
), phrases AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS i,
           unnest([array_to_string(words[j : j + width - 1], ' ')
                   FOR j IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM document_words, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS place
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that fall in a ten-word window shared with a benchmark item."""
    documents, benchmark = (
        corpus.read_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Find every window of ``window_words`` words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item counts as one window, and an item with
    no words is ignored. Words are delimited by ASCII punctuation, control characters and spaces,
    with A-Z lower-cased.

    Returns, for each input row, ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (0-based word
    positions inside shared windows), their count ``n_hit``, and the sorted ``item_ids`` as strings.
    An item with a null id produces hits but is not listed. Rows with null or duplicate document ids
    are preserved, an empty text has no words, and long texts are never truncated.
    """
    window_index = Lookup(
        _build_window_index(benchmark, window_words, ngram_words), ["phrase"]
    )
    # Join fan-out is bounded: a fingerprint has only a few possible offsets, however many windows share it.
    offsets = Lookup(
        window_index.rows.select("width", "fingerprint", "lead").distinct(),
        ["width", "fingerprint"],
    )
    # There are at most ``window_words`` distinct widths, and each is winnowed separately.
    widths = [row.width for row in offsets.rows.select("width").distinct().collect()]
    window_start = F.col("place") - F.col("lead")
    is_sentinel = F.col("hit.width").isNull()
    candidate_words = F.slice(
        "context", window_start - F.col("context_start") + 1, "width"
    )
    candidates = (
        offsets.join(
            _compute_fingerprints(
                corpus.select_texts(documents), sorted(widths), ngram_words
            ),
            "left",
        )
        .filter(
            F.col("width").isNull()
            | window_start.between(0, F.col("n_words") - F.col("width"))
        )
        .withColumn("hit", F.struct(window_start.alias("start"), "width"))
        .select(
            *corpus.ROW_KEY,
            "n_words",
            "hit",
            _normalize_phrase(candidate_words).alias("phrase"),
        )
    )
    hit_words = F.transform(
        "hits", lambda hit: F.sequence(hit.start, hit.start + hit.width - 1)
    )
    return (
        window_index.join(candidates, "left")
        .filter(is_sentinel | F.col("item_ids").isNotNull())
        .groupBy(*corpus.ROW_KEY, "n_words")
        .agg(
            F.count_if(is_sentinel).alias("copies"),
            F.collect_set(F.when(~is_sentinel, F.col("hit"))).alias("hits"),
            _union_arrays(F.collect_set("item_ids")).alias("item_ids"),
        )
        .withColumn("hit_words", _union_arrays(hit_words))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *corpus.ROW_KEY,
            "n_words",
            "hit_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            "item_ids",
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the ``documents`` flagged by :func:`find_contamination`, preserving all columns."""
    return corpus.drop_rejected(
        documents, find_contamination(documents, benchmark).filter("n_hit > 0")
    )


def _build_window_index(
    benchmark: DataFrame, window_words: int, ngram_words: int
) -> DataFrame:
    """Return each distinct benchmark window as a ``phrase``, with its fingerprint and that k-gram's offset ``lead``."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    words = F.split("phrase", " ")
    min_rank = bind_once(
        _hash_words(words),
        lambda hashes: F.array_min(_rank_ngrams(hashes, F.col("gram"))),
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            _extract_words(F.col("text").cast("string")).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(
            _normalize_phrase(F.slice("words", "start", window_words)).alias("phrase")
        )
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumns(
            {"width": F.size(words), "gram": F.least(F.size(words), F.lit(ngram_words))}
        )
        .select(
            "phrase",
            "item_ids",
            "width",
            _unpack_position(min_rank).alias("lead"),
            _unpack_hash(min_rank).alias("fingerprint"),
        )
    )


def _compute_fingerprints(
    texts: DataFrame, widths: list[int], ngram_words: int
) -> DataFrame:
    """Return one row per fingerprint with its surrounding ``context``, plus a null sentinel row per text.

    Windows are exploded into rows because Spark's codegen does not cover higher-order array functions.
    """
    width = F.col("width")
    ngram_size = F.col("gram")
    start = F.col("start")

    def build_ranking(window_width: int) -> Column:
        length = F.lit(min(window_width, ngram_words))
        ranks = F.when(
            F.size("hashes") >= window_width, _rank_ngrams(F.col("hashes"), length)
        )
        return F.struct(
            F.lit(window_width).alias("width"),
            length.alias("gram"),
            ranks.alias("ranks"),
        )

    def get_min_rank(window_start: Column) -> Column:
        steps = range(max([*widths, ngram_words + 1]) - ngram_words + 1)
        return F.least(
            *(
                F.when(width - ngram_size >= step, F.get("ranks", window_start + step))
                for step in steps
            )
        )

    position = _unpack_position(F.col("least"))
    context_start = F.greatest(position - (width - ngram_size), F.lit(0))
    starts = F.when(
        F.col("ranks").isNotNull(), F.sequence(F.lit(0), F.size("words") - width)
    )
    return (
        texts.select(*corpus.ROW_KEY, _extract_words(F.col("text")).alias("words"))
        .withColumn("hashes", _hash_words(F.col("words")))
        .withColumn(
            "rankings",
            F.array(F.lit(None), *map(build_ranking, widths or [ngram_words])),
        )
        .select(*corpus.ROW_KEY, "words", F.inline_outer("rankings"))
        .withColumn("start", F.explode_outer(starts))
        .withColumn("least", get_min_rank(start))
        .filter(
            width.isNull() | (start == 0) | (F.col("least") != get_min_rank(start - 1))
        )
        .select(
            *corpus.ROW_KEY,
            "width",
            position.alias("place"),
            _unpack_hash(F.col("least")).alias("fingerprint"),
            F.size("words").cast("long").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, position + width - context_start).alias(
                "context"
            ),
        )
    )


def _hash_words(words: Column) -> Column:
    """Hash words with Unicode lower-casing for speed. The exact phrase comparison removes false positives."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _rank_ngrams(hashes: Column, ngram_size: Column) -> Column:
    def pack_rank(pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(F.slice(hashes, pos + 1, ngram_size)), _POSITION_BITS
        ).bitwiseOR(pos.cast("long"))

    return F.transform(F.sequence(F.lit(0), F.size(hashes) - ngram_size), pack_rank)


def _unpack_hash(rank: Column) -> Column:
    return F.shiftright(rank, _POSITION_BITS)


def _unpack_position(rank: Column) -> Column:
    return rank.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _normalize_phrase(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _UPPER_CASE, _UPPER_CASE.lower())


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
