"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Spark tokenises the documents and hash-partitions their chunks evenly into partitions of bounded size.
Each partition has the same length distribution as the corpus and is packed by bin completion in one task.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sellerlake.llm import corpus
from sellerlake.llm.batches import map_rows
from sellerlake.llm.bin_completion import pack
from sellerlake.storage import checkpoint

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
CHUNKS_PER_TASK = 25_000

# The pattern byte-level BPE uses to split text into words before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document chunk, for sequences of at most 2048 tokens."""
    documents = corpus.read_table(spark, corpus_dir, "documents")
    return build_packing_plan(
        documents, corpus.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return packed chunks with their token ids replaced by an ``ids_crc32`` checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(documents, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each row, append ``eod_token_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only the first chunk can be shorter than ``capacity``. Null or empty text yields
    one chunk containing just the end-of-document token. Rows with null or duplicate ids are processed
    normally. ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for doc_id, text in rows:
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            token_ids = np.append(encoder.encode(text), eod_token_id).astype("<u4")
            bounds = [
                0,
                *range(
                    (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
                ),
            ]
            for chunk_index, (start, end) in enumerate(itertools.pairwise(bounds)):
                yield doc_id, chunk_index, start, end - start, token_ids[
                    start:end
                ].tobytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        corpus.select_texts(documents).drop("text_hash"), chunk_rows, schema
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    share_pieces: int = CHUNKS_PER_TASK,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Each partition packs about ``share_pieces`` chunks, at a cost of roughly one extra sequence per
    partition. Chunks of equal length are ordered by ``doc_id`` and ``piece`` for deterministic results.
    """
    observation = Observation()
    chunks = checkpoint(
        chunks.drop("sequence_id", "offset").observe(
            observation, F.count("*").alias("pieces")
        )
    )
    n_partitions = max(math.ceil(observation.get["pieces"] / share_pieces), 1)

    def pack_partition(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.drop_columns("_share").sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        bins = pack(table["length"].to_pylist(), capacity)
        lengths = np.concatenate(bins)
        n_chunks = np.array([len(bin_items) for bin_items in bins])
        starts = np.cumsum(lengths) - lengths
        offsets = starts - np.repeat(starts[np.cumsum(n_chunks) - n_chunks], n_chunks)
        sequence_ids = np.repeat(
            np.arange(len(bins)) * n_partitions + key[0].as_py(), n_chunks
        )
        length_order = np.argsort(lengths, kind="stable")
        table = table.append_column("sequence_id", [sequence_ids[length_order]])
        return table.append_column("offset", [offsets[length_order]])

    # Distribute rows with a null doc_id by their position in the checkpoint.
    hash_key = F.coalesce("doc_id", F.monotonically_increasing_id())
    partition_id = F.pmod(
        F.xxhash64(hash_key, "piece", "length"), F.lit(n_partitions)
    ).cast("int")
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    partitioned = chunks.withColumn("_share", partition_id).repartitionById(
        n_partitions, "_share"
    )
    return partitioned.groupBy("_share").applyInArrow(pack_partition, schema)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token ``ids`` and the ``offsets`` and ``doc_ids`` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


class _Encoder:
    """Encode text to the same token ids as ``tokenizers``, without adding leading or trailing special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces identical ids four times as fast with a
    fraction of the memory. Other tokenizers, and texts that ``tiktoken`` rejects, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.general = None
        self.fast = None
        config = json.loads(definition)
        if _is_plain_byte_level(config) and _can_match_literally(
            config["added_tokens"]
        ):
            # Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
            non_printable = [
                byte
                for byte in range(256)
                if byte == 0x20 or not chr(byte).isprintable()
            ]
            codepoint_to_byte = dict(enumerate(non_printable, 0x100))
            ranks = {
                token.translate(codepoint_to_byte).encode("latin-1"): rank
                for token, rank in config["model"]["vocab"].items()
            }
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            self.fast = tiktoken.Encoding(
                "bpe",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )

    def encode(self, text: str) -> np.ndarray:
        if not self.fast:
            return self._encode_generally(text)
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if not self.general:
            self.general = Tokenizer.from_str(self.definition)
            self.general.no_truncation()
            self.general.no_padding()
        return np.array(
            self.general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with only the standard pre-tokenizer and token ids assigned in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    has_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    if (
        config["normalizer"]
        or not expected.items() <= pre_tokenizer.items()
        or model["type"] != "BPE"
        or has_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _can_match_literally(added_tokens: list[dict]) -> bool:
    """Check that added tokens match in a single pass regardless of context, and none is a substring of another."""
    if any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    ):
        return False
    pairs = itertools.permutations(added_tokens, 2)
    return not any(
        a["content"] in b["content"] or a["normalized"] != b["normalized"]
        for a, b in pairs
    )
