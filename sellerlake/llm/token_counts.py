"""Token counts for a SentencePiece BPE vocabulary, using vectorised merges.

Each task splits a batch of texts into pre-tokens and stores the distinct ones in a ragged array of
symbols. Each iteration merges the lowest-ranked pair of every pre-token at once and drops the
pre-tokens that have no merges left. The final symbols are the tokens.

A pre-token needs one iteration per merge, so long ones are split into overlapping windows. A token
sequence is the encoding of its text if and only if the same holds for every adjacent pair. Two
windows can therefore be stitched at any complete token they share, and the count stays exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import corpus
from sellerlake.llm.batches import (
    Batches,
    split_by_text_size,
    map_batches,
    sum_segments,
    get_text_buffers,
)

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
WINDOW_SYMBOLS = 128
OVERLAP_SYMBOLS = 32

_WINDOWS_PER_BATCH = 4096
_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4096-token context."""
    documents = corpus.read_table(spark, corpus_dir, "documents")
    counts_df = count_tokens(
        documents, corpus.resolve_tokenizer_path(MODEL_FILE, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, excluding BOS and EOS tokens.

    Counts match ``sentencepiece``. The model is read on the driver, and must be BPE with byte
    fallback and no text normalisation. Rows with null or duplicate ids are preserved, null or
    empty text has 0 tokens, and long text is never truncated.
    """
    tables_bc = documents.sparkSession.sparkContext.broadcast(
        _build_merge_tables(Path(model_path).read_bytes())
    )

    def count_partition(batches: Batches) -> Batches:
        counter = _BpeTokenCounter(**tables_bc.value)
        for doc_ids, texts in (batch.columns for batch in split_by_text_size(batches)):
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_bytes": n_bytes,
                    "n_tokens": counter.count(texts),
                }
            )

    return map_batches(
        corpus.select_texts(documents).drop("text_hash"),
        count_partition,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _build_merge_tables(model_proto: bytes) -> dict:
    """Build the lookup tables for :class:`_BpeTokenCounter`. Their size depends only on the vocabulary."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_byte,
        tokenizer.is_unused,
    )
    vocab = {
        tokenizer.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in range(len(tokenizer))
        if not any(check(piece_id) for check in special_checks)
    }
    preserves_text = (
        tokenizer.normalize(" Ａ  b\t").replace(_SPACE_MARK, " ") == "  Ａ  b\t"
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
    if (
        not preserves_text
        or spans_words
        or not tokenizer.is_byte(tokenizer.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            "The model must leave text unnormalised, split it at spaces and fall back to bytes"
        )

    # Two pieces can merge if their concatenation is in the vocabulary. Its score determines the rank.
    merges = sorted(
        (vocab[piece[:split]] * len(tokenizer) + vocab[piece[split:]], piece_id)
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    )
    pairs, merged = np.array(merges, np.int64).T
    _, ranks = np.unique(
        [-tokenizer.get_score(int(piece_id)) for piece_id in merged],
        return_inverse=True,
    )
    letters = np.array(
        [(ord(piece), piece_id) for piece, piece_id in vocab.items() if len(piece) == 1]
    )
    arrays = {"letters": letters, "pairs": pairs, "merged": merged, "ranks": ranks}
    return {"n_pieces": len(tokenizer), "unknown": tokenizer.unk_id(), **arrays}


class _BpeTokenCounter:
    """Counts BPE tokens in batches of texts."""

    def __init__(
        self,
        n_pieces: int,
        unknown: int,
        letters: np.ndarray,
        pairs: np.ndarray,
        merged: np.ndarray,
        ranks: np.ndarray,
    ) -> None:
        self.n_pieces, self.unknown = n_pieces, unknown
        self.symbol_of = np.full(0x110000, unknown, np.int32)
        self.symbol_of[letters[:, 0]] = letters[:, 1]
        self.pairs = pa.array(pairs)
        # Append a sentinel entry for pairs that cannot merge.
        self.no_merge = len(pairs)
        self.merged = np.append(merged, 0).astype(np.int32)
        self.ranks = np.append(ranks, _NO_MERGE).astype(np.int64) << 32

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = get_text_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        # No piece has a space after a non-space character, so each run of spaces starts a pre-token.
        is_space = data == ord(" ")
        is_start = np.append(is_space, True)
        is_start[1:-1] &= ~is_space[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        counts = self._count_distinct(words.dictionary)[words.indices.to_numpy()]
        return sum_segments(counts, np.searchsorted(starts, offsets))

    def _count_distinct(self, words: pa.Array) -> np.ndarray:
        joined = get_text_buffers(words)[0].tobytes().decode()
        lengths = pc.utf8_length(words).to_numpy()
        code_points = _to_code_points(joined)
        offsets = np.cumulative_sum(lengths, include_initial=True)
        symbols = self.symbol_of[code_points]
        is_long = lengths > WINDOW_SYMBOLS
        is_token_start = np.empty(len(symbols), bool)
        in_short_word = np.repeat(~is_long, lengths)
        is_token_start[in_short_word] = self._survivors(
            symbols[in_short_word], lengths[~is_long]
        )
        long_spans = map(slice, offsets[:-1][is_long], offsets[1:][is_long])
        self._merge_in_windows(
            {joined[span]: is_token_start[span] for span in long_spans}
        )

        # Byte fallback: an out-of-vocabulary character never merges and takes one token per UTF-8 byte.
        counts = is_token_start.astype(np.int8)
        is_unknown = symbols == self.unknown
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        return sum_segments(counts, offsets)

    def _merge_in_windows(self, masks_by_word: Mapping[str, np.ndarray]) -> None:
        """Fill each long pre-token's token-start mask in place, batching windows across pre-tokens."""
        window_cache: dict[str, np.ndarray] = {}
        stitchers = [
            _stitch_windows(word, mask, window_cache)
            for word, mask in masks_by_word.items()
        ]
        while pending := {
            stitcher: windows
            for stitcher in stitchers
            if (windows := next(stitcher, None))
        }:
            for batch in itertools.batched(
                set().union(*pending.values()), _WINDOWS_PER_BATCH
            ):
                lengths = np.array([len(window) for window in batch])
                mask = self._survivors(
                    self.symbol_of[_to_code_points("".join(batch))], lengths
                )
                window_cache.update(zip(batch, np.split(mask, np.cumsum(lengths)[:-1])))
            stitchers = list(pending)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each sequence in a ragged array and return the token-start mask."""
        is_token_start = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols), dtype=np.int32)
        # merges[i] indexes the merge rule for symbol i and the next symbol in its sequence.
        merges = self._find_merges(symbols, np.roll(symbols, -1))
        merges[np.cumsum(lengths) - 1] = self.no_merge
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(
                self.ranks[merges] | np.arange(len(merges)), starts
            )
            can_merge = best >> 32 != _NO_MERGE
            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = self.merged[merges[merge_idx]]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = is_token_start[positions[merge_idx + 1]] = False
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            positions = positions[keep_mask]
            relative_idx = merge_idx - starts[can_merge]
            lengths = lengths[can_merge] - 1

            # Only the pairs on either side of a new symbol have changed.
            merge_idx = np.cumsum(lengths) - lengths + relative_idx
            merges[merge_idx] = self.no_merge
            changed = np.concatenate(
                [merge_idx[relative_idx > 0] - 1, merge_idx[relative_idx < lengths - 1]]
            )
            merges[changed] = self._find_merges(symbols[changed], symbols[changed + 1])
        return is_token_start

    def _find_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = pc.index_in(left.astype(np.int64) * self.n_pieces + right, self.pairs)
        return indices.fill_null(self.no_merge).to_numpy(
            zero_copy_only=False, writable=True
        )


def _stitch_windows(
    word: str, is_token_start: np.ndarray, cache: Mapping[str, np.ndarray]
) -> Iterator[set[str]]:
    """Stitch a pre-token's windows into ``is_token_start``, yielding those to add to ``cache`` before resuming."""
    starts = range(0, len(word) - OVERLAP_SYMBOLS, WINDOW_SYMBOLS - OVERLAP_SYMBOLS)
    yield {word[start : start + WINDOW_SYMBOLS] for start in starts}
    for start in starts:
        overlap_end = start + OVERLAP_SYMBOLS
        end = start + WINDOW_SYMBOLS
        for attempt in itertools.count():
            if (window := word[start:end]) not in cache:
                yield {window}
            offset = (
                _find_first_shared_token(
                    is_token_start[start:overlap_end],
                    cache[window][: overlap_end - start],
                )
                if start
                else 0
            )
            if offset is not None:
                break
            # Token boundaries are misaligned, e.g. in a run of one character. Retry from an earlier token.
            start = max(start - 2**attempt, 0)
            while not is_token_start[start]:
                start -= 1
        is_token_start[start + offset : end] = cache[window][offset:]


def _find_first_shared_token(
    left_mask: np.ndarray, right_mask: np.ndarray
) -> int | None:
    """Return the offset of the first complete token shared by two masks over the same symbols, or None."""
    boundaries = np.flatnonzero(left_mask | right_mask)
    is_shared = (left_mask & right_mask)[boundaries]
    return next(iter(boundaries[:-1][is_shared[:-1] & is_shared[1:]]), None)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
