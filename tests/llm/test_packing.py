"""Tests for sequence packing: token ID round trips, and bin packing against an exhaustive search."""

import functools
import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from sellerlake.llm import packing
from sellerlake.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from sellerlake.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support.compare import assert_rows, query_landing


def pieces_of(rows, file_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def min_bin_count(sizes, capacity):
    @functools.cache
    def solve(mask):
        """Return the minimum bin count and the last bin's load for the items in the bitmask."""
        candidates = []
        for index, size in enumerate(sizes):
            if mask >> index & 1:
                bin_count, load = solve(mask ^ 1 << index)
                candidates.append(
                    (bin_count, load + size)
                    if load + size <= capacity
                    else (bin_count + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve(2 ** len(sizes) - 1)[0]


def test_packs_small_inputs_optimally():
    rng, improved_count = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 21, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = pack(sizes, capacity)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert (
            lower_bound(sizes, capacity) <= len(bins) == min_bin_count(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert improved_count > 5


def test_large_input_uses_fewer_bins_than_best_fit():
    sizes = random.Random(2).choices(range(300, 1000), k=3000)
    assert len(pack(sizes, 2048)) < len(best_fit_decreasing(sizes, 2048)) - 20


@pytest.mark.parametrize("file_name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_sequences_contain_each_token_exactly_once(spark, file_name):
    texts = [generate_text(seed, seed) for seed in range(60)] + [
        "it's <|endoftext|> 'LL  \n\n x",
        " a" * 63,
        " a" * 64,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, rows), resolve_tokenizer_path(file_name), 64
    )
    packed_df = packing.pack_chunks(chunks_df, 64, share_pieces=1000)
    assert_rows(packed_df.select(*chunks_df.columns), pieces_of(rows, file_name, 64))

    expected = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        assert 4 * row.offset == len(expected[row.sequence_id])
        expected[row.sequence_id] += row.ids
    assert max(map(len, expected.values())) == 4 * 64
    assert_rows(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        expected.items(),
    )


def test_fast_encoder_matches_reference_on_full_vocabulary(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(packing.TOKENIZER_FILE))
    rng = random.Random(1)
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    characters = [chr(rng.randrange(0xD800)) for _ in range(20_000)]
    texts = [
        "\0".join(tokens),
        "".join(rng.choices(tokens, k=50_000)),
        "'s 1".join(characters),
    ]
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, enumerate(texts)),
        resolve_tokenizer_path(packing.TOKENIZER_FILE),
    )
    assert_rows(chunks_df, pieces_of(enumerate(texts), packing.TOKENIZER_FILE, 2048))


@pytest.mark.parametrize("options", [{}, {"lstrip": True}, {"single_word": True}])
def test_encodes_added_tokens_within_text(spark, tmp_path, options):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(packing.TOKENIZER_FILE)).read_text("utf-8")
    )
    tokenizer_config["added_tokens"][0] |= options
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    rng = random.Random(3)
    fragments = ["<|endoftext|>", "<|endoftext", "|>", " ", "  ", "\n", "it", "'s", "!"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 12)))
        for doc_id in range(300)
    ]
    assert_rows(
        packing.tokenize_and_chunk(make_documents(spark, rows), str(path)),
        pieces_of(rows, str(path), 2048),
    )


def test_tokenizes_text_rejected_by_fast_encoder(spark):
    rows = [(1, " " * 1_100_000 + "a")]
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, rows), resolve_tokenizer_path(packing.TOKENIZER_FILE)
    )
    assert_rows(chunks_df, pieces_of(rows, packing.TOKENIZER_FILE, 2048))


def test_query_uses_no_more_sequences_than_best_fit(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    rows = query_landing(landing_dir, "SELECT doc_id, text FROM documents").fetchall()
    expected = list(pieces_of(rows, packing.TOKENIZER_FILE, 2048))
    packed_df = packing.packed_sequences(spark, str(landing_dir))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    sequence_lengths = Counter()
    for row in packed_df.collect():
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048 and len(sequence_lengths) <= len(
        best_fit_decreasing([row[3] for row in expected], 2048)
    )
