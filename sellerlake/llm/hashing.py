"""64-bit word and n-gram hashes that are deterministic across executors."""

from __future__ import annotations

import numpy as np
import xxhash

# The two multipliers of the SplitMix64 finalizer.
_ROLLING_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_FINALIZER_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_words(text: bytes) -> np.ndarray:
    """Lower-case A-Z, split on ASCII whitespace and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed hash per n-gram, or an empty array if there are fewer than ``ngram_size`` words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes *= _ROLLING_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    hashes ^= hashes >> np.uint64(31)
    return (hashes * _FINALIZER_MULTIPLIER).view(np.int64)
