"""Similarity criteria for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from sellerlake.llm.hashing import hash_ngrams, hash_words

BAND_PERMUTATIONS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine whether two documents are near duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is treated as a single shingle.
        similarity: Minimum Jaccard similarity between the two shingle sets.
        miss_rate: Probability that a pair exactly at the similarity threshold shares no LSH bucket.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction("0.8")
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_rate``."""
        band_miss_rate = 1 - float(self.similarity) ** (2 * BAND_PERMUTATIONS)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of ``text`` as sorted 64-bit hashes."""
        word_hashes = hash_words(text)
        hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)) or 1)
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def holds(
        self, total_size: np.ndarray | int, difference_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the Jaccard threshold, given their summed size and symmetric difference size."""
        threshold = Fraction(self.similarity).limit_denominator()
        return (total_size - difference_size) * threshold.denominator >= (
            total_size + difference_size
        ) * threshold.numerator
