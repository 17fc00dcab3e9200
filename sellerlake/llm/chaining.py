"""Seed chaining and alignment between a document and a source.

Positions are word offsets: ``x`` in the document and ``y`` in the source.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per skipped word in either text. Each matched word scores 1.
GAP_COST = 0.05
# An alignment scores 1 per word of either text, minus EDIT_COST per edit, and stops X_DROP below its best score.
EDIT_COST = 7
X_DROP = 30


class Match(NamedTuple):
    """A run of seeds on one diagonal. The last seed starts ``reach`` words after the first."""

    x: int
    y: int
    reach: int


class Passage(NamedTuple):
    """An aligned span (ends exclusive) with at least ``matches`` matching words."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int


class _MaxFenwickTree:
    """A Fenwick tree for exclusive prefix-maximum queries. An empty prefix returns ``nothing``."""

    def __init__(self, size: int, nothing: tuple) -> None:
        self.nodes = [nothing] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], value)
            index += index & -index

    def before(self, index: int) -> tuple:
        prefix_max = self.nodes[0]
        while index:
            prefix_max = max(prefix_max, self.nodes[index])
            index &= index - 1
        return prefix_max


def merge_diagonal_seeds(
    seeds: Iterable[tuple[int, int]], max_spacing: int
) -> list[Match]:
    """Merge consecutive ``(x, y)`` seeds that share a diagonal and are at most ``max_spacing`` apart."""
    matches: list[Match] = []
    for x, y in sorted(seeds):
        last = matches[-1] if matches else None
        if last and x - last.x == y - last.y <= last.reach + max_spacing:
            matches[-1] = Match(last.x, last.y, x - last.x)
        else:
            matches.append(Match(x, y, 0))
    return matches


def chain_matches(matches: Sequence[Match], seed_words: int) -> Iterator[list[Match]]:
    """Group matches, sorted by ``x``, into collinear chains, yielding the highest-scoring chain first.

    The gap cost is linear, so a match's best predecessor is a prefix maximum over source positions.
    """
    source_ends = sorted({match.y + match.reach for match in matches})
    score_tree = _MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for index, (x, y, reach) in enumerate(matches):
        prefix_max, predecessor = score_tree.before(bisect_left(source_ends, y))
        chain_score = prefix_max - GAP_COST * (x + y)
        scores.append(max(chain_score, 0) + reach + seed_words)
        predecessors.append(predecessor if chain_score > 0 else -1)
        score_tree.offer(
            bisect_left(source_ends, y + reach),
            (scores[-1] + GAP_COST * (x + y + 2 * reach), index),
        )

    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence[bytes],
    source: Sequence[bytes],
    chain: Iterable[tuple],
    max_gap: int,
) -> list[Passage]:
    """Extend a chain's matches in both directions and merge passages at most ``max_gap`` words apart."""
    passages: list[Passage] = []
    for start_x, start_y, reach in chain:
        x = start_x
        while x <= start_x + reach:
            y = x - start_x + start_y
            last = passages[-1] if passages else None
            if last and x < last.end:
                x = last.end
            elif words[x] != source[y]:
                x += 1
            else:
                left, source_left, left_edits = _extend_alignment(
                    words,
                    source,
                    range(x - 1, last.end - 1 if last else -1, -1),
                    range(y - 1, -1, -1),
                )
                right, source_right, right_edits = _extend_alignment(
                    words, source, range(x, len(words)), range(y, len(source))
                )
                n_matches = (
                    max(left, source_left)
                    - left_edits
                    + max(right, source_right)
                    - right_edits
                )
                passage = Passage(
                    x - left, x + right, y - source_left, y + source_right, n_matches
                )
                if (
                    last
                    and max(
                        passage.start - last.end,
                        abs(passage.source_start - last.source_end),
                    )
                    <= max_gap
                ):
                    passages[-1] = last._replace(
                        end=passage.end,
                        source_end=passage.source_end,
                        matches=last.matches + n_matches,
                    )
                else:
                    passages.append(passage)
    return passages


def _extend_alignment(
    words: Sequence[bytes], source: Sequence[bytes], xs: range, ys: range
) -> tuple[int, int, int]:
    """Return the lengths of the best X-drop extension along ``xs`` and ``ys``, and its edit count.

    For each edit count, only the furthest-reaching point on each diagonal is kept (Zhang et al., 2000).
    """
    best_score, best_extension = 0, (0, 0, 0)
    frontier = {0: 0}
    for edits in itertools.count():
        next_frontier: dict[int, int] = {}
        for diagonal, i in frontier.items():
            limit = min(len(xs), len(ys) + diagonal)
            while i < limit and words[xs[i]] == source[ys[i - diagonal]]:
                i += 1
            score = 2 * i - diagonal - EDIT_COST * edits
            if i > limit or score < best_score - X_DROP:
                continue
            if score > best_score:
                best_score = score
                best_extension = (i, i - diagonal, edits)
            for next_diagonal, offset in (
                (diagonal, i + 1),
                (diagonal + 1, i + 1),
                (diagonal - 1, i),
            ):
                next_frontier[next_diagonal] = max(
                    next_frontier.get(next_diagonal, 0), offset
                )
        if not next_frontier:
            return best_extension
        frontier = next_frontier
