"""Bin completion (Korf, 2002): branch-and-bound bin packing for the items of a single task.

Items are stored as counts per size and sets of sizes as bitmasks, so the cost of a search step is
independent of the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

PackedBin = tuple[int, ...]

# Search budget: completions to try per bin of the best-fit packing, and the minimum total.
STEPS_PER_BIN = 3
MIN_STEPS = 5000


def pack(sizes: Sequence[int], capacity: int) -> list[PackedBin]:
    """Pack ``sizes`` into as few bins as the search can find, returning the item sizes in each bin.

    Best-fit decreasing provides the initial incumbent, which each improved packing replaces. The
    result is optimal unless the step budget is exhausted, and is never worse than best fit.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    steps = max(STEPS_PER_BIN * len(incumbent), MIN_STEPS)
    while len(incumbent) > min_bins:
        search = _BinCompletionSearch(sizes, capacity, steps)
        improved = search.within(waste=(len(incumbent) - 1) * capacity - sum(sizes))
        if improved is None:
            break
        incumbent, steps = improved, search.steps
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[PackedBin]:
    """Place each item, largest first, in the fullest bin that has enough free space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target = capacity, []
            bins.append(target)
        target.append(size)
        bins_by_free_space[free_space - size].append(target)
        free_space_mask |= 1 << free_space - size
    return [tuple(target) for target in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count: total size plus the unavoidable waste next to large items."""
    counts, waste, surplus = Counter(sizes), 0, 0
    for free_space in range(1, (capacity + 1) // 2):
        surplus += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """A depth-first search in which each level completes the bin of the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        # Bit s of ``present`` and bit capacity - s of ``mirrored`` are set while an item of size s remains.
        self.present = self.mirrored = 0
        self._change(sizes, +1)

    def within(self, waste: int) -> list[PackedBin] | None:
        """Return a packing with at most ``waste`` unused capacity, or None if none is found."""
        bins: list[PackedBin] = []
        branches = [self._fillings(waste)]
        while self.present:
            if completion := next(branches[-1], None):
                self._change(completion, -1)
                bins.append(completion)
                waste -= self.capacity - sum(completion)
                branches.append(self._fillings(waste))
            elif bins and self.steps > 0:
                branches.pop()
                waste += self.capacity - sum(bins[-1])
                self._change(bins.pop(), +1)
            else:
                return None
        return bins

    def _fillings(self, allowed_waste: int) -> Iterator[PackedBin]:
        """Yield the undominated bin completions for the largest remaining item, fullest first."""
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        self.steps -= 1
        if free_space == 0 or self.counts[free_space] > (free_space == largest):
            yield (largest, free_space) if free_space else (largest,)
            return
        # Try an exact fit with two similar-sized items first: it is cheap to find and saves small items for later.
        pair_mask = (
            self.present & self.mirrored >> largest & (1 << (free_space + 1) // 2) - 1
        )
        smaller = pair_mask.bit_length() - 1
        has_pair = pair_mask and self.counts[free_space - smaller] > (
            free_space - smaller == largest
        )
        pair_completion = (largest, free_space - smaller, smaller) if has_pair else None
        if pair_completion:
            yield pair_completion
        for waste in range(min(allowed_waste, free_space) + 1):
            for completion in self._exact((largest,), free_space - waste):
                if completion != pair_completion and not self._is_dominated(
                    completion, waste
                ):
                    yield completion
            if self.steps <= 0:
                return

    def _exact(self, partial_bin: PackedBin, target_sum: int) -> Iterator[PackedBin]:
        """Yield each extension of ``partial_bin`` by descending sizes that add up to ``target_sum``."""
        if target_sum == 0:
            self.steps -= 1
            yield partial_bin
            return
        for size in self._next_sizes(partial_bin, target_sum):
            if self.steps <= 0:
                return
            yield from self._exact((*partial_bin, size), target_sum - size)

    def _next_sizes(self, partial_bin: PackedBin, target_sum: int) -> list[int]:
        """Return the sizes, descending, that can be the largest in a remaining subset summing to ``target_sum``."""
        sizes = []
        subset_sums = 1
        range_mask = (2 << target_sum) - 1
        candidates = self.present & (2 << min(partial_bin[-1], target_sum)) - 1
        while candidates:
            size = (candidates & -candidates).bit_length() - 1
            candidates &= candidates - 1
            sums_with_size = 0
            for copies in range(
                1,
                min(self.counts[size] - partial_bin.count(size), target_sum // size)
                + 1,
            ):
                sums_with_size |= subset_sums << size * copies
            if sums_with_size >> target_sum & 1:
                sizes.append(size)
            subset_sums |= sums_with_size & range_mask
        return sizes[::-1]

    def _is_dominated(self, completion: PackedBin, waste: int) -> bool:
        """Check whether one remaining item could replace a subset of the added items or fit in the unused space."""
        remaining = self.present
        for size in set(completion):
            if self.counts[size] == completion.count(size):
                remaining ^= 1 << size
        subset_sums, multi_sums = 1, 0
        for size in completion[1:]:
            multi_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        return bool(remaining & multi_sums) or any(
            remaining & subset_sums << gain for gain in range(1, waste + 1)
        )

    def _change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            if 0 in (self.counts[size], self.counts[size] + delta):
                self.present ^= 1 << size
                self.mirrored ^= 1 << self.capacity - size
            self.counts[size] += delta
