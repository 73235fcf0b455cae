"""Bin packing on a histogram of lengths, at a cost that depends on the capacity and not on the number of items.

The reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing problem", 1990) first
fixes bins of up to three items that are guaranteed to be in some optimal packing. Best fit decreasing packs the rest.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identical bins: ``runs`` holds each bin's (length, item count) pairs and ``bins`` is the bin count."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that hold exactly ``counts[length]`` items of each length from 1 to ``capacity``."""
    fixed, remaining_counts = fix_dominant_bins(counts, capacity)
    return fixed + best_fit_decreasing(remaining_counts, capacity)


class _ItemPool:
    """The items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def descending(self, max_length: int, excluded: Sequence[int]) -> Iterator[int]:
        """Yield the distinct available lengths up to ``max_length``, longest first, ignoring the ``excluded`` items."""
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[index]] > excluded.count(length):
                yield length

    def largest(self, max_length: int, excluded: Sequence[int]) -> int:
        return next(self.descending(max_length, excluded), 0)

    def ascending_items(self, excluded: Sequence[int]) -> Iterator[int]:
        for length in self.lengths:
            yield from repeat(length, self.counts[length] - excluded.count(length))


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the counts of the remaining items.

    Removing items only removes alternatives, so a dominant set stays dominant and is fixed until its items run out.
    Passes are repeated because removing items may make other sets dominant.
    """
    pool = _ItemPool(counts)
    fixed = []
    prev_fixed_count = -1
    while len(fixed) > prev_fixed_count:
        prev_fixed_count = len(fixed)
        for length in pool.lengths[::-1]:
            while length in pool.counts and (
                dominant_set := _find_dominant_set(pool, length, capacity)
            ):
                runs = tuple(Counter(dominant_set).items())
                bin_count = min(
                    pool.counts[item_length] // count for item_length, count in runs
                )
                for item_length, count in runs:
                    pool.take(item_length, count * bin_count)
                fixed.append(BinPattern(runs, bin_count))
    return fixed, dict(pool.counts)


def _find_dominant_set(pool: _ItemPool, length: int, capacity: int) -> list[int] | None:
    """Return up to three items, one of ``length``, that dominate all other feasible sets with that item, or None."""
    residual = capacity - length
    first = pool.largest(residual, [length])
    if not first:
        return [length]
    if first == residual:
        return [length, first]
    smallest = list(islice(pool.ascending_items([length]), 3))
    if len(smallest) == 3 and sum(smallest) <= residual:
        return None

    # At most two more items fit. A pair is dominated if its sum is <= `first` or its smaller item is <= `second`.
    second = pool.largest(residual - first, [length, first])
    for smaller in pool.descending(residual // 2, [length]):
        if smaller <= second:
            break
        larger = pool.largest(residual - smaller, [length, smaller])
        if larger >= smaller and larger + smaller > first:
            return None
    return [length, first, second] if second else [length, first]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that can hold it. Identical bins are filled as a batch."""
    patterns_by_residual: dict[int, list[BinPattern]] = defaultdict(list)
    residuals: list[int] = []

    def add_pattern(residual: int, pattern: BinPattern) -> None:
        if pattern.bins and pattern.runs:
            patterns_by_residual[residual].append(pattern)
            insort(residuals, residual)

    for length, remaining_count in sorted(counts.items(), reverse=True):
        while remaining_count:
            if (index := bisect_left(residuals, length)) < len(residuals):
                runs, bin_count = patterns_by_residual[
                    residual := residuals.pop(index)
                ].pop()
            else:
                residual, runs, bin_count = capacity, (), remaining_count
            # The chosen bin remains the best fit for items of this length until no more of them fit.
            items_per_bin = min(residual // length, remaining_count)
            filled_count = min(bin_count, remaining_count // items_per_bin)
            add_pattern(residual, BinPattern(runs, bin_count - filled_count))
            add_pattern(
                residual - items_per_bin * length,
                BinPattern((*runs, (length, items_per_bin)), filled_count),
            )
            remaining_count -= items_per_bin * filled_count
    return [
        pattern
        for residual in sorted(patterns_by_residual)
        for pattern in patterns_by_residual[residual]
    ]
