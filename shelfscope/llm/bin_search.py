"""Bin packing within a single task: best fit, followed by a swap-based local search.

The search increases the sum of squared bin loads by shifting load from emptier to fuller bins. This
concentrates free space in a few bins, which eventually become empty. A bin is a list of item lengths.
"""

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import combinations
from random import Random

Bin = list[int]
Items = tuple[int, ...]


def pack_lengths(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack `lengths`, each from 1 to `capacity`, into bins and return the better of two searches.

    Best-fit decreasing gives the best initial packing, but it uses up short items early and leaves
    similar bins with few useful swaps. A shuffled order gives the local search more options.
    """
    orders = sorted(lengths, reverse=True), Random(0).sample(lengths, len(lengths))
    return min(
        (improve_packing(best_fit(order, capacity), capacity) for order in orders),
        key=len,
    )


def best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
    bins, bins_by_free_space = [], _BucketQueue()
    for length in lengths:
        free_space = bins_by_free_space.lowest_from(length)
        if free_space is None:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space.pop(free_space)
        target_bin.append(length)
        bins_by_free_space.push(free_space - length, target_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items until no improving swap remains or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [b for b in bins if b]
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin from emptier bins, in descending load order. Return whether any bin changed."""
    candidates = _SwapCandidateIndex(bins)
    improved = False
    heap = [(-sum(b), bin_id) for bin_id, b in enumerate(bins)]
    for _, bin_id in sorted(heap):
        candidates.offer(bin_id)
    heapify(heap)
    while heap:
        negative_load, bin_id = heappop(heap)
        target_bin = bins[bin_id]
        if not target_bin or sum(target_bin) != -negative_load:
            continue
        candidates.withdraw(bin_id)
        while swap := candidates.best_swap(target_bin, capacity - sum(target_bin)):
            outgoing, source_id, incoming = swap
            _move_items(outgoing, target_bin, bins[source_id])
            _move_items(incoming, bins[source_id], target_bin)
            candidates.offer(source_id)
            heappush(heap, (-sum(bins[source_id]), source_id))
            improved = True
    return improved


def _move_items(items: Items, source: Bin, target: Bin) -> None:
    for length in items:
        source.remove(length)
    target.extend(items)


def _singles_and_pairs(lengths: Bin) -> list[Items]:
    """Return the distinct combinations of one or two items from a bin."""
    ordered = sorted(lengths)
    at_most_twice = [x for i, x in enumerate(ordered) if i < 2 or x != ordered[i - 2]]
    return list(
        dict.fromkeys(
            [*combinations(at_most_twice, 1), *combinations(at_most_twice, 2)]
        )
    )


class _BucketQueue:
    """Stacks keyed by small integers, with a bitmask for fast lookup of the nearest non-empty one."""

    def __init__(self):
        self._stacks, self._filled = defaultdict(list), 0

    def push(self, key: int, value) -> None:
        self._stacks[key].append(value)
        self._filled |= 1 << key

    def top(self, key: int):
        return self._stacks[key][-1]

    def pop(self, key: int):
        if len(self._stacks[key]) == 1:
            self._filled ^= 1 << key
        return self._stacks[key].pop()

    def lowest_from(self, key: int) -> int | None:
        upper_bits = self._filled >> key
        return key + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None

    def highest_up_to(self, key: int) -> int:
        return (self._filled & ((2 << key) - 1)).bit_length() - 1


class _SwapCandidateIndex:
    """Swap candidates indexed by total item length. Stale entries are deleted lazily."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._versions = [0] * len(bins)
        self._offers = _BucketQueue()

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1

    def offer(self, bin_id: int) -> None:
        self.withdraw(bin_id)
        for items in _singles_and_pairs(self._bins[bin_id]):
            self._offers.push(sum(items), (bin_id, self._versions[bin_id], items))

    def best_swap(
        self, target_bin: Bin, free_space: int
    ) -> tuple[Items, int, Items] | None:
        """Find the swap that adds the most load to `target_bin`, if any.

        Returns (outgoing items, source bin ID, incoming items). A move has no outgoing items.
        """
        best, gain = None, 0
        for outgoing in [(), *_singles_and_pairs(target_bin)] if free_space else []:
            out_size = sum(outgoing)
            while (
                in_size := self._offers.highest_up_to(out_size + free_space)
            ) > out_size + gain:
                source_id, version, incoming = self._offers.top(in_size)
                if version == self._versions[source_id]:
                    best = (outgoing, source_id, incoming)
                    gain = in_size - out_size
                else:
                    self._offers.pop(in_size)
        return best
