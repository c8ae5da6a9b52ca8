"""Bin packing for a bounded list of sizes: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, combinations

Bin = list[int]

MAX_RESTARTS = 8
MIN_REOPENED_BINS = 50


def pack_sizes(sizes: Sequence[int], capacity: int, seed: int = 42) -> list[Bin]:
    """Pack positive ``sizes`` into bins that each hold at most ``capacity``.

    If the local search stalls above the lower bound, it restarts with some full bins reopened, which gives the
    underfull bins new swap candidates. Restarts continue while they reduce the bin count, up to ``MAX_RESTARTS``.
    """
    bins, rng = _improve_by_swaps(
        best_fit_decreasing(sizes, capacity), capacity
    ), random.Random(seed)
    for _ in range(MAX_RESTARTS):
        if (len(bins) - 1) * capacity < sum(sizes):
            break
        underfull = [list(items) for items in bins if sum(items) < capacity]
        full = [items for items in bins if sum(items) == capacity]
        rng.shuffle(full)
        # Full bins with a single item offer no useful swaps, so reopen them last.
        full.sort(key=lambda items: len(items) == 1)
        num_reopened = max(len(underfull), MIN_REOPENED_BINS)
        repacked = full[num_reopened:] + _improve_by_swaps(
            underfull + [[size] for size in chain(*full[:num_reopened])], capacity
        )
        if len(repacked) >= len(bins):
            break
        bins = repacked
    return bins


def _improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    while swap_sweep(bins, capacity):
        bins = [items for items in bins if items]
    return bins


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each size, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << (free_space - size)
    return bins


def swap_sweep(bins: Sequence[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, by swapping with emptier bins. Return whether any item moved.

    A bin swaps up to two items for one or two with a larger total, which covers plain moves and one-for-one and
    two-for-one exchanges. Load only moves to a bin that is at least as full, so every swap increases the sum of
    squared loads. This guarantees termination and drains the emptiest bins.
    """
    candidates, heap = _SwapCandidates(), []
    for bin_id, items in enumerate(bins):
        if sum(items) < capacity:
            candidates.add(bin_id, items)
            heapq.heappush(heap, (-sum(items), bin_id))
    moved = False
    while heap:
        negative_load, bin_id = heapq.heappop(heap)
        target_bin = bins[bin_id]
        if not target_bin or sum(target_bin) != -negative_load:
            continue
        candidates.remove(bin_id, target_bin)
        while swap := candidates.best_swap(target_bin, capacity - sum(target_bin)):
            outgoing, source_id, incoming = swap
            candidates.remove(source_id, bins[source_id])
            _replace_items(target_bin, outgoing, incoming)
            _replace_items(bins[source_id], incoming, outgoing)
            candidates.add(source_id, bins[source_id])
            heapq.heappush(heap, (-sum(bins[source_id]), source_id))
            moved = True
    return moved


def _replace_items(items: Bin, old: Sequence[int], new: Sequence[int]) -> None:
    for size in old:
        items.remove(size)
    items.extend(new)


def _combinations_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible total of one or two items to one combination with that total."""
    counts = Counter(items)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return {
        sum(combo): combo
        for combo in [*combinations(counts, 2), *equal_pairs, *combinations(counts, 1)]
    }


class _SwapCandidates:
    """Swappable item combinations, indexed by total size. ``totals`` is a bitmask of the available totals."""

    def __init__(self) -> None:
        self.by_total: dict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        self.totals = 0

    def add(self, bin_id: int, items: Bin) -> None:
        for total, combo in _combinations_by_total(items).items():
            self.by_total[total][bin_id] = combo
            self.totals |= 1 << total

    def remove(self, bin_id: int, items: Bin) -> None:
        for total in _combinations_by_total(items):
            del self.by_total[total][bin_id]
            if not self.by_total[total]:
                self.totals ^= 1 << total

    def best_swap(
        self, items: Bin, free_space: int
    ) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        """Find the swap that fills the most ``free_space``.

        Returns (outgoing items, source bin id, incoming items), or None if no swap increases the load.
        """
        best_gain, swap = 0, None
        for total, outgoing in {0: (), **_combinations_by_total(items)}.items():
            incoming_total = (
                self.totals & ((2 << (total + free_space)) - 1)
            ).bit_length() - 1
            if incoming_total - total > best_gain:
                best_gain = incoming_total - total
                swap = (
                    outgoing,
                    *next(reversed(self.by_total[incoming_total].items())),
                )
        return swap
