"""An FM-index over a sequence of integers, with batched pattern search (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from askedbefore.llm.arrays import expand_runs, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self.blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self.blocks)
        self.before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first, so that its leaves are sorted by symbol.

    Descending from a position therefore yields the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zero_bit_symbols = symbols.compress(~bits)
            self.levels.append((RankBitVector(bits), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the indices that ``symbols`` at ``positions`` would have after a stable sort.

        ``symbols`` defaults to the symbols stored at those positions.
        """
        for level, (bits, num_zeros) in enumerate(self.levels):
            ranks = bits.rank(positions)
            positions = np.where(
                bits[positions] if symbols is None else symbols & (1 << level),
                num_zeros + ranks,
                positions - ranks,
            )
        return positions


class FMIndex:
    """An FM-index over positive integers. Stores only the Burrows-Wheeler transform and every 16th suffix position."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffixes - 1])
        self.is_sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, last_positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every occurrence, using backward search.

        Pattern i is the ``lengths[i]`` elements of ``symbols`` ending at ``last_positions[i]``, inclusive. Zero
        represents a symbol that is not in the index.
        """
        low = np.zeros(len(last_positions), np.int64)
        high = np.full(len(last_positions), self.size)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (step < lengths))
            query_symbols = symbols[last_positions[active] - step]
            low[active] = self.transform.sorted_place(low[active], query_symbols)
            high[active] = np.where(
                query_symbols,
                self.transform.sorted_place(high[active], query_symbols),
                low[active],
            )
        pattern_ids, offsets = expand_runs(high - low)
        return pattern_ids, self._locate(low[pattern_ids] + offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to sequence positions by following the LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.is_sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_place(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order
