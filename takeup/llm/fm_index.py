"""An FM-index over a sequence of integer symbols, with vectorised search for batches of phrases.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree layout
follows Claude and Navarro, "The wavelet matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from takeup.llm.arrays import lengths_to_offsets, find_runs, sort_order

SUFFIX_SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0 sentinel.

    Uses prefix doubling, sorting only the suffixes that are still tied in each round.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        left_ranks = ranks[suffixes]
        right_ranks = ranks.take(suffixes + prefix_length, mode="clip")
        pair_order = sort_order(left_ranks, right_ranks)
        order[tied] = suffixes = suffixes[pair_order]
        starts, lengths = find_runs(left_ranks[pair_order], right_ranks[pair_order])
        ranks[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied.compress(np.repeat(lengths > 1, lengths))
        prefix_length *= 2
    return order


class _BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_idx = positions >> 6
        words = self._words[word_idx]
        masks = np.uint64(1) << (positions & 63).view(np.uint64)
        return (words & masks) != 0, self._before[word_idx] + np.bitwise_count(
            words & (masks - np.uint64(1))
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, stored as one bit vector per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        starts, _ = find_runs(symbols)
        self._leaf_starts = np.full(int(symbols.max()) + 1, -1)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, vector in enumerate(self._levels):
            _, n_ones = vector.probe(positions)
            positions = np.where(
                symbols >> level & 1, vector.n_zeros + n_ones, positions - n_ones
            )
        leaf_starts = self._leaf_starts[symbols]
        return np.where(leaf_starts < 0, 0, positions - leaf_starts)

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, vector in enumerate(self._levels):
            bits, n_ones = vector.probe(positions)
            symbols += bits * (1 << level)
            positions = np.where(bits, vector.n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An index of positive symbols: the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase (a slice of ``symbols``) using backward search."""
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._smaller[-1]
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            targets = symbols[starts[active] + lengths[active] - n_matched - 1]
            bounds[:, active] = self._smaller[targets] + self._preceding.rank(
                targets, bounds.take(active, axis=1)
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
        return positions
