"""A compressed FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorised multi-pattern search."""

import numpy as np

from tillroll.llm.arrays import find_run_starts

# Separator between texts, in both the index and queries. In a query it also represents any unknown symbol.
GAP = -1
# Positions per lane. A query is split into lanes that are searched together in vectorised steps.
_LANE = 96


class WaveletTree:
    """A wavelet tree in the pointerless matrix layout (Claude and Navarro, 2012): 1.5 bits per symbol per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            bits = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view(np.uint64)
            popcounts = np.bitwise_count(bits)
            prefix_counts = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self._levels.append(
                (
                    bits,
                    prefix_counts,
                    len(is_set) - int(prefix_counts[-1]) - int(popcounts[-1]),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    @property
    def nbytes(self) -> int:
        return sum(
            bits.nbytes + prefix_counts.nbytes
            for bits, prefix_counts, _ in self._levels
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the count of smaller symbols plus its occurrences before the given position.

        Levels are ordered from least to most significant bit, so traversing them is a radix sort that computes both.
        """
        for level, (bits, prefix_counts, zero_count) in enumerate(self._levels):
            word_indices = positions >> 6
            prefix_mask = ~(-1 << (positions & 63))
            rank1 = prefix_counts.take(word_indices) + np.bitwise_count(
                bits.take(word_indices) & prefix_mask.view(np.uint64)
            )
            positions = np.where(
                (symbols & (1 << level)) != 0, zero_count + rank1, positions - rank1
            )
        return positions


class FMIndex:
    """An index over non-negative symbols and `GAP` separators that stores only the Burrows-Wheeler transform."""

    def __init__(self, text: np.ndarray) -> None:
        self._largest = int(text.max(initial=GAP))
        terminated = np.append(text + 2, 0).astype(np.int32)
        self._rows = len(terminated)
        self.transform = WaveletTree(terminated[suffix_array(terminated) - 1])

    def matching_statistics(self, query: np.ndarray, max_length: int) -> np.ndarray:
        """Return the length of the longest match starting at each query position, capped at `max_length`.

        Each lane extends its match to the left by backward search. On a mismatch, it restarts from the furthest end
        that can still affect the result: one before the current end, and at most `max_length` past the mismatch.
        """
        is_known = (query >= 0) & (query <= self._largest)
        lengths = np.zeros(len(query), np.int64)
        lane_start = np.arange(0, len(query), _LANE)
        end = np.minimum(lane_start + _LANE + max_length - 1, len(query))
        start = end.copy()
        full_range = np.array([[0], [self._rows]])
        ranges = np.repeat(full_range, len(lane_start), axis=1)
        while len(lane_start):
            pos = start - 1
            ranges = self.transform.sorted_rank(query[pos] + 2, ranges)
            extended = is_known[pos] & (ranges[0] < ranges[1])
            np.maximum.at(lengths, pos[extended], (end - pos)[extended])
            end = np.where(
                extended,
                end,
                np.where(is_known[pos], np.minimum(end - 1, pos + max_length), pos),
            )
            start = np.where(extended, pos, end)
            ranges = np.where(extended, ranges, full_range)
            if not (active := start > lane_start).all():
                lane_start = lane_start[active]
                start = start[active]
                end = end[active]
                ranges = ranges.compress(active, axis=1)
        return np.minimum(lengths, max_length)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end in a unique 0."""
    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    keys = text
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[sort_order]]
        run_starts = find_run_starts(keys[sort_order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[suffixes[tied]] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
