"""NumPy helpers for hashing and for ragged arrays (many short sequences concatenated into one flat array)."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(GOLDEN_RATIO_64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes. The result is indexed by window start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def chunk_by_size(
    sizes: Sequence[int] | np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items totaling at most `max_size`. An oversized item gets its own chunk."""
    cumulative_sizes = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + max_size, "right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop
