"""BagMinHash (Ertl, KDD 2018): signatures whose slots match with probability equal to the weighted Jaccard similarity.

Each unit of an element's integer weight is a level, and each level has a Poisson process of rate 1 whose points are
assigned to random slots. A slot keeps its earliest point. Two bags match in a slot if and only if the earliest point
across both comes from a level they share, which makes the estimate unbiased.

Levels are not simulated individually. They are grouped hierarchically, with one process per range of levels (0, 1],
(1, 2], (2, 4], (4, 8], ..., and uniform random bits assign each point to a level in its range. A weight w needs about
log2(w) processes, and each stops once it passes a time limit by which all slots are filled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    find_run_starts,
    hash_windows,
)
from tillroll.llm.words import Words, exact_words


class Bags(NamedTuple):
    """A batch of multisets, with one entry per distinct element of each."""

    count: int
    numbers: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.numbers, self.weights, self.count).astype(np.int64)

    def units(self) -> np.ndarray:
        """Hash each (element, level) pair. Jaccard similarity on these sets equals weighted Jaccard on the bags."""
        return mix64(
            np.repeat(self.elements, self.weights)
            + concat_ranges(0, self.weights).view(np.uint64)
        )


def build_shingle_bags(texts: Sequence[str], shingle_size: int) -> Bags:
    """Count each text's shingles of `shingle_size` unnormalized words. A shorter text becomes a single shingle."""
    words = Words.of(texts, exact_words())
    padding = np.maximum(shingle_size - words.counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    shingle_counts = lengths - shingle_size + 1
    shingles = hash_windows(padded, shingle_size)[
        concat_ranges(np.cumsum(lengths) - lengths, shingle_counts)
    ]
    for doc_shingles in np.split(shingles, np.cumsum(shingle_counts)):
        doc_shingles.sort()
    bag_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = find_run_starts(bag_ids, shingles)
    return Bags(
        len(texts),
        bag_ids[starts],
        shingles[starts],
        np.diff(starts, append=len(shingles)),
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one signature row per bag, holding the hash of each slot's earliest point. Bags must be non-empty."""
    process_counts = np.frexp(bags.weights - 1)[1] + 1
    bag_ids = np.repeat(bags.numbers, process_counts)
    weights = np.repeat(bags.weights, process_counts)
    range_indices = concat_ranges(0, process_counts)
    seeds = mix64(
        np.repeat(bags.elements, process_counts) + range_indices.view(np.uint64)
    )
    lower_bounds = (1 << range_indices) >> 1

    min_times = np.full(bags.count * num_slots, np.inf)
    signatures = np.zeros(bags.count * num_slots, np.uint64)
    # About 90% of bags fill every slot within this time limit. The rest are retried with a higher limit.
    time_limits = num_slots * (np.log(num_slots) + 2.3) / bags.sizes
    while len(
        pending := np.flatnonzero(
            np.isinf(min_times).reshape(-1, num_slots).any(axis=1)[bag_ids]
        )
    ):
        rng_states, arrival_times = seeds[pending], np.zeros(len(pending))
        bag_id, lower_bound, weight = (
            bag_ids[pending],
            lower_bounds[pending],
            weights[pending],
        )
        while len(bag_id):
            rng_states += np.uint64(GOLDEN_RATIO_64)
            points, rate = mix64(rng_states), np.maximum(lower_bound, 1)
            arrival_times -= (
                np.log(((points >> 11).view(np.int64) + 1) * 2.0**-53) / rate
            )
            active = np.flatnonzero(arrival_times < time_limits[bag_id])
            rng_states, arrival_times, bag_id, lower_bound, weight, points, rate = (
                column[active]
                for column in (
                    rng_states,
                    arrival_times,
                    bag_id,
                    lower_bound,
                    weight,
                    points,
                    rate,
                )
            )
            random_bits = mix64(points)
            within_weight = (
                lower_bound + (random_bits.view(np.int64) & (rate - 1)) < weight
            )
            slot_indices = bag_id * num_slots + (
                ((random_bits >> 32) * num_slots) >> 32
            ).view(np.int64)
            np.minimum.at(
                min_times, slot_indices, np.where(within_weight, arrival_times, np.inf)
            )
            min_indices = np.flatnonzero(min_times[slot_indices] == arrival_times)
            signatures[slot_indices[min_indices]] = points[min_indices]
        time_limits *= 1.5
    return signatures.reshape(-1, num_slots)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. A point maps to only one slot, so different bands never share a key."""
    num_signatures, num_slots = signatures.shape
    return mix64(
        signatures.reshape(num_signatures, num_bands, num_slots // num_bands).sum(
            axis=2
        )
    )
