"""Convert texts to templates with typed slots for numbers, names and units, and align them with benchmark items."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import mix64, concat_ranges, find_run_starts, hash_windows
from tillroll.llm.words import Words, caseless_terms

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure and function words. These are never treated as names, even when capitalised.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"""
UNIT_WORDS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles mph acre acres mg kg gram grams kilogram kilograms ounce
    ounces oz pound pounds lb lbs ton tons ml liter liters litre litres cup cups pint pints gallon gallons second
    seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros
    yen rupee rupees degree degrees percent watt watts volt volts joule joules calorie calories"""
FUNCTION_WORDS = """
    a after all an and are as at before but by can did do does each every for from he her his how i if in is it its my
    no not of on or our she so that the their then there these they this those to was we were what when where which
    while who why will with you your"""

_FILTER_BITS = 24


class Template(NamedTuple):
    """The concatenated tokens of a batch of texts. A token is a word, or a run of words that fills one slot."""

    kinds: np.ndarray
    # Comparison key: the hash of the word for literals, or of the kind for slots.
    symbols: np.ndarray
    # Hash of the token's original words.
    values: np.ndarray
    # Index of each token's first word, followed by the total word count.
    word_bounds: np.ndarray
    text_numbers: np.ndarray


class Match(NamedTuple):
    """A benchmark item found in a text, between the code point offsets `start` and `stop`."""

    item_id: int | None
    start: int
    stop: int
    # Fraction of the item's words that matched.
    coverage: float
    # Fraction of slots substituted consistently, and the number of slots whose value changed.
    consistency: float
    changed_slots: int


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item."""

    window: int = 8
    # Matching windows must cover at least `words` of the item's words or the fraction `share`, whichever is fewer.
    words: int = 13
    share: float = 0.8
    consistency: float = 0.8
    # Minimum literal words per window. Windows with fewer, such as a row of numbers, are too generic to match on.
    literal_words: int = 4


def build_template_views(words: Words) -> tuple[Template, Template]:
    """Build a verbatim view, which tolerates case changes, and a slotted view, which tolerates value changes."""
    num_words = len(words.hashes)
    verbatim = Template(
        np.zeros(num_words, np.uint8),
        words.hashes,
        words.hashes,
        np.arange(num_words + 1),
        words.text_numbers,
    )

    kinds = np.full(num_words, LITERAL, np.uint8)
    kinds[np.strings.isupper(words.initials) & np.strings.islower(words.finals)] = NAME
    kinds[np.strings.isdigit(words.initials)] = NUMBER
    lookup_hashes, lookup_kinds, prefilter = _build_word_lookup()
    candidates = np.flatnonzero(prefilter[words.hashes >> 48])
    positions = np.searchsorted(lookup_hashes, words.hashes[candidates]) % len(
        lookup_hashes
    )
    is_match = lookup_hashes[positions] == words.hashes[candidates]
    kinds[candidates[is_match]] = lookup_kinds[positions[is_match]]

    is_token_start = kinds == LITERAL
    is_token_start[find_run_starts(kinds, words.text_numbers)] = True
    token_starts = np.flatnonzero(is_token_start)
    kinds = kinds[token_starts]
    values = np.add.reduceat(words.hashes, token_starts)
    symbols = np.where(
        kinds == LITERAL, values, mix64(np.arange(UNIT + 1, dtype=np.uint64))[kinds]
    )
    return verbatim, Template(
        kinds,
        symbols,
        values,
        np.append(token_starts, num_words),
        words.text_numbers[token_starts],
    )


@cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word lists' sorted hashes, their kinds, and a 16-bit prefix filter that rejects most other words."""
    words = Words.of([NUMBER_WORDS, UNIT_WORDS, FUNCTION_WORDS], caseless_terms())
    hash_order = np.argsort(words.hashes)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[words.hashes >> 48] = True
    return (
        words.hashes[hash_order],
        np.repeat([NUMBER, UNIT, LITERAL], words.counts)[hash_order],
        prefilter,
    )


class _WindowIndex:
    """The build side of the hash join: benchmark item windows for a single width and view."""

    def __init__(self, items: Template, starts: np.ndarray, width: int) -> None:
        hashes = hash_windows(items.symbols, width)[starts]
        hash_order = np.argsort(hashes)
        self.width = width
        self.hashes = hashes[hash_order]
        self.starts = starts[hash_order]
        self.filter = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
        np.bitwise_or.at(self.filter, *self._bits(hashes))

    def alignments(self, texts: Template) -> Iterator[tuple[int, int, int]]:
        """Return runs of matching windows as (text start, item start, length), all in tokens."""
        hashes = hash_windows(texts.symbols, self.width)
        byte_indices, bit_masks = self._bits(hashes)
        probes = np.flatnonzero(self.filter[byte_indices] & bit_masks)
        probes = probes[
            texts.text_numbers[probes] == texts.text_numbers[probes + self.width - 1]
        ]
        low, high = (
            np.searchsorted(self.hashes, hashes[probes], side)
            for side in ("left", "right")
        )
        text_starts = np.repeat(probes, high - low)
        item_starts = self.starts[concat_ranges(low, high - low)]
        diagonal_order = np.lexsort((text_starts, text_starts - item_starts))
        text_starts = text_starts[diagonal_order]
        item_starts = item_starts[diagonal_order]
        run_starts = find_run_starts(
            text_starts - item_starts,
            text_starts - np.arange(len(text_starts)),
            texts.text_numbers[text_starts],
        )
        lengths = np.diff(run_starts, append=len(text_starts)) + self.width - 1
        return zip(
            text_starts[run_starts].tolist(),
            item_starts[run_starts].tolist(),
            lengths.tolist(),
        )

    @staticmethod
    def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 67 - _FILTER_BITS).view(np.int64), 1 << (
            hashes.astype(np.uint8) & 7
        )


class ItemIndex:
    """An index for finding benchmark items in texts."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        criteria: MatchCriteria,
    ) -> None:
        words = Words.of(texts, caseless_terms())
        self._item_ids = item_ids
        self._evidence = criteria
        self._word_counts = words.counts
        self._views = build_template_views(words)
        self._windows = [list(self._index(view)) for view in self._views]

    def matches(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the benchmark matches for each text."""
        words = Words.of(texts, caseless_terms())
        alignments_by_pair = defaultdict(list)
        for text_view, item_view, window_indexes in zip(
            build_template_views(words), self._views, self._windows
        ):
            for text_start, item_start, length in (
                alignment
                for index in window_indexes
                for alignment in index.alignments(text_view)
            ):
                slots = np.flatnonzero(
                    item_view.kinds[item_start : item_start + length]
                )
                substitutions = (
                    item_view.kinds[item_start + slots],
                    item_view.values[item_start + slots],
                    text_view.values[text_start + slots],
                )
                alignments_by_pair[
                    text_view.text_numbers[text_start],
                    item_view.text_numbers[item_start],
                ].append(
                    _Alignment(
                        range(
                            text_view.word_bounds[text_start],
                            text_view.word_bounds[text_start + length],
                        ),
                        range(
                            item_view.word_bounds[item_start],
                            item_view.word_bounds[item_start + length],
                        ),
                        list(zip(*(column.tolist() for column in substitutions))),
                    )
                )
        matches_by_text = [[] for _ in texts]
        for (text_index, item_index), alignments in sorted(alignments_by_pair.items()):
            results = (
                self._judge(item_index, occurrence, words)
                for occurrence in self._occurrences(item_index, alignments)
            )
            matches_by_text[text_index] += filter(None, results)
        return matches_by_text

    def _index(self, items: Template) -> Iterator[_WindowIndex]:
        """Build one index per window width. An item shorter than a window is indexed as a single, narrower window."""
        lengths = np.bincount(items.text_numbers, minlength=len(self._item_ids))
        widths = np.minimum(lengths, self._evidence.window)
        item_starts = np.cumsum(lengths) - lengths
        cumulative_literals = np.append(0, np.cumsum(items.kinds == LITERAL))
        for width in np.unique(widths[widths > 0]).tolist():
            starts = concat_ranges(
                item_starts[widths == width], lengths[widths == width] - width + 1
            )
            eligible_starts = starts[
                cumulative_literals[starts + width] - cumulative_literals[starts]
                >= self._evidence.literal_words
            ]
            if len(eligible_starts):
                yield _WindowIndex(items, eligible_starts, width)

    def _occurrences(
        self, item_index: int, alignments: list["_Alignment"]
    ) -> Iterator[list["_Alignment"]]:
        """Group alignments whose implied item start is within half the item's length of the longest alignment's."""
        unassigned = dict(
            enumerate(
                sorted(alignments, key=lambda alignment: -len(alignment.item_words))
            )
        )
        shifts, ranks = zip(
            *sorted((alignment.shift, rank) for rank, alignment in unassigned.items())
        )
        tolerance = int(self._word_counts[item_index]) // 2
        for seed_rank in range(len(alignments)):
            if seed_rank in unassigned:
                shift = unassigned[seed_rank].shift
                nearby_ranks = ranks[
                    bisect_left(shifts, shift - tolerance) : bisect_right(
                        shifts, shift + tolerance
                    )
                ]
                yield [
                    unassigned.pop(rank)
                    for rank in sorted(nearby_ranks)
                    if rank in unassigned
                ]

    def _judge(
        self, item_index: int, alignments: list["_Alignment"], words: Words
    ) -> Match | None:
        """Return a match if coverage is sufficient. Alignments with slots count only if substituted consistently."""
        seen_positions, substitutions = set(), []
        for alignment in alignments:
            if alignment.fillings and not seen_positions.issuperset(
                alignment.item_words
            ):
                seen_positions.update(alignment.item_words)
                substitutions += alignment.fillings
        consistency = slot_consistency(substitutions)
        if consistency < self._evidence.consistency:
            alignments = [
                alignment for alignment in alignments if not alignment.fillings
            ]
        num_covered = len(
            set().union(*(alignment.item_words for alignment in alignments))
        )
        item_length = self._word_counts[item_index]
        if not alignments or num_covered < min(
            self._evidence.words, self._evidence.share * item_length
        ):
            return None
        start = words.starts[min(alignment.text_words[0] for alignment in alignments)]
        stop = words.stops[max(alignment.text_words[-1] for alignment in alignments)]
        changed_slots = sum(old != new for _, old, new in substitutions)
        return Match(
            self._item_ids[item_index],
            int(start),
            int(stop),
            float(num_covered / item_length),
            consistency,
            changed_slots,
        )


class _Alignment(NamedTuple):
    text_words: range
    item_words: range
    # One (kind, item value, text value) substitution per slot.
    fillings: list[tuple[int, int, int]]

    @property
    def shift(self) -> int:
        return self.text_words.start - self.item_words.start


def slot_consistency(substitutions: Sequence[tuple[int, int, int]]) -> float:
    """Return the fraction of slots that fit one mapping: equal values stay equal and distinct names stay distinct."""
    mapped_sources = set()
    used_targets = set()
    num_consistent = 0
    for (kind, old, new), count in Counter(substitutions).most_common():
        if (kind, old) not in mapped_sources and not (
            kind == NAME and new in used_targets
        ):
            mapped_sources.add((kind, old))
            used_targets.add(new)
            num_consistent += count
    return num_consistent / len(substitutions) if substitutions else 1.0
