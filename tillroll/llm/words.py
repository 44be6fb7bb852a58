"""Tokenise texts into words, either as a column expression or as arrays of 64-bit hashes inside a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

from tillroll.llm.arrays import chunk_by_size, mix64, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITE_SPACE = " \t\n\v\f\r"

_NUM_CODE_POINTS = 0x110000
_HASH_BASE = 0xD6E8FEB86659FD93
_CHARS_PER_CHUNK = 1 << 18


def split_words(text: Column) -> Column:
    """Split a non-null text into words on whitespace."""
    return array_remove(split(text, r"\s"), "")


@cache
def exact_words() -> np.ndarray:
    """Return the exact-match alphabet. An alphabet maps each code point to a random weight, or 0 for delimiters."""
    weights = mix64(np.arange(_NUM_CODE_POINTS, dtype=np.uint64))
    weights[list(map(ord, _WHITE_SPACE))] = 0
    return weights


@cache
def ascii_lowered_words() -> np.ndarray:
    """Return an alphabet that case-folds A-Z to a-z."""
    weights = exact_words().copy()
    weights[ord("A") : ord("Z") + 1] = weights[ord("a") : ord("z") + 1]
    return weights


@cache
def caseless_terms() -> np.ndarray:
    """Return a case-insensitive alphabet for alphanumeric terms in any script."""
    characters = np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    weights = exact_words().copy()
    for code_point in np.flatnonzero(np.strings.isupper(characters)).tolist():
        weights[code_point] = weights[ord(chr(code_point).lower()[0])]
    weights[~np.strings.isalnum(characters)] = 0
    return weights


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. `counts` has one entry per text; the others have one per word."""

    counts: np.ndarray
    hashes: np.ndarray
    # Code point offsets within the word's source text.
    starts: np.ndarray
    stops: np.ndarray
    initials: np.ndarray
    finals: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> "Words":
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        chunk_ranges = list(chunk_by_size(sizes, _CHARS_PER_CHUNK - 1)) or [(0, 0)]
        chunks = [
            _hash_words(texts[start:stop], sizes[start:stop], alphabet)
            for start, stop in chunk_ranges
        ]
        return cls(*map(np.concatenate, zip(*chunks)))

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.append(0, np.cumsum(self.counts))

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def _hash_words(
    texts: Sequence[str], sizes: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute a polynomial hash of each word's character weights, divided by the power at its start offset."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    weights = alphabet.take(code_points)
    is_word_char = weights != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    powers, inverse_powers = (
        _get_default_powers()
        if len(code_points) <= _CHARS_PER_CHUNK
        else _compute_powers(len(code_points))
    )
    weights *= powers[: len(code_points)]
    hashes = mix64(np.add.reduceat(weights, starts) * inverse_powers[starts])
    text_starts = np.cumsum(sizes) - sizes + 1
    counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    base_offsets = np.repeat(text_starts, counts)
    offsets = (starts - base_offsets).astype(np.int32), (stops - base_offsets).astype(
        np.int32
    )
    return (
        counts,
        hashes,
        *offsets,
        code_points[starts].view("U1"),
        code_points[stops - 1].view("U1"),
    )


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _get_default_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_CHARS_PER_CHUNK)
