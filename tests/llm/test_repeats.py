import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split,
)
from tests.support import assert_rows_equal
from tillroll.llm import blocks, repeats
from tillroll.llm.fm_index import GAP, FMIndex, suffix_array
from tillroll.llm.repeats import remove_repeats


def brute_force_remove_repeats(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split(text)
        for i in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, text in rows:
        words, removed = split(text), set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[i : i + window])] < doc_id:
                removed.update(range(i, i + window))
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    text = rng.choices([GAP, 0, 1, 3], [1, 20, 20, 2], k=rng.randrange(400))
    query = (
        rng.choices([GAP, 0, 1, 2, 3, 9], [1, 30, 30, 1, 1, 1], k=rng.randrange(300))
        + text[:150]
    )
    limit = rng.choice([1, 5, 13, 200])
    haystack = "".join(" " if symbol == GAP else str(symbol) for symbol in text)
    needle = "".join("?" if symbol == GAP else str(symbol) for symbol in query)
    expected = [
        max(
            size
            for size in range(min(limit, len(query) - i) + 1)
            if needle[i : i + size] in haystack
        )
        for i in range(len(query))
    ]
    assert (
        FMIndex(np.array(text, int))
        .matching_statistics(np.array(query, int), limit)
        .tolist()
        == expected
    )


def test_fm_index_transform_is_under_half_the_input_size():
    text = np.random.default_rng(0).integers(1000, size=50_000, dtype=np.int32)
    assert FMIndex(text).transform.nbytes < text.nbytes / 2


@pytest.mark.parametrize(
    ("window", "words_per_copy", "fan_out"),
    [(13, 20_000, 1024), (13, 50, 2), (2, 500, 3)],
)
def test_remove_repeats_matches_brute_force(
    spark, no_broadcast, monkeypatch, window, words_per_copy, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 200)
    long_text = generate_text(rng, 60_000)
    variant = apply_random_edits(rng, base, 8)
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(20), 3)}\n{passage}\t{generate_text(rng, 9, 3)}"
            for _ in range(120)
        ),
        *(
            apply_random_edits(rng, rng.choice([base, variant]), rng.randrange(6))
            for _ in range(40)
        ),
        *(generate_text(rng, rng.randrange(80), 2) for _ in range(60)),
        *(" ".join(passage.split()[:count]) for count in (12, 13, 14)),
        *(long_text, apply_random_edits(rng, long_text, 30), "la " * 3000, "la " * 13),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    rows += [*rows[:3], (None, passage), (rows[0][0], base)]
    result = remove_repeats(
        create_documents_df(spark, rows, "version", "owner", "intervals"),
        window,
        words_per_copy,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result
    ]
    assert_rows_equal(actual, brute_force_remove_repeats(rows, window))


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    rows = [(1, "a b c d a b c d"), (2, "é😀\n\nb  c\td, x\nb c d\ny")]
    result = sorted(
        remove_repeats(create_documents_df(spark, rows), window=3).collect()
    )
    assert [(row.text, list(map(tuple, row.removed))) for row in result] == [
        ("a b c d a b c d", []),
        ("é😀\n\nb  c\td, x\n\ny", [(5, 8)]),
    ]


def test_duplicate_rows_are_sent_to_their_shard_once(spark, monkeypatch):
    captured = []
    original_passages = repeats._passages
    monkeypatch.setattr(
        repeats,
        "_passages",
        lambda *args: captured.append(original_passages(*args)) or captured[-1],
    )
    text = generate_text(random.Random(0), 40)
    result = remove_repeats(create_documents_df(spark, [(1, text), (2, text)] * 50))
    assert_rows_equal(result.select("doc_id", "n_removed"), [(1, 0), (2, 40)] * 50)
    assert captured[0].count() == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
