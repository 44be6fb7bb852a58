import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, split
from tests.support import collect_rows
from tillroll.llm import blocks
from tillroll.llm.runtime import coerce_text
from tillroll.llm.words import (
    Words,
    ascii_lowered_words,
    caseless_terms,
    exact_words,
    split_words,
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab \n\x00 é😀", max_size=12), max_size=6))
def test_word_offsets_match_split_and_hashes_are_unique_per_word(texts):
    words = Words.of(texts, exact_words())
    tokens = [
        texts[i][start:stop]
        for i, start, stop in zip(words.text_numbers, words.starts, words.stops)
    ]
    assert tokens == [word for text in texts for word in split(text)]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_word_hash_is_independent_of_position():
    hashes = Words.of(
        ["word", "x" * 600_000 + " word", "other word"], exact_words()
    ).hashes
    assert hashes[0] == hashes[2] == hashes[4] != hashes[3]


def test_alphabet_controls_token_normalisation():
    assert len(set(Words.of(["Abc aBC abc É é"], ascii_lowered_words()).hashes)) == 3
    assert len(set(Words.of(["École, “école”—ÉCOLE!"], caseless_terms()).hashes)) == 1


def test_split_words_matches_reference_tokeniser(spark):
    actual = collect_rows(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "text", split_words(coerce_text())
        )
    )
    assert all(words == split(text) for text, words in actual)


def test_block_columns_round_trip_and_shards_cover_all_keys():
    columns = [
        np.array([0, -1, 2**62]),
        np.array([], np.int64),
        np.array([True, False]),
    ]
    assert [
        column.tolist() for column in blocks.unpack(blocks.compress_columns(columns))
    ] == [[0, -1, 2**62], [], [1, 0]]
    keys = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    assert list(blocks.shard_slices(keys, 3)) == [
        (0, slice(0, 2)),
        (1, slice(2, 3)),
        (2, slice(3, 4)),
    ]
