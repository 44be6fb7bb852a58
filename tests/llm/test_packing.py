import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_executed_plan
from tillroll.llm.encoding import load_encoder
from tillroll.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from tillroll.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def group_pieces(pieces, key_column, offset_column):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == sum(
            previous.length for previous in groups[piece[key_column]]
        )
        groups[piece[key_column]].append(piece)
    return groups


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "\x1c", "\x85", "'s", "'LL", "12", "<|endoftext|>"]
        )
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer_file, plain_ids, parts):
    assert load_encoder(tokenizer_file)("".join(parts)).tolist() == plain_ids(
        "".join(parts)
    )


def test_encoder_matches_reference_on_unicode_ranges_and_long_character_runs(
    tokenizer_file, plain_ids
):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A600, 0x33500, 7)]
    for text in [
        "".join(f"{chr(code_point)}'s " for code_point in code_points),
        "a" * 300_000,
        " " * 300_000 + "x",
    ]:
        assert load_encoder(tokenizer_file)(text).tolist() == plain_ids(text)


def test_encoder_falls_back_to_library_for_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert load_encoder(path)("Two  Words").tolist() == expected


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array(
        [(60, 1, 5)] * 20 + [(40, 1, 35)] * 20 + [(40, 1, 5)] * 20 + [(60, 1, 35)] * 20
    )
    bins = list(pack_bins(demands, np.array([100, 4, 40])))
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(80))
    assert all(
        demands[bin_items].sum(axis=0).tolist() == [100, 2, 40] for bin_items in bins
    )


def test_packs_every_token_exactly_once_with_little_padding(
    spark, tokenizer_file, plain_ids
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(300)) for _ in range(600)),
    ]
    packed_df = pack_examples(
        create_documents_df(spark, enumerate(texts), "prompt", "start"),
        tokenizer_file,
        end_id=1,
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    pieces = packed_df.collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for doc_id, text in enumerate(texts):
        token_ids = [
            token for piece in pieces_by_doc[doc_id] for token in get_token_ids(piece)
        ]
        assert token_ids == [*plain_ids(text), 1] and {
            piece.doc_tokens for piece in pieces_by_doc[doc_id]
        } == {len(token_ids)}
    lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences.values()
    ]
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.98 * 2048


@pytest.mark.parametrize(("max_gap", "count"), [(None, 100), (0, 54), (16, 54)])
def test_max_gap_splits_texts_over_half_the_sequence_length_to_fill_gaps(
    spark, tokenizer_file, plain_ids, max_gap, count
):
    rng = random.Random(2)
    texts = ["".join(rng.choices([" a", " the", " of"], k=1099)) for _ in range(100)]
    pieces = pack_examples(
        create_documents_df(spark, enumerate(texts)).coalesce(1),
        tokenizer_file,
        1,
        max_gap=max_gap,
    ).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for doc_id, text in enumerate(texts):
        assert [
            token for piece in pieces_by_doc[doc_id] for token in get_token_ids(piece)
        ] == [*plain_ids(text), 1]
    assert len(sequences) == count and all(
        0 < piece.length <= 2048 - piece.offset for piece in pieces
    )


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_examples_respect_token_segment_and_loss_token_limits(
    spark, tokenizer_file, plain_ids, max_gap
):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=20)
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(30)) or None,
            generate_text(rng, rng.randrange(9)),
        )
        for n in range(200)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(2)
    packed_df = pack_examples(
        examples_df, tokenizer_file, 1, limits, prompt="question", max_gap=max_gap
    )
    loss_tokens_by_doc = defaultdict(list)
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = get_token_ids(sequence)
        assert len(token_ids) <= 64 and len(sequence.segments) <= 3
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 20
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            loss_tokens_by_doc[doc_id].append(
                (start, token_ids[offset + length - loss_tokens : offset + length])
            )
    for doc_id, _, answer in rows:
        assert [
            token
            for _, token_ids in sorted(loss_tokens_by_doc[doc_id])
            for token in token_ids
        ] == [*plain_ids(answer), 1]


def test_keeps_null_and_duplicate_ids_handles_empty_input_and_rejects_zero_limit(
    spark, tokenizer_file
):
    assert (
        pack_examples(
            create_documents_df(spark, [(None, "a"), (1, "b"), (1, "b")]),
            tokenizer_file,
            1,
        ).count()
        == 3
    )
    assert pack_examples(create_documents_df(spark, []), tokenizer_file, 1).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
