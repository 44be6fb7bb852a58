"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import random
import time

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows_equal, get_executed_plan
from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items
from tillroll.llm.templates import MatchCriteria, ItemIndex

QUESTION_TEMPLATE = (
    "{a} carries {x} {unit} of flour to the mill and {b} carries {y} {unit} of flour. "
    "How many more {unit} must {b} fetch to have as much as {a} brought along?"
)
ITEM = QUESTION_TEMPLATE.format(a="Ada", b="Bo", x=12, y=5, unit="kg")
OTHER_ITEM = "name the river that runs through both of the towns shown on the old map"
FILLER = generate_text(random.Random(0), 40)


def matches(text, items=(ITEM, OTHER_ITEM)):
    return ItemIndex(range(len(items)), items, MatchCriteria()).matches([text])[0]


@pytest.mark.parametrize(
    "respell", [str, str.upper, str.lower, lambda text: text.replace(" ", " |\n")]
)
def test_matching_ignores_case_and_punctuation(respell):
    text = f"😀 {FILLER} {respell(ITEM)} {FILLER}"
    (match,) = matches(text)
    assert (match.item_id, match.coverage, match.changed_slots) == (0, 1, 0)
    assert text[match.start : match.stop] == respell(ITEM)[:-1]


def test_matches_item_with_substituted_numbers_names_and_units():
    (match,) = matches(
        QUESTION_TEMPLATE.format(
            a="Émile Quill", b="Zoë", x="1,250.5", y="twenty-one", unit="pounds"
        )
    )
    assert (match.item_id, match.coverage, match.consistency, match.changed_slots) == (
        0,
        1,
        1,
        9,
    )


def test_template_with_inconsistent_slot_values_does_not_match():
    names = iter(["Cy", "Di", "Ed", "Flo"])
    units = iter(["grams", "cups", "tons"])
    slot_values = {
        "{a}": names,
        "{b}": names,
        "{unit}": units,
        "{x}": iter("3"),
        "{y}": iter("4"),
    }
    assert (
        matches(
            " ".join(
                next(slot_values[word]) if word in slot_values else word
                for word in QUESTION_TEMPLATE.split()
            )
        )
        == []
    )


def test_partial_match_requires_thirteen_words_and_each_occurrence_is_reported():
    words = ITEM.lower().split()
    assert matches(" ".join(words[5:17])) == []
    assert [match.coverage for match in matches(" ".join(words[5:18]))] == [
        13 / len(words)
    ]
    assert [
        match.item_id
        for match in matches(f"{ITEM} {FILLER} {OTHER_ITEM} {FILLER} {ITEM}")
    ] == [0, 0, 1]


def test_short_items_match_in_full_and_numeric_items_require_exact_values():
    items = [
        "why is the sky blue",
        "yes it is",
        "1 kg 2 kg 3 kg 4 kg 5 kg 6 kg 7 kg",
        "",
    ]
    assert [
        match.item_id for match in matches("So why is the sky blue? Yes it is.", items)
    ] == [0]
    assert matches("9 km 8 km 7 km 6 km 5 km 4 km 3 km", items) == []


def test_match_window_does_not_cross_document_boundaries():
    words = OTHER_ITEM.split()
    index = ItemIndex([0], [OTHER_ITEM], MatchCriteria())
    assert index.matches([" ".join(words[:7]), "", " ".join(words[7:])]) == [[], [], []]


@pytest.mark.parametrize("block_chars", [1, 10_000])
def test_returns_matches_for_every_row_regardless_of_benchmark_block_size(
    spark, block_chars
):
    long_text = f"{generate_text(random.Random(1), 200_000)} {ITEM}"
    rows = [
        (1, f"{ITEM} {OTHER_ITEM}"),
        (None, OTHER_ITEM),
        (2, long_text),
        (2, long_text),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, ITEM), (7, ITEM), (8, OTHER_ITEM), (9, None)], "item_id long, text string"
    )
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows, "matches"),
        benchmark_df,
        block_chars=block_chars,
    )
    expected = [
        (1, [7, 8]),
        (None, [8]),
        (2, [7]),
        (2, [7]),
        *[(3, [])] * len(EDGE_CASE_TEXTS),
    ]
    assert_rows_equal(
        matches_df.selectExpr("doc_id", "sort_array(matches.item_id)"), expected
    )


def test_drops_only_contaminated_rows_without_shuffling_corpus(spark):
    docs = create_documents_df(spark, enumerate([FILLER, ITEM, None]), "matches", "row")
    benchmark_df = spark.createDataFrame([(None, ITEM)], "item_id long, text string")
    clean_df = drop_contaminated(docs, benchmark_df)
    assert_rows_equal(
        clean_df,
        [(0, FILLER, "unrelated", "unrelated"), (2, None, "unrelated", "unrelated")],
    )
    assert "Exchange" not in get_executed_plan(clean_df)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(create_documents_df(spark, []), benchmark_df).isEmpty()


def test_matching_repeated_item_avoids_quadratic_runtime():
    start_time = time.process_time()
    item_matches = matches(f"{OTHER_ITEM} " * 10_000)
    assert [match.start for match in item_matches] == [
        n * (len(OTHER_ITEM) + 1) for n in range(10_000)
    ]
    assert time.process_time() - start_time < 5
