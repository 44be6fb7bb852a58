"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows_equal
from tillroll.llm.identifiers import find_identifiers
from tillroll.llm.sanitisation import DisclosurePolicy, sanitise

FRAGMENTS = [
    *"0125 .-+()@a_é\n",
    "4111111111111111",
    "4111 1111 ",
    "1.2.3",
    "256",
    "+1 (555) 01",
    "x@y.z",
    "000000",
]


def passes_luhn(digits):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(map(int, digits[::-1]))
        )
        % 10
        == 0
    )


def plain_spans(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == plain_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1 ", "@a.b ", "1."])
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    assert find_identifiers(f"{unit * 100_000}\nx@y.z")[-1].kind == "email"


def test_sanitise_preserves_rows_and_matches_reference_spans(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(1500)),
    ]
    rows = [(n % 7 or None, text) for n, text in enumerate(texts)]
    result = sanitise(
        create_documents_df(spark, rows, "spans", "row", "version"),
        DisclosurePolicy(contexts=10_000),
    )
    assert result.columns == ["doc_id", "text", "spans", "row", "version"]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), None if row.spans else row.text)
        for row in result.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, plain_spans(text), None if plain_spans(text) else text)
            for doc_id, text in rows
        ],
    )


def test_masks_identifiers_including_overlapping_and_trailing_matches(spark):
    long_text = generate_text(random.Random(1), 200_000)
    cases = {
        "😀 ada@example.com, 10.0.0.1; +1 (555) 010-0199.": "😀 [EMAIL], [IP]; [PHONE].",
        "4111 1111 1111 1111 but not 4111 1111 1111 1112": "[CARD] but not 4111 1111 1111 1112",
        "root@10.0.0.1 here": "[EMAIL] here",
        f"{long_text} a@b.c": f"{long_text} [EMAIL]",
    }
    assert_rows_equal(
        sanitise(create_documents_df(spark, enumerate(cases))).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_removes_or_generalises_terms_by_disclosure_risk(
    spark, no_broadcast, several_hops
):
    rng = random.Random(2)

    def pad_text(passage):
        return f"{generate_text(rng, 12, 20)} {passage} {generate_text(rng, 12, 20)}"

    sensitive = [
        pad_text("Quillby the oboist of Vandorra at ada@example.com")
        + " and QUILLBY again"
        for _ in range(4)
    ]
    duplicates = [pad_text("Brindle at 10.0.0.1")] * 5
    background = [
        pad_text("an oboist in Vandorra"),
        *(pad_text("the cat of the town at noon") for _ in range(100)),
    ]
    policy = DisclosurePolicy(broader={"oboist": "musician"})
    result = sorted(
        sanitise(
            create_documents_df(
                spark, enumerate([*sensitive, *duplicates, *background])
            ),
            policy,
        ).collect()
    )

    for row in result[:4]:
        assert "  the musician of [NAME] at [EMAIL] " in row.text and row.text.endswith(
            " and  again"
        )
        assert [span.kind for span in row.spans] == [
            "removed",
            "generalised",
            "generalised",
            "email",
            "removed",
        ]
    assert [row.text for row in result[4:]] == [
        text.replace("10.0.0.1", "[IP]") for text in duplicates
    ] + background


def test_protected_phrases_are_treated_as_entities(spark):
    sensitive = [
        "has Élan-Fever type 2 and takes zorvex",
        "zorvex helps against éLAN-FEVER TYPE 2.",
    ]
    background = [
        f"has a cold and takes what helps against it, not élan-fever type 2{n}"
        for n in range(20)
    ]
    result = sanitise(
        create_documents_df(spark, enumerate(sensitive + background)),
        DisclosurePolicy(protected=["élan-fever type 2", ""]),
    )
    assert_rows_equal(
        result.select("text"),
        zip(["has [PROTECTED] and takes ", " helps against [PROTECTED].", *background]),
    )


def test_handles_entity_in_every_document_and_empty_input(spark):
    rows = [(n, f"w{n} always a@b.c") for n in range(4)]
    assert_rows_equal(
        sanitise(create_documents_df(spark, rows)).select("text"),
        [(f"w{n} always [EMAIL]",) for n in range(4)],
    )
    assert sanitise(create_documents_df(spark, [])).isEmpty()


def test_duplicate_rows_do_not_affect_disclosure_risk(spark):
    sensitive = [
        (1, "ask Quillby at ada@example.com or ada@example.com"),
        (2, "Quillby is at ada@example.com"),
    ]
    single_mention = [(3, "ask Brindle at 10.0.0.1")]
    background = [(n, "ask who is at home or away") for n in range(4, 40)]
    result = sanitise(
        create_documents_df(spark, (sensitive + single_mention) * 10 + background)
    ).select("doc_id", "text")
    expected = [
        (1, "ask  at [EMAIL] or [EMAIL]"),
        (2, " is at [EMAIL]"),
        (3, "ask Brindle at [IP]"),
    ]
    assert_rows_equal(result, expected * 10 + background)
