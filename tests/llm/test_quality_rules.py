import random
from collections import Counter

import numpy as np

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text, split
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tillroll.llm.examples import sample_labelled_documents
from tillroll.llm.quality_rules import (
    BASE_FAILURE_CONDITION,
    DecisionList,
    Threshold,
    apply_rules,
    fit_decision_list,
    filter_by_rules,
    learn_rules,
)


def compute_reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_statistics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a", "a a a a", "ab c d a bc d", "x\n \nx\n \nx\r\nx", "#*$%&|<> a|b"),
        *(generate_text(rng, n_words, 3) for n_words in range(30)),
        generate_text(rng, 200_000, 60),
    ]
    result = apply_rules(
        create_documents_df(spark, [(None, text) for text in texts], "n_words", "kept"),
        DecisionList(),
    )
    statistics_df = result.select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        statistics_df, [(text, *compute_reference_statistics(text)) for text in texts]
    )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] <= 0.1)
    decision_list = fit_decision_list(features, is_bad ^ (rng.random(6000) < 0.03))
    is_rejected = np.any(
        [
            np.all([(features[t.feature] > t.value) == t.above for t in rule], axis=0)
            for rule in decision_list.rules
        ],
        axis=0,
    )
    assert (is_rejected == is_bad).mean() > 0.99 and len(decision_list.rules) <= 4


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        fit_decision_list(
            {"a": rng.random(2000), "same": np.ones(2000)}, rng.random(2000) < 0.1
        )
        == DecisionList()
    )


def test_learned_rules_generalise_to_unlabelled_documents(spark):
    rng = random.Random(2)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [
        transforms[n % 5](generate_text(rng, rng.randrange(60, 200)))
        for n in range(300)
    ]
    docs = create_documents_df(spark, enumerate(texts), "quality", "row")
    rules = learn_rules(
        docs, create_labels_df(spark, ((n, int(n % 5 < 3)) for n in range(150)))
    )
    filtered_df = filter_by_rules(docs, rules)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300) if n % 5 < 3
    ]


def test_reports_first_matching_rule_and_avoids_python_udfs_and_shuffles(spark):
    rules = DecisionList(
        (
            (Threshold("n_symbols / n_words", True, 0.5),),
            (Threshold("n_words", True, 60.0),),
        )
    )
    words = [f"w{n}" for n in range(70)]
    texts = [
        None,
        " ".join(words[:49]),
        " ".join(words[:50]),
        " ".join(words),
        "# ".join(words),
        "a b c " * 30,
    ]
    result = apply_rules(create_documents_df(spark, enumerate(texts)), rules)
    reasons = [
        BASE_FAILURE_CONDITION,
        BASE_FAILURE_CONDITION,
        None,
        "n_words > 60.0",
        "n_symbols / n_words > 0.5",
        BASE_FAILURE_CONDITION,
    ]
    expected = [
        (n, reason == BASE_FAILURE_CONDITION, reason is None, reason)
        for n, reason in enumerate(reasons)
    ]
    assert_rows_equal(
        result.select("doc_id", "base_failed", "kept", "rejected_by"), expected
    )
    plan = get_executed_plan(
        filter_by_rules(create_documents_df(spark, enumerate(texts)), rules)
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_remove") == 1
    )


def test_sampling_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = create_documents_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels_df = create_labels_df(
        spark,
        [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 1), (5, 7), (6, 1), (None, 1)],
    )
    assert sorted(collect_rows(sample_labelled_documents(docs, labels_df, 10))) == [
        (1, "b", 0),
        (4, None, 1),
    ]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1


def test_empty_input_produces_no_rules_and_no_rows(spark):
    rules = learn_rules(create_documents_df(spark, []), create_labels_df(spark, []))
    assert (
        rules == DecisionList()
        and apply_rules(create_documents_df(spark, []), rules).isEmpty()
    )
