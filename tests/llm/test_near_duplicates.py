import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import near_duplicates
from tillroll.llm.arrays import mix64
from tillroll.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from tillroll.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_classes,
    find_prefix_candidates,
)


def count_shingles(text):
    words = split(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_similar_pairs(texts_by_id):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts_by_id.items()}
    pairs = (
        (a, b)
        for a, b in itertools.combinations(sorted(bags), 2)
        if not bags[a].keys().isdisjoint(bags[b])
    )
    return {
        (a, b)
        for a, b in pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    }


def brute_force_classes(texts_by_id):
    classes = {doc_id: doc_id for doc_id in texts_by_id}
    for pair in find_similar_pairs(texts_by_id):
        min_label, max_label = sorted(classes[doc_id] for doc_id in pair)
        classes = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in classes.items()
        }
    return classes


def make_bags(*weight_lists):
    entries = [
        (bag_id, element, w)
        for bag_id, weights in enumerate(weight_lists)
        for element, w in enumerate(weights)
        if w
    ]
    bag_ids, elements, weights = map(np.array, zip(*entries))
    return Bags(len(weight_lists), bag_ids, mix64(elements.astype(np.uint64)), weights)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([5], [7]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1000, 1, 6], [700, 40, 0]),
        ([1, 0], [0, 9]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(first, second):
    n_hashes = 4096
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    signature_a, signature_b = compute_signatures(
        make_bags(first * 8, second * 8), n_hashes
    )
    assert abs((signature_a == signature_b).mean() - similarity) <= 4 * np.sqrt(
        similarity * (1 - similarity) / n_hashes
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "a b", generate_text(random.Random(0), 300), "la " * 500]
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 125)
    assert all(
        (compute_signatures(build_shingle_bags([text], 5), 125) == row).all()
        for text, row in zip(texts, batch_signatures)
    )


def test_duplicate_classes_match_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    common_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 120)]
    header = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, common_text, rng.randrange(1, 6)) for _ in range(70)),
        *[generate_text(rng, 60)] * 40,
        *edit_chain,
        *(f"{header} {generate_text(rng, rng.randrange(1, 25))}" for _ in range(50)),
        *(generate_text(rng, 80) for _ in range(20)),
        *("la " * count for count in (20, 100, 120, 151)),
        *(long_text, apply_random_edits(rng, long_text, 100)),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(zip(rng.sample(range(-100, 2**40, 2**20), len(texts)), texts))
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:5], (None, common_text)]
    result = find_duplicate_classes(
        create_documents_df(spark, rows, "class_id", "digest", "buckets", "number")
    )
    assert_rows_equal(result, brute_force_classes(texts_by_id).items())


def test_prefix_filter_finds_all_similar_pairs_and_ignores_shared_boilerplate(spark):
    rng = random.Random(2)
    header = generate_text(rng, 60)
    base_text = generate_text(rng, 100)
    texts = [f"{header} {generate_text(rng, 9)}" for _ in range(60)] + [
        apply_random_edits(rng, base_text, n % 4) for n in range(30)
    ]
    bags = build_shingle_bags(texts, 5)
    units = np.split(bags.units().view(np.int64), np.cumsum(bags.sizes)[:-1])
    rows = [
        (doc_id, doc_id, doc_units.tolist()) for doc_id, doc_units in enumerate(units)
    ]
    candidates_df = find_prefix_candidates(
        spark.createDataFrame(rows, "doc_id long, class_id long, units array<long>"),
        0.8,
    )
    pairs = {tuple(sorted(pair)) for pair in collect_rows(candidates_df)}
    assert pairs >= find_similar_pairs(dict(enumerate(texts))) and min(pairs)[0] >= 60


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    words = generate_text(random.Random(3), 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    rows = [
        (2, " ".join(words)),
        (3, at_threshold),
        (4, below_threshold),
        (4, below_threshold),
        (None, "x"),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [*rows, (5, "same id"), (5, "with another text")], "row", "number"
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "number"]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[0], rows[2], *rows[4:], (5, "same id")],
    )


def test_empty_input_returns_no_classes(spark):
    result = find_duplicate_classes(create_documents_df(spark, []))
    assert (
        result.dtypes == [("doc_id", "bigint"), ("class_id", "bigint")]
        and result.isEmpty()
    )


def test_keeps_the_compared_row_when_doc_ids_are_duplicated(spark):
    rng = random.Random(4)
    rows = []
    for doc_id in range(0, 24, 3):
        text_a = generate_text(rng, 30)
        text_b = generate_text(rng, 30)
        rows += [
            (doc_id, text_a),
            (doc_id, text_b),
            (doc_id + 1, text_a),
            (doc_id + 2, text_b),
        ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)).select("text"),
        {(text,) for _, text in rows},
    )


def test_duplicate_rows_are_verified_once(spark, monkeypatch):
    edge_dfs = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: edge_dfs.append(original_verify(*args)) or edge_dfs[-1],
    )
    text = generate_text(random.Random(5), 100)
    assert_rows_equal(
        find_duplicate_classes(
            create_documents_df(spark, [(1, text), (2, f"{text} more")] * 50)
        ),
        [(1, 1), (2, 1)],
    )
    assert sum(df.count() for df in edge_dfs) == 1
