import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, split
from tests.support import assert_rows_equal, get_executed_plan
from tillroll.llm import blocks
from tillroll.llm.hash_arrays import HashArrays, write_shard
from tillroll.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    score_documents,
    train_language_model,
)

START, END = " start", " end"


def tokenize(text):
    return [*split(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), END]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        next_word_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return self.chance(ngram[1:])
        backoff_mass = sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        discounted_count = (
            next_word_counts[ngram[-1]] - discounts[min(next_word_counts[ngram[-1]], 3)]
        )
        return (
            discounted_count + backoff_mass * self.chance(ngram[1:])
        ) / next_word_counts.total()


def generate_markov_text(rng, n_words):
    """Generate text from a first-order Markov chain, where each word depends on the previous one."""
    word_ids = [0]
    for _ in range(n_words):
        word_ids.append(
            (7 * word_ids[-1] + int(rng.paretovariate(0.9))) % 150
            if rng.random() < 0.9
            else 0
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids[1:])


@pytest.mark.parametrize(("order", "fan_out"), [(1, 1024), (2, 3), (4, 1024)])
def test_scores_match_reference_implementation(
    spark, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_markov_text(rng, 9)] * 3,
        *(generate_markov_text(rng, rng.randrange(60)) for _ in range(90)),
    ]
    eval_texts = [
        *train_texts[:15],
        *(generate_markov_text(rng, 30) for _ in range(10)),
        "never Seen w1 w8 unseen",
        "ΩΜΈΓΑ ONE",
    ]
    train_language_model(
        create_documents_df(spark, ((1, text) for text in train_texts), "shard"),
        str(tmp_path / "a model"),
        order,
    )
    model = LanguageModel.load(spark, str(tmp_path / "a model"))
    reference = ReferenceModel(train_texts, order)
    assert (model.tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )

    expected = []
    for doc_id, text in enumerate(eval_texts):
        counts = [reference.words[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10(
                (count + 0.1) / (model.tokens + 0.1 * (len(reference.words) + 1))
            )
            for count in counts
        )
        score = sum(
            math.log10(reference.chance(ngram)) for ngram in extract_ngrams(text, order)
        )
        perplexity = 10 ** (-score / len(counts))
        expected.append(
            (
                doc_id or None,
                len(counts),
                sum(map(bool, counts)),
                unigram_score,
                score,
                perplexity,
            )
        )
    result = score_documents(
        create_documents_df(
            spark, ((n or None, text) for n, text in enumerate(eval_texts)), "score"
        ),
        model,
    )
    assert "Exchange" not in get_executed_plan(result)
    assert_rows_equal(result, expected)

    context = extract_ngrams(train_texts[-1], order)[-1][:-1]
    assert sum(
        reference.chance((*context, word)) for word in [*reference.words, "unseen"]
    ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx([0.5, 1.25, 2.2])
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([1, 1, 100, 1])
        == list(FALLBACK_DISCOUNTS)
    )


def test_empty_model_scores_long_texts_in_full_and_model_dir_is_not_overwritten(
    spark, tmp_path
):
    model = train_language_model(create_documents_df(spark, []), str(tmp_path))
    result = score_documents(
        create_documents_df(spark, [(1, "word " * 500_000)]), model
    )
    assert_rows_equal(result, [(1, 500_001, 0, 0.0, 0.0, 1.0)])
    assert score_documents(create_documents_df(spark, []), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(create_documents_df(spark, []), str(tmp_path))


def test_hash_arrays_find_keys_across_populated_and_empty_shards(tmp_path):
    prefix = str(tmp_path / "table")
    write_shard(prefix, 0, np.array([3, 9], np.uint64), [np.array([1, 70_000])])
    write_shard(prefix, 2, np.array([2**64 - 2], np.uint64), [np.array([5])])
    lookup_keys = np.array([2**64 - 1, 9, 2**63, 2**64 - 2, 0, 9], np.uint64)
    ranks, (counts,) = HashArrays(prefix, [2, 0, 1], 1).find(lookup_keys)
    assert ranks.tolist() == [-1, 1, -1, 2, -1, 1] and counts.tolist() == [
        0,
        70_000,
        0,
        5,
        0,
        70_000,
    ]
