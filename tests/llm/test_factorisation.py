import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_executed_plan, collect_rows
from tillroll.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    extract_features,
    score_quality,
    train_quality_model,
)

FAST_TRAINING_CONFIG = TrainingConfig(steps=200)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.4, (4, 30))
    indices = rng.permutation(30)[:9]
    values = rng.random(9)
    logit = parameters[0, indices] @ values + sum(
        parameters[1:, indices[i]] @ parameters[1:, indices[j]] * values[i] * values[j]
        for i, j in itertools.combinations(range(9), 2)
    )
    probabilities = FactorisationMachine(parameters).chances(
        SparseRows(np.array([9]), indices, values)
    )
    assert probabilities == pytest.approx([1 / (1 + np.exp(-logit))])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "la la\nla la", "la", "", "One 2 three."]
    batch_features = extract_features(texts, np.zeros((len(texts), 0), np.int64))
    for index, text in enumerate(texts):
        row_features = extract_features([text], np.zeros((1, 0), np.int64))
        assert all(
            map(np.array_equal, batch_features.take(np.array([index])), row_features)
        )


def test_predicts_nonlinear_feature_interaction_on_held_out_rows(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 40).replace(" ", " | " if n % 2 else " ") for n in range(600)
    ]
    kind = expr("nullif(doc_id % 3, 0) > 0")
    docs = create_documents_df(spark, enumerate(texts), "metadata", "rank").withColumn(
        "kind", kind
    )
    is_good = [int(n % 2 == (n % 3 > 0)) for n in range(600)]
    labels_df = spark.createDataFrame(
        list(enumerate(is_good))[:400], "doc_id long, quality int"
    )
    scored_df = score_quality(
        docs,
        train_quality_model(docs, labels_df, ["kind"], training=FAST_TRAINING_CONFIG),
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert (
        np.mean(
            [
                (score >= 0.5) == is_good[doc_id]
                for doc_id, score in collect_rows(scored_df)
                if doc_id >= 400
            ]
        )
        > 0.97
    )


def test_scores_edge_case_rows_independently_of_doc_id(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 300_000)]
    docs = create_documents_df(
        spark,
        [*enumerate(texts), *((None, text) for text in texts)],
        "score",
        "quality",
    )
    labels_df = spark.createDataFrame(
        [(0, 0), (3, 1), (3, 1), (4, None), (6, 1)], "doc_id long, quality int"
    )
    scores = [
        score
        for _, score in collect_rows(
            score_quality(
                docs,
                train_quality_model(docs, labels_df, training=FAST_TRAINING_CONFIG),
            )
        )
    ]
    assert (
        scores[: len(texts)] == scores[len(texts) :]
        and scores[0] == scores[1] < 0.5 < scores[3] <= 1
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = train_quality_model(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert collect_rows(
        score_quality(create_documents_df(spark, [(1, "text")]), model)
    ) == [(1, 0.5)]
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
