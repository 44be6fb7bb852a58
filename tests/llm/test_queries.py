"""Integration tests for the built-in corpus queries and the pipeline, using the sample dataset."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import split
from tests.llm.test_kneser_ney import tokenize
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_sanitisation import plain_spans
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tillroll.llm import queries, queries_sql
from tillroll.llm.runtime import stored


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.fixture(scope="module")
def qualities(sample_dir):
    return dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )


@pytest.fixture(scope="module")
def leaking(sample_dir):
    sql = "SELECT doc_id FROM documents d JOIN benchmark b ON upper(d.text).contains(upper(b.text))"
    return {doc_id for (doc_id,) in connect_duckdb(sample_dir).sql(sql).fetchall()}


def test_near_duplicate_classes_match_brute_force(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force_classes(texts).items(),
    )


def test_quality_verdicts_match_reference_statistics_and_labels(
    spark, sample_dir, qualities
):
    result = stored(queries.quality_verdicts(spark, sample_dir))
    assert_matches_sql(
        result.drop("kept", "rejected_by"), queries_sql.TEXT_STATISTICS, sample_dir
    )
    labelled_rows = [
        row
        for row in result.filter("NOT base_failed").collect()
        if row.doc_id in qualities
    ]
    assert np.mean([row.kept == qualities[row.doc_id] for row in labelled_rows]) > 0.95
    assert result.filter("base_failed AND kept").isEmpty()


def test_benchmark_overlaps_flag_only_documents_containing_an_item(
    spark, sample_dir, texts, leaking
):
    result = queries.benchmark_overlaps(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert leaking and dict(collect_rows(result)) == {
        doc_id: doc_id in leaking for doc_id in texts
    }


def test_packed_pieces_cover_all_documents_with_little_padding(
    spark, sample_dir, texts
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert token_counts.keys() == texts.keys() and sum(
        piece.length for piece in pieces
    ) == sum(token_counts.values())
    assert sum(token_counts.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_personal_data_spans_match_reference_patterns(spark, sample_dir, texts):
    result = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        type_counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            type_counts["email"],
            type_counts["ip"],
            type_counts["card"],
            type_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    result = queries.language_model_scores(spark, sample_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        counts = np.array([train_counts[token] for token in tokenize(text)])
        unigram_score = np.log10(
            (counts + 0.1) / (train_counts.total() + 0.1 * (len(train_counts) + 1))
        ).sum()
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(counts),
                int((counts > 0).sum()),
                train_counts.total(),
                float(unigram_score),
            )
        )
    assert_rows_equal([row[:6] for row in result], expected)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_repeats_removed_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeats_removed(spark, sample_dir),
        queries_sql.REPEATS_REMOVED,
        sample_dir,
    )


def test_quality_scores_predict_held_out_labels(spark, sample_dir, texts, qualities):
    result = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in texts
    }
    held_out_rows = [row for row in result if row.held_out and row.doc_id in qualities]
    assert (
        np.mean([row.predicted == qualities[row.doc_id] for row in held_out_rows])
        > 0.94
    )


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        queries_sql.ARCHIVED_PAGES,
        sample_dir,
    )


def test_archived_pages_return_one_row_per_page_with_duplicate_ids_and_urls(
    spark, tmp_path
):
    # The URLs are synthetic test data.
    rows = [(1, "http://a.example/", "x")] * 5 + [
        (1, "https://A.example", "y"),
        (2, None, "x"),
        (2, "", "z"),
    ]
    spark.createDataFrame(rows, queries.SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = queries.archived_pages(spark, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    assert_rows_equal(
        result,
        [(1, "revisit", 2)] * 5 + [(1, "response", None)] + [(2, "response", None)] * 2,
    )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, sample_dir, leaking, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda *args: stage_outputs.append(stored(*args)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    assert all(
        df.dtypes == queries.read_table(spark, sample_dir, "documents").dtypes
        for df in stage_outputs[:-1]
    )
    filtered, deduplicated, decontaminated, masked = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_outputs[:-1]
    )

    assert all(len(split(text)) >= 50 for text in filtered.values())
    assert deduplicated.keys() == set(brute_force_classes(filtered).values())
    assert decontaminated.keys() == deduplicated.keys() - leaking
    assert all(
        (masked[doc_id] == text) == (not plain_spans(text))
        for doc_id, text in decontaminated.items()
    )
    assert (
        not any(map(plain_spans, masked.values()))
        and stage_outputs[3].filter("n_chars != length(text)").isEmpty()
    )
    assert {piece.doc_id for piece in pieces} == masked.keys()
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, texts, name, stage, is_empty
):
    # The email address is synthetic test data.
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "to a@b.c", None, "a", 8),
        (2, "", "en", "a", 0),
    ]
    docs = spark.createDataFrame(
        [] if is_empty else rows, queries.SCHEMAS["documents"]
    ).coalesce(1)
    docs = docs.selectExpr(
        "*",
        *(
            f"7 AS {column}"
            for column in ("row", "kept", "class_id", "matches", "spans")
        ),
    )
    result = stage(spark, docs, sample_dir)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert len(result.collect()) == (
        0 if is_empty else {"quality_rules": 0, "near_dedup": 2}.get(name, 4)
    )
