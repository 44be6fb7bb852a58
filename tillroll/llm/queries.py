"""Queries that run each corpus operator with production settings, given a Spark session and a data directory.

The directory holds one Parquet file or directory `<table>.parquet` for each table in `SCHEMAS`. The queries return
counts and digests that are easy to audit; the underlying operators return the texts, spans and files.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillroll.llm.capture_index import CaptureIndex
from tillroll.llm.decontamination import find_benchmark_items
from tillroll.llm.factorisation import score_quality, train_quality_model
from tillroll.llm.identifiers import IDENTIFIER_KINDS
from tillroll.llm.kneser_ney import score_documents, train_language_model
from tillroll.llm.near_duplicates import find_duplicate_classes
from tillroll.llm.packing import pack_examples
from tillroll.llm.quality_rules import apply_rules, learn_rules
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sanitisation import sanitise
from tillroll.llm.warc import read_records, write_archives
from tillroll.llm.words import split_words
from tillroll.storage import files
from tillroll.storage.scratch import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items, which must not leak into the training data.
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
# Documents are split to fill gaps longer than this many tokens, which keeps padding below 1% of a sequence.
MAX_GAP = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.resolve_path(data_dir, f"{name}.parquet")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates (five-word shingles, similarity 0.8)."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    classified_docs = apply_rules(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, either verbatim or with different values."""
    overlaps = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_sort(array_distinct("matches.item_id"))
    return overlaps.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size(item_ids).cast("long").alias("n_items"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token sequences, with a checksum of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with their token ids and checksums. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_examples(docs, tokenizer_file, END_ID, max_gap=MAX_GAP)
    packing_columns = "doc_tokens", "sequence_id", "offset", "loss_tokens"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *packing_columns,
        "token_ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their positions, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_language_model(
        docs.filter(~held_out), create_scratch_folder(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated_docs = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is good quality, training on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each page in the index and return its WARC record.

    Rows with the same id and URL key also match each other's records, but each record is returned only once.
    """
    pages = read_table(spark, data_dir, "pages")
    captures = write_archives(
        pages, create_scratch_folder(spark, "archives"), datetime.now(UTC)
    )
    index = CaptureIndex.build(captures, create_scratch_folder(spark, "capture-index"))
    matches = index.find(pages.select("page_id", "url").distinct(), match="capture")
    records = read_records(matches.select("archive", "offset", "length").distinct())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return crc32(col("doc_id").cast("string")) % n_folds
