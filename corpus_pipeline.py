"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory (see `tillroll.llm.queries`). Its
output is written as Parquet under `spark.checkpoint.dir` and read back, so losing an executor requires recomputing at
most part of one stage.

Every stage processes texts without truncation, treats null text as empty, and returns empty output for empty input.
All but the last preserve the input columns, regardless of their names. Rows with a null id are processed normally,
but are never considered duplicates. Deduplication keeps one row from each set of repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality_rules import filter_by_rules, learn_rules
from tillroll.llm.queries import pack_for_training, read_table
from tillroll.llm.runtime import stored
from tillroll.llm.sanitisation import sanitise
from tillroll.storage.scratch import create_scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the quality rules learned from the labels."""
    return filter_by_rules(docs, learn_rules(docs, read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, and recompute `n_chars` for modified texts."""
    masked_df = sanitise(docs.select("doc_id", "text", struct("*").alias("row")))
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return masked_df.select(
        when(size("spans") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces, including token ids, into 2,048-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the packed pieces.

    Each stage's intermediate tables are cleaned up as soon as the stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = stored(stage(spark, docs, sf_dir), checkpoint_dir)
    return docs
