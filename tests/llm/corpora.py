"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "non breaking spaces \x00 \x1c\x85",
    "😀 Ωμέγα İ ß\n\n山田",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary_size: int = 5000) -> str:
    """Generate a text of random lowercase alphabetic words."""
    digits_to_letters = str.maketrans("0123456789", "aeiobdklmr")
    return " ".join(
        f"w{rng.randrange(vocabulary_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1, 2])] = generate_text(rng, 1).split()
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows, *conflicting_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with extra columns to test collisions with an operator's internal names."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit("unrelated") for name in conflicting_columns})
