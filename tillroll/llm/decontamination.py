"""Find benchmark items in documents, including variants with changed numbers, names or units.

Items and documents are normalised to templates (see `templates`). The item windows are the build side of a broadcast
hash join, so the corpus is scanned without a shuffle. A benchmark too large to broadcast is joined block by block.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, struct

from tillroll.llm import runtime
from tillroll.llm.templates import MatchCriteria, ItemIndex

# Maximum benchmark characters per broadcast, unless a single item is longer. The index is about 15 times that size.
BLOCK_CHARS = 8 << 20

_BATCH_BYTES = 1 << 19
_MATCHES_TYPE = "array<struct<item_id long, start int, stop int, coverage double, consistency double, changed_slots int>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a `matches` column listing the benchmark items found in each row (see `templates.Match`).

    `benchmark` must have `item_id` and `text` columns. Matching ignores case and punctuation. Each row's full text is
    searched independently, regardless of its id. Null and empty texts never match, nor do items with fewer than
    `criteria.literal_words` words. Benchmark items are deduplicated.
    """
    matched_df = docs.withColumn("matches", array().cast(_MATCHES_TYPE))
    for block_number, index in enumerate(
        _build_indexes(benchmark, criteria, block_chars)
    ):
        # Materialise between blocks so that a worker holds only one block in memory at a time.
        input_df = runtime.stored(matched_df) if block_number else matched_df
        matched_df = input_df.withColumn(
            "matches",
            concat("matches", _build_matches_column(docs.sparkSession, index)),
        )
    return matched_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving the input columns."""
    matched_df = find_benchmark_items(
        docs.select("text", struct("*").alias("row")), benchmark, criteria
    )
    return matched_df.filter("size(matches) = 0").select("row.*")


def _build_indexes(
    benchmark: DataFrame, criteria: MatchCriteria, block_chars: int
) -> Iterator[ItemIndex]:
    items = benchmark.select(
        col("item_id").cast("long"), runtime.coerce_text().alias("text")
    ).distinct()
    block, char_count = [], 0
    for item in runtime.stored(items).toLocalIterator():
        if block and char_count + len(item.text) > block_chars:
            yield ItemIndex(*zip(*block), criteria)
            block, char_count = [], 0
        block.append(item)
        char_count += len(item.text) + 1
    if block:
        yield ItemIndex(*zip(*block), criteria)


def _build_matches_column(spark: SparkSession, index: ItemIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)

    def find_matches(texts: pa.Array) -> list:
        batches = runtime.iter_text_batches(
            [pa.record_batch({"text": texts})], _BATCH_BYTES
        )
        return [
            matches
            for _, batch_texts in batches
            for matches in broadcast_index.value.matches(batch_texts)
        ]

    return runtime.make_arrow_udf(spark, find_matches, _MATCHES_TYPE)(
        runtime.coerce_text()
    )
