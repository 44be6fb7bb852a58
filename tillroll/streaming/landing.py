"""Load JSON files into bronze as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.bronze import to_bronze
from tillroll.sources.json_files import decode_json, read_json
from tillroll.sources.reader import select_expected_columns
from tillroll.sources.records import (
    MAX_WHOLE_FILE_BYTES,
    file_origin_columns,
    is_compressed,
    filter_records,
)
from tillroll.sources.spec import Source
from tillroll.storage.table import Table
from tillroll.streaming.batches import Batch, for_each_batch

MAX_FILES_PER_BATCH = 100_000

# By default Spark ignores files a week older than the newest one, which can skip copies with preserved timestamps.
_MAX_FILE_AGE = "36500d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_files(
    source: Source,
    bronze: Table,
    checkpoint: str,
    every: str | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Append the expected columns of each JSON file in the source's folder to its bronze table, exactly once.

    Small uncompressed files are streamed with their content. For large or compressed files only the path is
    streamed, and the micro-batch loads them with the batch reader.
    """
    if source.format != "json":
        raise ValueError(
            f"Source {source.name} is {source.format}, but only JSON files can be streamed"
        )
    reader = bronze.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.load(
        source.path, maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    )
    is_small = (col("length") <= whole_file_bytes) & ~is_compressed()
    small_files_df = files_df.filter(is_small).select(
        *file_origin_columns(), col("content").cast("string")
    )
    large_files_df = files_df.filter(~is_small).select("path")

    def conform_to_bronze(decoded_df: DataFrame) -> DataFrame:
        return to_bronze(
            select_expected_columns(filter_records(decoded_df), source), source
        )

    def load_batch(batch: Batch) -> None:
        decoded_df = decode_json(batch.rows.filter("path IS NULL").drop("path"))
        if paths := [row.path for row in batch.rows.select("path").dropna().collect()]:
            decoded_df = decoded_df.unionByName(
                read_json(bronze.spark, paths, whole_file_bytes)
            )
        batch.append_once(bronze, conform_to_bronze(decoded_df))

    bronze.create(conform_to_bronze(decode_json(small_files_df)).schema)
    return for_each_batch(
        small_files_df.unionByName(large_files_df, allowMissingColumns=True),
        load_batch,
        checkpoint,
        every,
    )
