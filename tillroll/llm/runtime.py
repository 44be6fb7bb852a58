"""Spark utilities for the corpus operators: Arrow UDFs, materialisation and file I/O on shared storage."""

import io
import itertools
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.arrays import chunk_by_size
from tillroll.session import SHUFFLE_CLEANUP_KEY, recommended
from tillroll.storage import files
from tillroll.storage.scratch import materialize, get_scratch_root

# Compressed input bytes per shard of a word-window table, which gives one to two million entries per shard.
BYTES_PER_SHARD = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED = WeakSet()
_ROWS_PER_BATCH = 512


def coerce_text(name: str = "text") -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), coerce_text().alias("text"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it even if it is not installed on the executors."""
    if spark.sparkContext in _SHIPPED or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = files.OwnedFolder(spark, get_scratch_root(spark), "tillroll-code")
    folder.remove_on_exit()
    files.create_file(spark, f"{folder.path}/tillroll-workers.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/tillroll-workers.zip")
    _SHIPPED.add(spark.sparkContext)


def map_batches(df: DataFrame, func: Callable, schema: pa.Schema | str) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, _to_spark_schema(schema))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: pa.Schema | str
) -> DataFrame:
    """Ship this library and apply a table-to-table `func` with `applyInArrow`. The caller must bound group sizes."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group), _to_spark_schema(schema)
    )


def _to_spark_schema(schema: pa.Schema | str) -> DataType | str:
    return schema if isinstance(schema, str) else from_arrow_schema(schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., list], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes Arrow arrays and returns a list with one value per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    return arrow_udf(evaluate, result_type)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield (batch, texts) pairs with about `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            chunk = batch.slice(start, stop - start)
            yield chunk, chunk["text"].to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `df` to shared storage and clean up the shuffle files used to compute it."""
    with recommended(df.sparkSession, SHUFFLE_CLEANUP_KEY):
        return materialize(df, folder)


def join_materialised(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Materialise `right_df` and join it to `left_df`, whose join key may be arbitrarily skewed.

    Spark then knows the size of `right_df` and broadcasts it only if it is small. Otherwise adaptive query execution
    splits hot keys across tasks, which it cannot do when the join directly follows an aggregation.
    """
    return left_df.join(stored(right_df), join_key, how)


def deduplicate_by_id(
    df: DataFrame, order_by: Sequence[Column | str], also_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `doc_id` and the `also_by` columns, keeping the first row by `order_by` and dropping null ids.

    An id-only scan finds the duplicate ids. Only their rows are ranked, and each task shuffles at most one row per
    group, so the ids may be arbitrarily skewed.
    """
    df = df.where("doc_id IS NOT NULL")
    duplicate_ids = stored(
        df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return df
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", *also_by).orderBy(*order_by)
    )
    ranked_df = stored(df.join(duplicate_ids, "doc_id", "left_semi")).withColumn(
        "number", row_number
    )
    return df.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        stored(ranked_df.where("number = 1").drop("number"))
    )


def estimate_shard_count(df: DataFrame) -> int:
    """Estimate one shard per `BYTES_PER_SHARD` of `df`'s source tables, with at least one per shuffle partition."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    return max(conf.numShufflePartitions(), known_bytes // BYTES_PER_SHARD)


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def task_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so a retried task can safely rewrite it."""
    fs, target = resolve_path(path)
    temp_path = f"{target.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for range reads."""
    fs, target = resolve_path(path)
    return fs.open_input_file(target)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an operator's output folder and return its fully qualified path. An existing folder must be empty."""
    if files.list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)
