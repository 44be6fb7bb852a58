"""Decode and restore files archived in a table, with one row per file and `file_id` and `content` columns."""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.sources.csv_files import decode_csv
from tillroll.sources.json_files import decode_json
from tillroll.sources.spec import Source
from tillroll.sources.workbooks import decode_workbooks
from tillroll.storage import files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODERS = {"csv": decode_csv, "json": decode_json, "xlsx": decode_workbooks}


def decode_archive(archive: DataFrame, source: Source) -> DataFrame:
    """Decode archived files for inspection without writing them to the landing folder."""
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    if archive.rdd.getNumPartitions() < parallelism:
        # Spark sizes scan partitions by compressed bytes, which are a poor proxy for decoding cost.
        archive = archive.repartition(parallelism, "file_id")
    return _DECODERS[source.format](archive, **source.options)


def land_archive(archive: DataFrame, source: Source, gzipped: bool = False) -> None:
    """Restore the files, byte for byte, to the source's landing folder as `<file_id>.<format>`, optionally gzipped.

    Executors write each file to a hidden temporary path and then rename it, so streaming readers never see a
    partial file and task retries are idempotent.
    """
    spark = archive.sparkSession
    extension = f"{source.format}.gz" if gzipped else source.format
    files.make_folder(spark, source.path)
    uri = re.sub(
        r"\As3[an]:", "s3:", quote(files.qualify_path(spark, source.path), safe="/:@")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        temp_path = f"{folder}/.draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                with fs.open_output_stream(
                    temp_path, compression="gzip" if gzipped else None
                ) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{folder}/{file_id.as_py()}.{extension}")
            yield batch.select(["file_id"])

    contents = archive.select("file_id", col("content").cast("binary"))
    contents.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
