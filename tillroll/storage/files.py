"""File utilities that work on any Hadoop-compatible file system."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

# Uniquely named folders allocated by this application, which therefore contain only data that it wrote.
_OWN_FOLDERS: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    fs, path_class = _get_file_system(
        spark, re.match(r"(?:[^:/]+:(?://[^/]*)?)?", path)[0]
    )
    return fs, path_class(path)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, scheme_and_authority: str):
    """Return the Hadoop file system for a scheme and authority, along with the `Path` class.

    Hadoop caches file systems too, but each lookup would copy the entire configuration.
    """
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{scheme_and_authority}/").getFileSystem(hadoop_conf), path_class


def resolve_path(root: str, path: str) -> str:
    """Resolve `path` against `root`. Absolute paths and URIs are returned unchanged."""
    return (
        path if path.startswith("/") or ":/" in path else f"{root.rstrip('/')}/{path}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class OwnedFolder:
    """A uniquely named folder that this application creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._system, self._target = _resolve_hadoop_path(
            spark, resolve_path(parent, f"{label}-{uuid.uuid4().hex}")
        )
        self._system.mkdirs(self._target)
        self.path: str = self._system.makeQualified(self._target).toString()

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._system.delete(self._target, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def allocate_owned_folder(prefix: str) -> str:
    """Generate a folder path from `prefix` and a random ID, and register it as owned by this application."""
    path = f"{prefix}{uuid.uuid4().hex}"
    _OWN_FOLDERS.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder if it or its parent came from `allocate_owned_folder`. Return whether it was deleted."""
    if path not in _OWN_FOLDERS and path.rpartition("/")[0] not in _OWN_FOLDERS:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.delete(hadoop_path, True)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the highest number among files numbered consecutively from 1, or 0 if there are none.

    Uses exponential search to avoid listing all the files.
    """
    low, high = 0, 1
    while exists(spark, path_of(high)):
        low, high = high, 2 * high
    return low + bisect_left(
        range(low + 1, high),
        True,
        key=lambda number: not exists(spark, path_of(number)),
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode("utf-8"))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(_resolve_hadoop_path(spark, path)[1], destination_path):
        raise OSError(f"Could not move {path} to {destination}")
