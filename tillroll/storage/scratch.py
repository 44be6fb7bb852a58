"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import files

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_WIDE_TRANSFORMATION_PATTERN = re.compile(
    r"^[ :+-]*(?:Aggregate|Join|Window) ", re.MULTILINE
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, temporary: bool = True
) -> str:
    """Create a folder under the scratch root and return its path.

    If `temporary`, it is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = files.OwnedFolder(spark, get_scratch_root(spark), f"tillroll-{label}")
    if temporary and _SCOPE.get():
        _SCOPE.get().callback(folder.remove)
    elif temporary:
        folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary folders created within the block or decorated function when it exits."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to `folder`, by default a new scratch folder, and read the result back.

    This truncates the lineage like `checkpoint()`, but downstream steps also get column pruning, filter pushdown,
    cheap counts and accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def has_wide_transformation(rows: DataFrame) -> bool:
    """Return whether the plan for `rows` contains an aggregation, join or window that each use would recompute."""
    return bool(
        _WIDE_TRANSFORMATION_PATTERN.search(
            rows._jdf.queryExecution().optimizedPlan().toString()
        )
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in executor memory or on disk for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
