"""Recommended Spark session settings and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Lets AQE also coalesce the partitions of cached DataFrames, which avoids writing small files.
AQE_CACHED_PLANS_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# Without a limit, a file stream launches one listing task per new file.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Streaming state retains every key seen. RocksDB keeps that state off the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Checkpoints each batch as a changelog. Suits long-running streams, but a restart replays the log key by key.
STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Removes a query's shuffle files when it ends. Suits a step whose result is materialized, but not a whole session.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings do not affect results; the jobs also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    AQE_ENABLED_KEY: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    AQE_CACHED_PLANS_KEY: "true",
    LISTING_PARALLELISM_KEY: "64",
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Beyond 2,000 partitions Spark reports average block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96 encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_BLOCK_SETTINGS = {**SETTINGS, STATE_CHANGELOG_KEY: "true", SHUFFLE_CLEANUP_KEY: "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def recommended(spark: SparkSession, *names: str) -> Iterator[None]:
    """Temporarily apply the named recommended settings, skipping any that are already set on the session."""
    with ExitStack() as stack:
        for name in names:
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, _BLOCK_SETTINGS[name])
                stack.callback(spark.conf.unset, name)
        yield


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently over a small number of items, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
