"""Shuffle integer columns in compressed blocks, one per task batch and hash key range.

A corpus has about as many word windows as words. Shuffled as Spark rows they take 15 to 25 bytes each; in blocks
they take 5 to 8, and the JVM handles one row per block. To keep blocks large regardless of shard count, each task
partitions into at most `FAN_OUT` ranges. With more shards than that, additional shuffle hops merge the blocks and
repartition them into narrower ranges.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillroll.llm import runtime
from tillroll.llm.arrays import find_run_starts

FAN_OUT = 1024
# `name` is the table a block belongs to. A `sealed` block already has its final shard and is passed through unchanged.
BLOCK_SCHEMA = pa.schema(
    {"name": "string", "shard": "int32", "sealed": "bool", "block": "binary"}
)

_MERGE_TARGET_BYTES = 4 << 20

Columns = Sequence[np.ndarray]
# Maps a table name and a batch of its columns to the hash key of each row.
KeyExtractor = Callable[[str, Columns], np.ndarray]


def first_column(name: str, columns: Columns) -> np.ndarray:
    return columns[0].view(np.uint64)


@dataclass(frozen=True)
class Dealer:
    # The number of key ranges after each shuffle hop. The last entry is the shard count.
    hops: tuple[int, ...]

    @classmethod
    def suited_to(cls, rows: DataFrame) -> "Dealer":
        hops = [runtime.estimate_shard_count(rows)]
        while hops[0] > FAN_OUT:
            hops.insert(0, math.ceil(hops[0] / FAN_OUT))
        return cls(tuple(hops))

    @property
    def shards(self) -> int:
        return self.hops[-1]

    def deal(
        self, name: str, keys: np.ndarray, columns: Columns, hop: int = 0
    ) -> pa.RecordBatch:
        """Partition columns into compressed blocks within a task. Rows must be sorted by their hash `keys`."""
        slices = shard_slices(keys, self.hops[hop])
        rows = [
            (
                name,
                shard,
                False,
                compress_columns([column[row_slice] for column in columns]),
            )
            for shard, row_slice in slices
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(BLOCK_SCHEMA.names, row)) for row in rows], BLOCK_SCHEMA
        )

    def seal(self, name: str, shard: int, columns: Columns) -> pa.RecordBatch:
        """Compress columns into a single sealed block for the given shard, within a task."""
        return pa.record_batch(
            [[name], [shard], [True], [compress_columns(columns)]], schema=BLOCK_SCHEMA
        )

    def delivered(
        self, blocks_df: DataFrame, key_extractor: KeyExtractor = first_column
    ) -> DataFrame:
        """Run the remaining shuffle hops, so that `shard` is final and can be used as a grouping key."""
        for hop in range(1, len(self.hops)):
            shuffled_df = blocks_df.hint(
                "rebalance", "name", "shard"
            ).sortWithinPartitions("name", "shard")
            blocks_df = runtime.map_batches(
                shuffled_df, partial(self._deal_finer, hop, key_extractor), BLOCK_SCHEMA
            )
        return blocks_df

    def _deal_finer(
        self, hop: int, key_extractor: KeyExtractor, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (name, _, sealed), rows in itertools.groupby(
            runtime.iter_rows(batches), itemgetter(*BLOCK_SCHEMA.names[:3])
        ):
            if sealed:
                yield from runtime.to_record_batches(rows, BLOCK_SCHEMA)
                continue
            while blocks := list(_take_blocks(rows)):
                columns = decompress_blocks(blocks)
                keys = key_extractor(name, columns)
                sort_order = np.argsort(keys)
                yield self.deal(
                    name,
                    keys[sort_order],
                    [column[sort_order] for column in columns],
                    hop,
                )


def _take_blocks(rows: Iterator[dict]) -> Iterator[bytes]:
    total_bytes = 0
    while total_bytes < _MERGE_TARGET_BYTES and (row := next(rows, None)):
        total_bytes += len(row["block"])
        yield row["block"]


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns of arbitrary lengths. Bytes are grouped by significance, so leading zeros compress away."""
    header = np.array([len(columns), *map(len, columns)])
    values = np.concatenate([header, *columns], dtype=np.int64, casting="unsafe")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress a block into columns of signed 64-bit integers."""
    values = (
        np.frombuffer(zstandard.decompress(block), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )
    num_columns = values[0]
    return np.split(values[num_columns + 1 :], np.cumsum(values[1:num_columns]))


def decompress_blocks(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress blocks and concatenate their corresponding columns."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, blocks))]


def get_blocks_by_name(name: str, group: pa.Table) -> list[bytes]:
    return [row["block"] for row in group.to_pylist() if row["name"] == name]


def shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield (shard, slice) for each non-empty shard of sorted unsigned hash keys. Shards are equal-width key ranges."""
    shard_ids = ((keys >> 32) * num_shards) >> 32
    starts = find_run_starts(shard_ids).tolist()
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(shard_ids[start]), slice(start, stop)
