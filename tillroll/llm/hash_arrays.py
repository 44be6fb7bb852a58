"""A read-only count table, range-partitioned by 64-bit key into one sorted file per shard."""

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa

from tillroll.llm.blocks import shard_slices
from tillroll.llm.runtime import task_file

# A process is limited to about 65,000 memory mappings, and a model has several tables.
_MAPPED_SHARDS = 4096


def write_shard(
    prefix: str, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
) -> None:
    """Write a shard as an uncompressed Arrow file, downcasting each count column to the smallest type that fits."""
    counts = {
        f"count_{i}": column.astype(np.min_scalar_type(column.max()))
        for i, column in enumerate(columns)
    }
    batch = pa.record_batch({"key": keys, **counts})
    with task_file(_path(prefix, shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class HashArrays:
    """A worker-side shard reader. Shards are memory-mapped so that workers on the same machine share pages."""

    def __init__(self, prefix: str, sizes: Sequence[int], width: int) -> None:
        self._sizes, self._width = sizes, width
        self._firsts = np.cumsum(sizes) - sizes
        self._shard = lru_cache(_MAPPED_SHARDS)(partial(_map_shard, prefix))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's rank in the table and its counts by column. Missing keys get rank -1 and zero counts."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        ranks = np.full(len(unique_keys), -1)
        counts = np.zeros((self._width, len(unique_keys)), np.int64)
        for shard, key_slice in shard_slices(unique_keys, len(self._sizes)):
            if self._sizes[shard]:
                shard_keys, *columns = self._shard(shard)
                positions = np.minimum(
                    np.searchsorted(shard_keys, unique_keys[key_slice]),
                    len(shard_keys) - 1,
                )
                found = shard_keys[positions] == unique_keys[key_slice]
                ranks[key_slice] = np.where(found, positions + self._firsts[shard], -1)
                counts[:, key_slice] = [column[positions] * found for column in columns]
        return ranks[inverse], counts.take(inverse, axis=1)


def _map_shard(prefix: str, shard: int) -> list[np.ndarray]:
    with pa.memory_map(_path(prefix, shard)) as mapped_file:
        return [
            column.to_numpy()
            for column in pa.ipc.open_file(mapped_file).get_batch(0).columns
        ]


def _path(prefix: str, shard: int) -> str:
    return f"{prefix}-{shard:06d}.arrow"
