"""Tables that are hash-partitioned by key, so that a small update rewrites only a few partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillroll.storage.table import Table

BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class Buckets:
    """A table hashed by `key` into `count` buckets, or `count` buckets per value of the integer column `within`.

    Updating k keys affects at most k buckets, so use many more buckets than there are keys in a typical batch.
    """

    table: Table
    key: str
    count: int
    within: str | None = None

    @classmethod
    def of(
        cls, table: Table, key: str, num_buckets: int, within: str | None = None
    ) -> "Buckets":
        """Apply the bucket layout to `table`. An existing table keeps the bucket count it was created with."""
        bucketed_table = replace(table, partition_by=BUCKET_COLUMN, cluster_by=())
        return cls(
            bucketed_table,
            key,
            bucketed_table.version().notes.get("buckets", num_buckets),
            within,
        )

    @property
    def note(self) -> dict[str, int]:
        return {"buckets": self.count}

    def placed(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with each row's bucket ID in `BUCKET_COLUMN`."""
        bucket_offset = (
            coalesce(col(self.within).cast("long"), lit(0)) * self.count
            if self.within
            else lit(0)
        )
        return rows.withColumn(
            BUCKET_COLUMN, bucket_offset + pmod(xxhash64(self.key), lit(self.count))
        )

    def touched_by(self, rows: DataFrame) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in self.placed(rows)
            .select(BUCKET_COLUMN)
            .distinct()
            .collect()
        }

    def overwrite(self, rows: DataFrame) -> None:
        self.table.overwrite(
            self.placed(rows).hint("rebalance", BUCKET_COLUMN), self.note
        )

    def replace(
        self, bucket_ids: set[int], rows: DataFrame, notes: Mapping[str, object]
    ) -> None:
        """Overwrite the given buckets with `rows`."""
        self.table.append(
            self.placed(rows).hint("rebalance", BUCKET_COLUMN),
            {**self.note, **notes},
            replacing=bucket_ids,
        )
