"""Named tables with atomic commits, backed by plain files.

Spark cannot overwrite a folder that it is reading, and a failed overwrite leaves a partial table. So every write
goes to a new folder and is then committed by a numbered version file that lists the table's active folders:

    <location>/_write=3f9c.../order_year=2023/part-....parquet
    <location>/_versions/0000000002.json

The table is registered as a catalog view over those folders. Reads by name or by location always see a consistent
snapshot. Writes never delete files; `superseded_folders` lists what a retention job can remove.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillroll.functions.text import quoted, to_sql_literal
from tillroll.operators.layout import ROWS_PER_FILE, cluster_rows
from tillroll.storage import files
from tillroll.storage.scratch import cached, has_wide_transformation

# Streaming appends compact a partition's smallest folders once it reaches this many.
MAX_FOLDERS = 8

# Takes the rows just written and returns additional all-null columns to add to the table schema.
NullColumns = Callable[[DataFrame], StructType]

_WRITE_ID_COLUMN = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnreadableTableError(RuntimeError):
    """The location contains data that cannot be read as this table and must not be overwritten."""


class PartitionFolder(NamedTuple):
    """The output folder of one write for one partition."""

    write: str
    partition: int | None


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. `notes` lets jobs commit their progress atomically with the data."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: tuple[PartitionFolder, ...] = ()
    notes: Mapping[str, object] = field(default_factory=dict)
    partition_by: str | None = None
    format: str | None = None
    # The clustering columns, set only when every partition is fully clustered by them.
    clustered_by: Sequence[str] = ()

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Version":
        metadata = json.loads(text)
        folders = tuple(PartitionFolder(*folder) for folder in metadata["folders"])
        return cls(
            **{
                **metadata,
                "schema": StructType.fromJson(metadata["schema"]),
                "folders": folders,
            }
        )


@dataclass(frozen=True)
class Table:
    """A versioned table that supports one writer at a time.

    `partition_by` is an integer column, such as a year. `cluster_by` lists the clustering columns: a single column
    gives files with disjoint key ranges, and multiple columns give a Z-order.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rows_per_file: int = ROWS_PER_FILE
    format: str = "parquet"
    # Folders this instance has registered in the catalog, so each micro-batch registers only its new ones.
    _declared: dict[str, set[PartitionFolder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, location: str, name: str | None = None) -> "Table":
        """Open the table at `location` with its stored partitioning and format."""
        table = cls(spark, name or location.rstrip("/").rpartition("/")[2], location)
        version = table.version()
        return replace(
            table,
            partition_by=version.partition_by,
            format=version.format or table.format,
        )

    def version(self) -> Version:
        """Return the current version, or version 0 if the location is missing, empty or has only uncommitted writes."""
        version_number = files.find_last_file_number(self.spark, self._version_file)
        if not version_number:
            if any(
                not name.startswith(("_", "."))
                for name in files.list_folder(self.spark, self.location)
            ):
                raise UnreadableTableError(
                    f"{self.location} holds files that are not table {self.name}"
                )
            return Version()
        try:
            return Version.from_json(
                files.read_text(self.spark, self._version_file(version_number))
            )
        except (KeyError, TypeError, ValueError) as error:
            raise UnreadableTableError(
                f"Version {version_number} of {self.name}, the current one, is damaged"
            ) from error

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, partitions: Collection[int | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        version = self._same_layout()
        if not version.number:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self.location}"
            )
        folders = [
            folder
            for folder in version.folders
            if partitions is None or folder.partition in partitions
        ]
        return self._load(folders, version.schema)

    def read_folders(self, folders: Collection[PartitionFolder]) -> DataFrame:
        """Read specific folders of the current version, such as those added since a job's last run."""
        return self._load(folders, self._same_layout().schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version(), schema, [], None)

    def overwrite(
        self,
        df: DataFrame,
        notes: Mapping[str, object] | None = None,
        null_columns: NullColumns | None = None,
    ) -> None:
        """Overwrite the whole table, including its schema and notes. Partitions absent from `df` are dropped."""
        self._add(Version(self.version().number), df, notes, null_columns)

    def append(
        self,
        df: DataFrame,
        notes: Mapping[str, object] | None = None,
        replacing: Collection[int | None] = (),
        null_columns: NullColumns | None = None,
    ) -> None:
        """Append rows, dropping the existing rows of the partitions in `replacing` in the same commit.

        New columns are added to the schema and are null in existing rows.
        """
        base_version = self._same_layout()
        retained_folders = tuple(
            folder
            for folder in base_version.folders
            if folder.partition not in replacing
        )
        self._add(
            replace(base_version, folders=retained_folders), df, notes, null_columns
        )

    def optimize(self, folders: Collection[PartitionFolder] | None = None) -> None:
        """Compact `folders` (all by default) into files of up to `rows_per_file` rows, clustered by `cluster_by`."""
        base_version = self.version()
        compacted_folders = self._save(
            self._clustered(
                self.read() if folders is None else self.read_folders(folders)
            )
        )
        retained_folders = (
            []
            if folders is None
            else [folder for folder in base_version.folders if folder not in folders]
        )
        self._publish(
            base_version,
            base_version.schema,
            retained_folders + compacted_folders,
            None,
        )

    def is_clustered(self) -> bool:
        """Return whether the file layout already satisfies `cluster_by`, so `optimize` is not needed."""
        return (
            not self.cluster_by or tuple(self.version().clustered_by) == self.cluster_by
        )

    def merge_small_folders(self) -> None:
        """Compact the small folders of each partition that has at least `MAX_FOLDERS` folders.

        Selects the smaller half, plus each further folder no larger than the total selected so far. This limits
        write amplification: a large folder is rewritten only with at least as many bytes of newer data.
        """
        folders_by_partition = defaultdict(list)
        to_compact = set()
        for folder in self.version().folders:
            folders_by_partition[folder.partition].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) >= MAX_FOLDERS:
                sizes = {
                    folder: files.get_folder_size(self.spark, self._path(folder))
                    for folder in folders
                }
                total = 0
                for rank, folder in enumerate(sorted(folders, key=sizes.get)):
                    if rank < len(folders) // 2 or sizes[folder] <= total:
                        to_compact.add(folder)
                        total += sizes[folder]
        if to_compact:
            self.optimize(to_compact)

    def unclustered(self) -> "Table":
        """Return this table with the clustering shuffle disabled, for data that will be rewritten or read once."""
        return replace(self, cluster_by=())

    def register(self) -> None:
        """Register the current version in the catalog. A new session without a metastore needs this."""
        self._register(self._same_layout())

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed writes that the current version does not reference."""
        active_paths = {self._path(folder) for folder in self.version().folders}
        active_parents = {path.rpartition("/")[0] for path in active_paths}

        def find_unused(folder: str) -> list[str]:
            paths = [
                f"{folder}/{name}"
                for name in files.list_folder(self.spark, folder)
                if "=" in name
            ]
            groups = (
                find_unused(path) if path in active_parents else [path]
                for path in paths
                if path not in active_paths
            )
            return [path for paths in groups for path in paths]

        return [
            path
            for path in find_unused(self.location)
            if path.startswith(f"{self.location}/{_WRITE_ID_COLUMN}=")
        ]

    def _version_file(self, version_number: int) -> str:
        return f"{self.location}/_versions/{version_number:010d}.json"

    def _same_layout(self) -> Version:
        """Return the current version after validating that its partitioning and format match this table's."""
        version = self.version()
        if version.number and (version.partition_by, version.format) != (
            self.partition_by,
            self.format,
        ):
            raise UnreadableTableError(
                f"{self.name} is stored as {version.format}, partitioned by {version.partition_by}"
            )
        return version

    def _path(self, folder: PartitionFolder) -> str:
        path = f"{self.location}/{_WRITE_ID_COLUMN}={folder.write}"
        if self.partition_by is None:
            return path
        return f"{path}/{self.partition_by}={_NULL_PARTITION if folder.partition is None else folder.partition}"

    def _load(
        self, folders: Collection[PartitionFolder], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(_add_write_id_field(schema))
        df = reader.load(
            [self._path(folder) for folder in folders], basePath=self.location
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _add(
        self,
        base_version: Version,
        df: DataFrame,
        notes: Mapping[str, object] | None,
        null_columns: NullColumns | None,
    ) -> None:
        schema = _merge_schemas(base_version.schema, df.schema)
        new_folders = self._write(df)
        if null_columns:
            schema = _merge_schemas(
                schema, null_columns(self._load(new_folders, df.schema))
            )
        self._publish(
            base_version, schema, [*base_version.folders, *new_folders], notes
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return cluster_rows(df, self.cluster_by, self.partition_by, self.rows_per_file)

    def _write(self, df: DataFrame) -> list[PartitionFolder]:
        if not self.cluster_by:
            return self._save(df)
        with cached(df) if has_wide_transformation(df) else nullcontext():
            return self._save(self._clustered(df))

    def _save(self, df: DataFrame) -> list[PartitionFolder]:
        path = files.allocate_owned_folder(f"{self.location}/{_WRITE_ID_COLUMN}=")
        write_id = path.rpartition("=")[2]
        writer = df.write.format(self.format).option(
            "maxRecordsPerFile", self.rows_per_file
        )
        if self.partition_by is None:
            writer.save(path)
            return [PartitionFolder(write_id, None)]
        if not isinstance(df.schema[self.partition_by].dataType, IntegralType):
            raise TypeError(
                f"Partition column {self.partition_by} of {self.name} must be an integer"
            )
        writer.partitionBy(self.partition_by).save(path)
        values = [
            name.partition("=")[2]
            for name in files.list_folder(self.spark, path)
            if "=" in name
        ]
        return [
            PartitionFolder(write_id, None if value == _NULL_PARTITION else int(value))
            for value in values
        ]

    def _publish(
        self,
        base_version: Version,
        schema: StructType,
        folders: list[PartitionFolder],
        notes: Mapping[str, object] | None,
    ) -> None:
        """Commit `folders` as the next version. Fails if another writer has committed since `base_version` was read."""
        notes = {**base_version.notes, **(notes or {})}
        same_clustering = (
            set(folders).isdisjoint(base_version.folders)
            or tuple(base_version.clustered_by) == self.cluster_by
        )
        is_compacted = len({folder.partition for folder in folders}) == len(folders)
        layout = (
            self.partition_by,
            self.format,
            list(self.cluster_by) if same_clustering and is_compacted else [],
        )
        version = Version(
            base_version.number + 1, schema.toNullable(), tuple(folders), notes, *layout
        )
        files.create_text(
            self.spark, self._version_file(version.number), version.to_json()
        )
        self._register(version)

    def _register(self, version: Version) -> None:
        """Register writes as partitions of an external table, and the table name as a view of the active ones."""
        keys = (
            [_WRITE_ID_COLUMN, quoted(self.partition_by)]
            if self.partition_by
            else [_WRITE_ID_COLUMN]
        )
        table_ddl = (
            f"({_add_write_id_field(version.schema).toDDL()}) USING {self.format} "
            f"PARTITIONED BY ({', '.join(keys)}) LOCATION {to_sql_literal(self.location)}"
        )
        # A DDL change gets a new backing table, so the view stays valid until it is repointed.
        backing_table = f"{self.name}_files_{zlib.crc32(table_ddl.encode()):08x}"
        if not self.spark.catalog.tableExists(backing_table):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {backing_table} {table_ddl}")
            self._declared.pop(backing_table, None)

        partition_specs, active_folder_ids = [], []
        for folder in version.folders:
            if folder not in self._declared.get(backing_table, ()):
                values = ", ".join(
                    f"{key} = {to_sql_literal(value)}"
                    for key, value in zip(keys, folder)
                )
                partition_specs.append(f"PARTITION ({values})")
            active_folder_ids.append(
                to_sql_literal(
                    "/".join(str(value) for value in folder if value is not None)
                )
            )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self._declared[backing_table] = set(version.folders)
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self.name} AS SELECT {', '.join(map(quoted, version.schema.names))} FROM {backing_table} "
            f"WHERE concat_ws('/', {', '.join(keys)}) IN ({', '.join(active_folder_ids) or 'NULL'})"
        )


def _add_write_id_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_WRITE_ID_COLUMN, StringType())])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Type changes are rejected because old files are not rewritten."""
    by_name = {column.name.lower(): column for column in existing}
    for column in incoming:
        if (
            by_name.get(column.name.lower(), column).simpleString()
            != column.simpleString()
        ):
            raise TypeError(
                f"Column {column.simpleString()} is stored as {by_name[column.name.lower()].simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name.lower() not in by_name),
        ]
    )
