"""Bronze layer: all raw source records, with conformed column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.text import quoted
from tillroll.operators.conform import (
    ORIGINAL_NAME_KEY,
    CollisionPolicy,
    ExtraColumnPolicy,
    conform,
)
from tillroll.operators.profile import stack_tables
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_concurrently
from tillroll.sources import reader
from tillroll.sources.records import ORIGIN_COLUMN_TYPES
from tillroll.sources.spec import Source
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.table import Table

_METADATA_COLUMNS = (*ORIGIN_COLUMN_TYPES, reader.EXTRA_NAMES_COLUMN)


def load_bronze(
    warehouse: Warehouse, sources: Sequence[Source], extras: ExtraColumnPolicy = "keep"
) -> list[Table]:
    """Load the sources into their bronze tables concurrently."""
    return run_concurrently(
        warehouse.spark, lambda source: load_source(warehouse, source, extras), sources
    )


@scratch_scope()
def load_source(
    warehouse: Warehouse,
    source: Source,
    extras: ExtraColumnPolicy = "keep",
    load_id: str | None = None,
    collisions: CollisionPolicy = "fail",
) -> Table:
    """Read a source, conform it and write it using its target's save mode.

    `load_id` is stored with the rows, so retrying an interrupted load cannot append them twice. `collisions`
    controls how to handle an extra column whose cleaned name is already in use (see `resolve_storage_names`).
    """
    table = warehouse.bronze(source)
    mode = source.target.mode
    if mode != "overwrite" and table.exists():
        if mode == "ignore" or (
            load_id and table.version().notes.get("load_id") == load_id
        ):
            table.register()
            return table
        if mode == "errorifexists":
            raise FileExistsError(f"Table {table.name} exists already")
    write, existing_schema = (
        (table.append, table.version().schema)
        if mode == "append"
        else (table.overwrite, [])
    )
    known_names = [
        field.metadata[ORIGINAL_NAME_KEY]
        for field in existing_schema
        if ORIGINAL_NAME_KEY in field.metadata
    ]

    def build_extras_schema(written_df: DataFrame) -> StructType:
        names = reader.extra_columns(written_df, source, collisions, known_names)
        return StructType(
            [
                StructField(name, StringType(), metadata={ORIGINAL_NAME_KEY: original})
                for original, name in names.items()
            ]
        )

    if extras == "null" and reader.has_per_file_schema(source):
        # All-null columns need not be stored in the data files, so their names can be resolved after the write.
        df = reader.select_expected_columns(
            reader.read_records(warehouse.spark, source),
            source,
            reader.EXTRA_NAMES_COLUMN,
        )
        write(
            to_bronze(df, source),
            {"load_id": load_id},
            null_columns=build_extras_schema,
        )
    else:
        df = reader.read_source(
            warehouse.spark, source, extras != "drop", collisions, known_names
        )
        write(to_bronze(df, source, extras, collisions), {"load_id": load_id})
    return table


@scratch_scope()
def load_together(warehouse: Warehouse, sources: Sequence[Source]) -> Table:
    """Overwrite a bronze table shared by several sources with a `source` column followed by their expected columns."""
    if (
        len({source.target for source in sources}) != 1
        or sources[0].target.mode != "overwrite"
    ):
        raise ValueError(
            f"Sources {[source.name for source in sources]} must all overwrite the same table"
        )
    source_dfs = {
        source.name: to_bronze(
            reader.read_source(warehouse.spark, source, False), source
        )
        for source in sources
    }
    table = warehouse.bronze(sources[0])
    table.overwrite(stack_tables(source_dfs, "source"))
    return table


def to_bronze(
    df: DataFrame,
    source: Source,
    extras: ExtraColumnPolicy = "keep",
    collisions: CollisionPolicy = "fail",
) -> DataFrame:
    """Conform `df` to the bronze schema: typed expected columns, then extra columns, then origin metadata."""
    conformed = conform(
        df, {**source.columns, **ORIGIN_COLUMN_TYPES}, extras, collisions
    )
    return conformed.selectExpr(
        *map(quoted, sorted(conformed.columns, key=_METADATA_COLUMNS.__contains__))
    )


def get_data_columns(bronze_df: DataFrame) -> list[str]:
    """Return the columns of a bronze table, excluding ingestion metadata."""
    return [name for name in bronze_df.columns if name not in _METADATA_COLUMNS]
