"""Read a configured source into a DataFrame that still has the source's own names for the expected columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tillroll.operators.conform import (
    ORIGINAL_NAME_KEY,
    CollisionPolicy,
    resolve_storage_names,
)
from tillroll.sources.csv_files import read_csv
from tillroll.sources.json_files import read_json
from tillroll.sources.records import (
    ORIGIN_COLUMN_TYPES,
    RECORD_NO,
    get_field,
    file_origin_columns,
    filter_records,
)
from tillroll.sources.spec import Source
from tillroll.sources.workbooks import read_workbooks
from tillroll.storage.scratch import materialize

# The names of a record's unexpected columns.
EXTRA_NAMES_COLUMN = "_extra_names"

_RESERVED_COLUMNS = (*ORIGIN_COLUMN_TYPES, EXTRA_NAMES_COLUMN, "_values", "_write")
_READERS = {
    "csv": (read_csv, {"sep", "quote", "encoding"}),
    "json": (read_json, set()),
    "xlsx": (read_workbooks, {"sheet", "typed"}),
}


def has_per_file_schema(source: Source) -> bool:
    """Whether each file may have columns of its own, so that the unexpected ones are known only after a whole pass."""
    return not source.uniform and source.format in _READERS


def read_source(
    spark: SparkSession,
    source: Source,
    with_extras: bool = True,
    collisions: CollisionPolicy = "fail",
    known_extras: Sequence[str] = (),
) -> DataFrame:
    """The source's records with their origin. Leaving the unexpected columns out saves the pass that finds them.

    There may be any number of those; see `extra_columns` for their names.
    """
    if not has_per_file_schema(source):
        rows = (
            spark.read.format(source.format).options(**source.options).load(source.path)
        )
        return rows.select(
            "*",
            *file_origin_columns(),
            (monotonically_increasing_id() + 1).alias(RECORD_NO),
        )
    records = read_records(spark, source)
    if not with_extras:
        return select_expected_columns(records, source)
    # The records are stored so that they are decoded once, although their names must be known before their values.
    values = expr(
        f"transform({EXTRA_NAMES_COLUMN}, name -> get(_values, int(array_position(_names, name)) - 1)) AS _values"
    )
    staged = materialize(
        select_expected_columns(records, source, EXTRA_NAMES_COLUMN, values)
    )
    extras = extra_columns(staged, source, collisions, known_extras)
    spread = (
        get_field(sent, EXTRA_NAMES_COLUMN).alias(
            name, metadata={ORIGINAL_NAME_KEY: sent}
        )
        for sent, name in extras.items()
    )
    return staged.select("*", *spread).drop(EXTRA_NAMES_COLUMN, "_values")


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """The decoded records of a source that is read file by file, each with its `EXTRA_NAMES`."""
    read, understood = _READERS[source.format]
    if unknown := source.options.keys() - understood:
        raise ValueError(
            f"Source {source.name} must be `uniform` to use the options {sorted(unknown)}"
        )
    unexpected = array_except("_names", array(*map(lit, [*source.columns, None])))
    return filter_records(read(spark, source.path, **source.options)).withColumn(
        EXTRA_NAMES_COLUMN, unexpected
    )


def select_expected_columns(
    records: DataFrame, source: Source, *also: Column | str
) -> DataFrame:
    """Decoded records as the source's expected columns, all text, and their origin."""
    return records.select(
        *(get_field(name).alias(name) for name in source.columns),
        *ORIGIN_COLUMN_TYPES,
        *also,
    )


def extra_columns(
    records: DataFrame,
    source: Source,
    collisions: CollisionPolicy,
    known: Sequence[str],
) -> dict[str, str]:
    """The records' unexpected names in order of first appearance, each with the name to store it under.

    `known` are those of earlier loads into the same table, which keep the names that they have.
    """
    sightings = records.select(
        *ORIGIN_COLUMN_TYPES, posexplode(EXTRA_NAMES_COLUMN).alias("place", "name")
    )
    first_seen = sightings.groupBy("name").agg(
        F.min(struct(*ORIGIN_COLUMN_TYPES, "place")).alias("seen")
    )
    (sent,) = first_seen.agg(
        sort_array(collect_list(struct("seen", "name")))["name"]
    ).first()
    names = resolve_storage_names(
        [*source.columns, *known, *sent], collisions, _RESERVED_COLUMNS
    )
    return {name: names[name] for name in sent}
