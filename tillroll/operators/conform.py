"""Handle schema drift by conforming a DataFrame to the schema that downstream steps expect."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from tillroll.functions.dates import parse_date, parse_utc_timestamp
from tillroll.functions.text import as_column, parse_number, parse_whole_number

ExtraColumnPolicy = Literal["keep", "null", "drop"]
CollisionPolicy = Literal["fail", "rename"]

# Metadata key for an extra column's original name in the source files.
ORIGINAL_NAME_KEY = "sent_as"

_TEXT_PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "date": parse_date,
    "timestamp": parse_utc_timestamp,
}


def clean_name(name: str) -> str:
    """Replace spaces and hyphens with underscores, preserving case."""
    return re.sub("[ -]", "_", name)


def resolve_storage_names(
    names: Iterable[str],
    collisions: CollisionPolicy = "fail",
    reserved_names: Iterable[str] = (),
) -> dict[str, str]:
    """Map each name to a cleaned storage name that is unique in a case-insensitive catalog.

    A name gets a suffix if it is in `reserved_names` or differs from an earlier one only by case (`State`, `state`).
    Names that are identical after cleaning (`Order ID`, `Order_ID`) raise `ValueError`, unless `collisions` is
    `rename`, in which case the later one gets a suffix too.
    """
    storage_names = {}
    names_by_cleaned = defaultdict(list)
    used_names = {"", *reserved_names}
    for name in dict.fromkeys(names):
        cleaned = clean_name(name)
        names_by_cleaned[cleaned].append(name)
        while cleaned.casefold() in used_names:
            cleaned += f"_{zlib.crc32(name.encode()):08x}"
        storage_names[name] = cleaned
        used_names.add(cleaned.casefold())
    if collisions != "rename" and (
        colliding_names := [
            group for group in names_by_cleaned.values() if len(group) > 1
        ]
    ):
        raise ValueError(f"Column names collide: {colliding_names}")
    return storage_names


def own_name(column: StructField) -> str:
    """Return a stored column's cleaned name without any collision suffix."""
    return clean_name(column.metadata.get(ORIGINAL_NAME_KEY, column.name))


def clean_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*resolve_storage_names(df.columns).values())


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns))


def evolve_schema(
    df: DataFrame,
    expected_schema: Mapping[str, str],
    extra_policy: ExtraColumnPolicy = "keep",
) -> DataFrame:
    """Select and cast the columns of `expected_schema` in order, followed by any extra columns.

    Names must match exactly, so a misspelt column is never mapped to an expected one. Missing columns and values that
    cannot be cast become null. Depending on `extra_policy`, extra columns are preserved (`keep`), set to null (`null`)
    or removed (`drop`).
    """
    if extra_policy not in ("keep", "null", "drop"):
        raise ValueError(f"Unknown handling of extra columns: {extra_policy!r}")
    source_types = dict(df.dtypes)
    columns = {
        name: _cast_column(name, source_types.get(name), target_type)
        for name, target_type in expected_schema.items()
    }
    if extra_policy != "drop":
        for name, dtype in source_types.items():
            columns.setdefault(
                name,
                _cast_column(name, dtype if extra_policy == "keep" else None, dtype),
            )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def conform(
    df: DataFrame,
    expected_schema: Mapping[str, str],
    extra_policy: ExtraColumnPolicy = "keep",
    collisions: CollisionPolicy = "fail",
) -> DataFrame:
    """Evolve the schema, matching columns by source name and renaming them with `resolve_storage_names`."""
    storage_names = resolve_storage_names(
        [*expected_schema, *df.columns],
        "rename" if extra_policy == "drop" else collisions,
    )
    renamed_df = df.toDF(*(storage_names[name] for name in df.columns))
    evolved_df = evolve_schema(
        renamed_df,
        {storage_names[name]: dtype for name, dtype in expected_schema.items()},
        extra_policy,
    )
    for source_name, name in storage_names.items():
        if name != clean_name(source_name) and name in evolved_df.columns:
            evolved_df = evolved_df.withMetadata(name, {ORIGINAL_NAME_KEY: source_name})
    return evolved_df


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return lit(None).cast(target_type)
    if source_type == target_type:
        return as_column(name)
    if source_type == "string" and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](name)
    return as_column(name).try_cast(target_type)
