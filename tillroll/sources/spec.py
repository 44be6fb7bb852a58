"""Source configuration: landing path, read options, expected columns and target table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tillroll.config import read_config
from tillroll.storage import files

WRITE_MODES = ("overwrite", "append", "ignore", "errorifexists")


@dataclass(frozen=True)
class Target:
    """A source's bronze table. Unqualified names and relative paths are resolved against the job's warehouse."""

    table: str
    path: str
    format: str = "parquet"
    mode: str = "overwrite"

    def __post_init__(self) -> None:
        if self.mode not in WRITE_MODES:
            raise ValueError(
                f"Write mode {self.mode!r} of {self.table} is none of {WRITE_MODES}"
            )


@dataclass(frozen=True)
class Source:
    """An input file, folder or glob. `columns` maps the expected names, as they appear in the files, to their types.

    CSV, JSON and Excel files are parsed individually, so each may have its own schema. With `uniform`, and for all
    other formats, `format` and `options` are passed to Spark's built-in reader, which infers one schema for all files.
    """

    name: str
    format: str
    path: str
    columns: Mapping[str, str]
    target: Target
    options: Mapping[str, object] = field(default_factory=dict)
    uniform: bool = False


def load_sources(
    spark: SparkSession,
    names: Sequence[str],
    config_path: str | None = None,
    landing: str | None = None,
) -> list[Source]:
    """Load the named sources from a JSON config, defaulting to the bundled one.

    Relative source paths are resolved against `landing`, or else the config file's folder. Null options are dropped.
    """
    source_configs = read_config(spark, config_path, "sources.json")
    if unknown_names := [name for name in names if name not in source_configs]:
        raise ValueError(
            f"Unknown sources {unknown_names}; the config has {list(source_configs)}"
        )
    root = landing or (
        files.qualify_path(spark, config_path).rpartition("/")[0]
        if config_path
        else "."
    )
    return [_parse_source(name, source_configs[name], root) for name in names]


def _parse_source(name: str, source_config: Mapping, root: str) -> Source:
    try:
        source = Source(
            name, **{**source_config, "target": Target(**source_config["target"])}
        )
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"Source {name} is incomplete or has unknown settings: {error}"
        ) from error
    options = {
        option: value for option, value in source.options.items() if value is not None
    }
    return replace(source, path=files.resolve_path(root, source.path), options=options)
