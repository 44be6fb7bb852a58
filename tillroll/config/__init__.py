"""Default source definitions and cleansing rules, used unless a job supplies its own config files."""

import json
from importlib import resources

from pyspark.sql import SparkSession

from tillroll.storage import files


def read_config(spark: SparkSession, path: str | None, default_filename: str) -> dict:
    """Load a JSON config from any file system Spark supports, or the bundled `default_filename` if `path` is None."""
    if path is None:
        return json.loads(
            resources.files(__name__)
            .joinpath(default_filename)
            .read_text(encoding="utf-8")
        )
    return json.loads(files.read_text(spark, path))
