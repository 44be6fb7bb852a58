"""Jobs that ingest a batch of source files into bronze and inspect it."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.conform import ExtraColumnPolicy
from tillroll.operators.profile import stack_tables
from tillroll.plans.bronze import get_data_columns, load_bronze, load_source
from tillroll.plans.warehouse import FEEDS, Warehouse
from tillroll.queries.data import DataFolder
from tillroll.reports.bronze import column_fill, extra_values
from tillroll.reports.files import audit, report_column_types, schema_drift
from tillroll.sources.records import FILE_ID, RECORD_NO
from tillroll.sources.spec import Source, load_sources

ReportBuilder = Callable[[DataFrame, Source], DataFrame]


def bronze_load(
    spark: SparkSession, data_dir: str, source_names: Sequence[str] = FEEDS
) -> DataFrame:
    """Load the configured sources with unexpected columns set to null, and count the non-null values per column."""
    return stack_tables(
        _load_and_report(DataFolder(spark, data_dir), source_names, "null", column_fill)
    )


def evolve_schema_keep_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources with unexpected columns preserved, and list the values in those columns."""
    return stack_tables(
        _load_and_report(DataFolder(spark, data_dir), FEEDS, "keep", extra_values),
        "source",
    )


def load_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load multi-line JSON files with schema drift into the typed bronze orders table."""
    return _load_feed(DataFolder(spark, data_dir), "orders")


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with differing headers into the typed bronze products table."""
    return _load_feed(DataFolder(spark, data_dir), "products")


def load_customers_excel(
    spark: SparkSession, data_dir: str, sheet: str = "Worksheet"
) -> DataFrame:
    """Load the given sheet from every workbook into the bronze customers table."""
    return _load_feed(DataFolder(spark, data_dir), "customers", sheet=sheet)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as readable, empty, corrupt or duplicate before loading."""
    return _inspect_archives(DataFolder(spark, data_dir), audit)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected columns for each file."""
    return _inspect_archives(DataFolder(spark, data_dir), schema_drift)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per file and overall, to show which files cause type widening."""
    (source,) = load_sources(spark, ["products"])
    return report_column_types(DataFolder(spark, data_dir).archive(source.name), source)


def with_record_ids(bronze_df: DataFrame) -> DataFrame:
    """Select `file_id` and `record_no`, followed by the bronze data columns with lowercased names."""
    data_columns = get_data_columns(bronze_df)
    return bronze_df.select(FILE_ID, RECORD_NO, *data_columns).toDF(
        "file_id", "record_no", *(name.lower() for name in data_columns)
    )


def _load_feed(data: DataFolder, feed: str, **options: str) -> DataFrame:
    (base_source,) = data.landed_sources([feed])
    source = replace(base_source, options={**base_source.options, **options})
    return with_record_ids(
        load_source(Warehouse.fresh(data.spark), source, extras="drop").read()
    )


def _load_and_report(
    data: DataFolder,
    feeds: Sequence[str],
    extra_column_policy: ExtraColumnPolicy,
    build_report: ReportBuilder,
) -> dict[str, DataFrame]:
    sources = data.landed_sources(feeds)
    tables = load_bronze(Warehouse.fresh(data.spark), sources, extra_column_policy)
    return {
        source.name: build_report(table.read(), source)
        for source, table in zip(sources, tables)
    }


def _inspect_archives(data: DataFolder, build_report: ReportBuilder) -> DataFrame:
    sources = load_sources(data.spark, FEEDS)
    return stack_tables(
        {
            source.name: build_report(data.archive(source.name), source)
            for source in sources
        },
        "source",
    )
