from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tillroll.storage.scratch import materialize, scratch_scope, get_scratch_root
from tillroll.storage.table import Table, UnreadableTableError
from tillroll.storage.upsert import upsert, with_actions

SCHEMA = "key string, year int, value string"
INITIAL_ROWS = [("a", 2021, "x"), ("b", 2022, "x"), ("c", 2023, None), ("d", None, "x")]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(warehouse, tmp_path, rows):
    facts_table = warehouse.table(
        "facts", str(tmp_path / "it's a table"), partition_by="year"
    )
    facts_table.overwrite(rows(INITIAL_ROWS))
    return facts_table


def assert_table_rows(table, expected):
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.spark.table(table.name), expected)


def test_overwrite_drops_absent_partitions_without_affecting_active_readers(
    table, rows
):
    snapshot_df = table.read()
    table.overwrite(rows([("e", 2024, "x")]))
    assert_table_rows(table, [("e", 2024, "x")])
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert len(table.superseded_folders()) == 1
    table.overwrite(rows([]))
    assert_table_rows(table, [])


def test_replacing_partitions_does_not_rewrite_other_partitions(table, rows):
    files_before = table.read([2021]).inputFiles()
    table.append(rows([("e", 2022, "y")]), replacing=[2022, 2023, None])
    assert_table_rows(table, [INITIAL_ROWS[0], ("e", 2022, "y")])
    assert table.read([2021]).inputFiles() == files_before


def test_append_adds_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows([("e", 2021, "y")]).withColumn("note.1", lit(1)))
    assert_table_rows(
        table, [*(row + (None,) for row in INITIAL_ROWS), ("e", 2021, "y", 1)]
    )
    with pytest.raises(TypeError, match="stored as"):
        table.append(rows(INITIAL_ROWS).withColumn("value", lit(1)))


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows(INITIAL_ROWS).withColumn(
        "value", expr("IF(key = 'c', raise_error('disk full'), 'new')")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df)
    assert_table_rows(table, INITIAL_ROWS)


def test_concurrent_write_conflict_fails_without_losing_committed_rows(
    table, rows, monkeypatch
):
    original_save = Table._save

    def save_after_concurrent_append(self, df):
        monkeypatch.undo()
        table.append(rows([("fast", 2021, "x")]))
        return original_save(self, df)

    monkeypatch.setattr(Table, "_save", save_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(rows([("slow", 2021, "x")]))
    assert_table_rows(table, [*INITIAL_ROWS, ("fast", 2021, "x")])


def test_table_registered_from_existing_files_supports_partition_pruning(spark, table):
    spark.sql(f"DROP DATABASE {table.name.partition('.')[0]} CASCADE")
    restored_table = Table.at(spark, table.location, "restored_facts")
    restored_table.register()
    assert_table_rows(restored_table, INITIAL_ROWS)
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(
        spark.table(restored_table.name).filter("year = 2022")
    )


def test_read_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(UnreadableTableError, match="partitioned by year"):
        Table(spark, "unpartitioned", table.location).read()


def test_upsert_inserts_new_replaces_matched_and_keeps_unmatched_rows(table, rows):
    files_before = table.read([2023]).inputFiles()
    source_df = rows(
        [("a", 2021, None), ("c", 2023, None), ("d", 2024, "x"), ("e", 2021, "y")]
    )
    assert_rows_equal(
        with_actions(table, upsert(table, source_df, "key"), "key"),
        [
            ("a", 2021, None, "updated"),
            ("b", 2022, "x", "kept"),
            ("c", 2023, None, "unchanged"),
            ("d", 2024, "x", "updated"),
            ("e", 2021, "y", "inserted"),
        ],
    )
    assert table.read([2023]).inputFiles() == files_before

    merged_version = table.version()
    table.spark.sql(f"DROP VIEW {table.name}")
    assert {action for _, action in collect_rows(upsert(table, source_df, "key"))} == {
        "unchanged"
    }
    assert (
        table.version() == merged_version and table.spark.table(table.name).count() == 5
    )


def test_upsert_without_changes_compacts_and_clusters_once(spark, warehouse):
    table = warehouse.table("keys", "keys", cluster_by=("id",))
    keys_df = spark.range(120, numPartitions=12)
    table.unclustered().overwrite(keys_df)
    upsert(table, keys_df, "id")
    assert len(table.read().inputFiles()) == 1 and collect_rows(
        table.read()
    ) == collect_rows(keys_df)
    clustered_version = table.version()
    upsert(table, keys_df, "id")
    assert table.version() == clustered_version


def test_replaced_partition_is_superseded_while_sibling_partitions_remain_active(
    table, rows
):
    table.append(rows([]), replacing=[2022])
    assert [
        folder.rpartition("/")[2]
        for folder in table.superseded_folders()
        if "year" in folder
    ] == ["year=2022"]


@pytest.mark.parametrize("keys", [["e", "e"], ["a", "a"], [None]])
def test_upsert_rejects_null_and_duplicate_keys(table, rows, keys):
    with pytest.raises(ValueError, match="null or repeated"):
        upsert(table, rows([(key, 2021, "x") for key in keys]), "key")
    assert_table_rows(table, INITIAL_ROWS)


def test_upsert_rejects_source_with_missing_column(table, rows):
    with pytest.raises(ValueError, match="lacks"):
        upsert(table, rows(INITIAL_ROWS).drop("value"), "key")


@pytest.mark.parametrize("leftover", [None, "", "_write=unfinished"])
def test_first_upsert_creates_table(warehouse, tmp_path, rows, leftover):
    if leftover is not None:
        (tmp_path / "new" / leftover).mkdir(parents=True)
    table = warehouse.table("created", str(tmp_path / "new"), cluster_by=("key",))
    upsert(table, rows(INITIAL_ROWS), "key")
    assert_table_rows(table, INITIAL_ROWS)


def test_upsert_does_not_overwrite_unreadable_table(warehouse, table, tmp_path, rows):
    # Simulate a corrupt version file with truncated JSON.
    (Path(table.location) / "_versions" / "0000000002.json").write_text('{"number": 2')
    with pytest.raises(UnreadableTableError):
        upsert(table, rows(INITIAL_ROWS), "key")
    with pytest.raises(UnreadableTableError):
        upsert(
            warehouse.table("foreign_files", str(tmp_path)), rows(INITIAL_ROWS), "key"
        )


def test_materialized_data_is_kept_under_scratch_root_until_scope_exits(spark):
    with scratch_scope():
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )
    assert not path.parent.exists() and path.parent.parent.exists()


def test_scratch_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
