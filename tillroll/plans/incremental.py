"""Incrementally update the fact tables with newly landed order rows, without reprocessing old ones.

Data flows from the ledger to the enriched table to the snapshot. Each downstream table records the upstream folders
it has processed under `BUILT_FROM_KEY`, so it only needs to read new folders and a failed run can safely be retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from tillroll.functions.dates import parse_date
from tillroll.operators.dedup import keep_first
from tillroll.operators.joins import prefilter_by_keys
from tillroll.operators.rules import Rule, get_key_columns, get_table_rules
from tillroll.plans.gold import merge_snapshots, get_count_columns, sales_snapshot
from tillroll.plans.lines import get_latest_lines
from tillroll.plans.silver import (
    DATE_RECOVERED_COLUMN,
    enrich_ledger,
    build_ledger_entries,
    store_enriched,
)
from tillroll.plans.warehouse import BUILT_FROM_KEY, Warehouse
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import PartitionFolder, Table
from tillroll.storage.upsert import upsert

_LINE_COLUMNS = [
    "row_no",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "profit",
]


def upsert_lines(table: Table, order_rows: DataFrame) -> DataFrame:
    """Upsert order lines by `row_id`, keeping the row with the highest `row_no`, and return the merge actions."""
    lines = get_latest_lines(order_rows, *_LINE_COLUMNS, "order_date")
    lines_with_year = lines.withColumn(
        "order_year", F.year(parse_date("order_date"))
    ).drop("order_date")
    return upsert(
        table,
        lines_with_year,
        "row_id",
        replaces=lambda new, old: new["row_no"] > old["row_no"],
        check_key=False,
    )


@scratch_scope()
def apply_orders(
    warehouse: Warehouse,
    order_rows: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Sequence[Rule],
    arrival: Sequence[str] = ("row_no",),
) -> None:
    """Update the enriched table and the snapshot to match a full build from all rows applied so far.

    The tables may be missing, or come from a full build with the same `arrival` columns. New orders are appended and
    their totals added. A year is only read and rewritten if one of its orders is superseded by an earlier row.
    New files are not clustered; run `Table.optimize` periodically to cluster them.
    """
    if get_key_columns(get_table_rules(rules, "orders"), order_rows) != ["order_id"]:
        raise ValueError("Incremental updates need order_id alone as the key of orders")
    ledger = warehouse.ledger
    enriched = warehouse.enriched.unclustered()
    entries = build_ledger_entries(
        order_rows,
        rules,
        arrival,
        free_form_dates=DATE_RECOVERED_COLUMN in ledger.version().schema.names,
    )
    if enriched.exists():
        _enrich_pending_folders(ledger, enriched, customers, products)
        entries_to_upsert = materialize(
            _select_entries_to_upsert(
                entries, prefilter_by_keys(ledger.read(), order_rows, ["order_id"])
            )
        )
        if not entries_to_upsert.isEmpty():
            ledger.append(entries_to_upsert)
            _enrich_pending_folders(ledger, enriched, customers, products)
    else:
        ledger.overwrite(entries)
        store_enriched(ledger, enriched, customers, products)
    update_snapshot(enriched, warehouse.snapshot.unclustered())


def update_snapshot(enriched: Table, snapshot: Table) -> None:
    """Add the totals from new enriched folders, and recompute any year from which a folder was removed.

    A newly created snapshot includes `order_count`.
    """
    folders = enriched.version().folders
    processed = _get_processed_folders(snapshot)
    snapshot_version = snapshot.version()
    count_columns = (
        get_count_columns(snapshot) if snapshot_version.number else ["order_count"]
    )
    if BUILT_FROM_KEY not in snapshot_version.notes:
        snapshot.overwrite(
            sales_snapshot(enriched.read(), count_columns), {BUILT_FROM_KEY: folders}
        )
    elif affected_years := {
        folder.partition for folder in processed.symmetric_difference(folders)
    }:
        rebuild_years = {folder.partition for folder in processed.difference(folders)}
        pending = [
            folder
            for folder in folders
            if folder not in processed or folder.partition in rebuild_years
        ]
        totals = merge_snapshots(
            snapshot.read(affected_years - rebuild_years),
            sales_snapshot(enriched.read_folders(pending), count_columns),
        )
        snapshot.append(totals, {BUILT_FROM_KEY: folders}, replacing=affected_years)


def _get_processed_folders(table: Table) -> set[PartitionFolder]:
    return {
        PartitionFolder(*folder)
        for folder in table.version().notes.get(BUILT_FROM_KEY, [])
    }


def _select_entries_to_upsert(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return entries that are new or precede their order's current entry, with that entry's year in `displaced_in`."""
    entry_years = ledger.select(
        "order_id", "arrival", array(F.year("order_date")).alias("displaced_in")
    )
    current_entries = keep_first(
        entry_years, ["order_id"], ["arrival"]
    ).withColumnRenamed("arrival", "present")
    return (
        entries.join(current_entries, "order_id", "left")
        .filter("present IS NULL OR arrival < present")
        .drop("present")
    )


def _enrich_pending_folders(
    ledger: Table, enriched: Table, customers: DataFrame, products: DataFrame
) -> None:
    folders = ledger.version().folders
    processed = _get_processed_folders(enriched)
    if not processed or not processed.issubset(folders):
        raise ValueError(
            f"{enriched.name} was built without a ledger, or from another one; build it in full again"
        )
    if pending := [folder for folder in folders if folder not in processed]:
        entries = ledger.read_folders(pending)
        rebuild_years = {
            year
            for (year,) in entries.select(explode("displaced_in")).distinct().collect()
        }
        unchanged_df = enriched.read(rebuild_years).join(
            entries.filter("displaced_in IS NOT NULL"), "order_id", "left_anti"
        )
        new_df = enrich_ledger(entries, customers, products)
        enriched.append(
            new_df.unionByName(unchanged_df),
            {BUILT_FROM_KEY: folders},
            replacing=rebuild_years,
        )
