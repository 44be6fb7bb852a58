"""Silver layer: cleansed dimensions, and orders enriched with customer and product attributes."""

from collections.abc import Mapping, Sequence
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, year

from tillroll.functions.dates import (
    require_parsed_date,
    parse_date,
    parse_free_form_date,
)
from tillroll.functions.money import round_to_cents
from tillroll.operators.joins import join_dimensions
from tillroll.operators.rules import (
    Rule,
    cleanse,
    get_key_columns,
    require_known_tables,
    get_table_rules,
)
from tillroll.plans.warehouse import BUILT_FROM_KEY, FEEDS, ID_COLUMNS, Warehouse
from tillroll.session import run_concurrently
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.table import Table
from tillroll.storage.upsert import upsert

DIMENSIONS = ("customers", "products")

# Silver columns for each feed and for the enriched table.
FEED_COLUMNS = {
    "orders": ["order_id", "order_date", "customer_id", "product_id", "profit"],
    "customers": ["customer_name", "customer_id", "country"],
    "products": ["product_id", "category", "sub_category"],
}
ENRICHED_COLUMNS = [
    *FEED_COLUMNS["customers"],
    "order_id",
    "order_date",
    "profit",
    *FEED_COLUMNS["products"],
    "order_year",
]
# Added when free-form date parsing is enabled. Flags orders whose date could only be parsed that way.
DATE_RECOVERED_COLUMN = "date_recovered"


@scratch_scope()
def build_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    arrival: Sequence[str],
) -> None:
    """Upsert both dimensions and overwrite the ledger and the enriched table.

    Orders are joined to the current batch's customers and products, not to dimension rows from previous runs.
    """

    def cleanse_and_write(feed: str) -> DataFrame | None:
        if feed == "orders":
            return warehouse.ledger.overwrite(
                build_ledger_entries(bronze[feed], rules, arrival)
            )
        return materialize(cleanse_feed(feed, bronze[feed], rules, arrival))

    _, customers, products = run_concurrently(warehouse.spark, cleanse_and_write, FEEDS)
    write_tasks = [
        lambda: upsert_dimension(warehouse, "customers", customers, rules),
        lambda: upsert_dimension(warehouse, "products", products, rules),
        lambda: store_enriched(
            warehouse.ledger, warehouse.enriched, customers, products
        ),
    ]
    run_concurrently(warehouse.spark, call, write_tasks)


def upsert_dimension(
    warehouse: Warehouse, feed: str, cleansed_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Upsert a feed cleansed by `rules`. Key validation is skipped if the rules guarantee the id is a primary key."""
    key = ID_COLUMNS[feed]
    feed_rules = get_table_rules(rules, feed)
    is_primary_key = get_key_columns(feed_rules, cleansed_df) == [key] and any(
        rule.column.lower() == key for rule in feed_rules if not rule.is_key
    )
    return upsert(
        warehouse.dimension(feed), cleansed_df, key, check_key=not is_primary_key
    )


def build_ledger_entries(
    raw_orders: DataFrame,
    rules: Sequence[Rule],
    arrival: Sequence[str],
    **date_options: bool,
) -> DataFrame:
    """Cleanse orders and pack the `arrival` columns into a struct. `date_options` are passed to `cleanse_feed`."""
    orders = cleanse_feed(
        "orders", raw_orders, rules, arrival, also=arrival, **date_options
    )
    return orders.withColumn("arrival", struct(*arrival)).drop(
        *set(arrival).difference(FEED_COLUMNS["orders"])
    )


def enrich_ledger(
    ledger_df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    return enrich(ledger_df.drop("arrival", "displaced_in"), customers, products)


def store_enriched(
    ledger: Table, enriched: Table, customers: DataFrame, products: DataFrame
) -> None:
    """Rebuild the enriched table from the full ledger, recording the source folders for later incremental updates."""
    enriched.overwrite(
        enrich_ledger(ledger.read(), customers, products),
        {BUILT_FROM_KEY: ledger.version().folders},
    )


def cleanse_feed(
    feed: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    arrival: Sequence[str],
    also: Sequence[str] = (),
    strict_dates: bool = False,
    free_form_dates: bool = False,
) -> DataFrame:
    """Apply the feed's cleansing rules and select its silver columns plus those in `also`.

    Deduplication keeps the first row per key in `arrival` order. Order dates are parsed afterwards, so dropped
    rows are never parsed (see `with_order_date`).
    """
    require_known_tables(rules, FEEDS)
    cleansed_df = cleanse(
        rows,
        get_table_rules(rules, feed),
        arrival,
        list(dict.fromkeys([*FEED_COLUMNS[feed], *also])),
    )
    return (
        with_order_date(cleansed_df, strict_dates, free_form_dates)
        if feed == "orders"
        else cleansed_df
    )


def with_order_date(
    orders: DataFrame, strict: bool = False, free_form: bool = False
) -> DataFrame:
    """Parse `order_date` from string to date. Unparseable values become null, or fail the job if `strict`.

    With `free_form`, hand-typed and loosely formatted dates are also parsed and flagged in `DATE_RECOVERED_COLUMN`.
    """
    raw_date = col("order_date")
    if not free_form:
        return orders.withColumn("order_date", parse_date(raw_date, strict))
    parsed_date = parse_free_form_date(raw_date)
    parsed_df = orders.withColumns(
        {
            "order_date": (
                require_parsed_date(parsed_date, raw_date) if strict else parsed_date
            ),
            DATE_RECOVERED_COLUMN: parse_date(raw_date),
        }
    )
    return parsed_df.withColumn(
        DATE_RECOVERED_COLUMN, isnull(DATE_RECOVERED_COLUMN) & isnotnull("order_date")
    )


def enrich(
    orders: DataFrame, customers: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to customers and products, add the order year, and round profit to cents.

    An `inner` join drops orders with no matching customer or product; a `left` join keeps them. Any extra
    input columns are placed after `ENRICHED_COLUMNS`.
    """
    joined_df = join_dimensions(
        orders, {"customer_id": customers, "product_id": products}, how
    )
    enriched_df = joined_df.withColumns(
        {"profit": round_to_cents("profit"), "order_year": year("order_date")}
    )
    return enriched_df.selectExpr(
        *ENRICHED_COLUMNS,
        *(name for name in joined_df.columns if name not in ENRICHED_COLUMNS),
    )


def enrich_keeping_orphans(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich orders using left joins, flagging dimension matches in `customer_found` and `product_found`."""
    match_flag = lit(True)
    flagged_df = enrich(
        orders,
        customers.withColumn("customer_found", match_flag),
        products.withColumn("product_found", match_flag),
        "left",
    )
    return flagged_df.fillna(False, ["customer_found", "product_found"])


def enrich_from_merged(
    cleansed_feeds: Mapping[str, DataFrame], stored_dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Enrich orders from the post-upsert dimensions. `recovered` flags orders that needed a stored row to match."""

    def merge_dimension(feed: str) -> DataFrame:
        stored_only_df = stored_dimensions[feed].join(
            cleansed_feeds[feed], ID_COLUMNS[feed], "left_anti"
        )
        return cleansed_feeds[feed].unionByName(
            stored_only_df.withColumn(f"_stored_{feed}", lit(True)),
            allowMissingColumns=True,
        )

    enriched_df = enrich(
        cleansed_feeds["orders"],
        merge_dimension("customers"),
        merge_dimension("products"),
    )
    return enriched_df.selectExpr(
        *ENRICHED_COLUMNS,
        "coalesce(_stored_customers, _stored_products, false) AS recovered",
    )
