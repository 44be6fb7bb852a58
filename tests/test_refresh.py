"""Test the refresh pipeline and its CLI on a small landing directory. All customer data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tests.workbook_writer import build_rows_xml, build_workbook
from tillroll.__main__ import main
from tillroll.config import read_config
from tillroll.operators.conform import clean_name, own_name
from tillroll.plans import checks
from tillroll.plans.gold import compute_all_kpis
from tillroll.plans.refresh import STAGES, Refresh, refresh_kpis
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.spec import load_sources
from tillroll.storage.table import Table

ORDERS = [
    ("O1", "2025/01/01", "C1", "P1", 1.005),
    ("O1", "1/1/2024", "C2", "P2", 500),
    ("O2", "01/2/2025", "C1", "P1", 1.005),
    ("O3", "21/8/2024", "C2", "P2", -0.125),
    ("O4", "someday", "C2", "P1", None),
    ("O5", "2025/01/01", "C3", "P1", 500),
    ("O6", "2025/01/01", "C1", "P9", 500),
    ("", "2025/01/01", "C1", "P1", 500),
    (None, "2025/01/01", "C1", "P1", 500),
]
CUSTOMERS = [
    ("C1", "Ada Quill", "Keth"),
    ("C1", "Bo", "Keth"),
    ("C2", "Émile", None),
    ("C3", "R2-D2", "Keth"),
]
PRODUCTS = b'Product ID,Category,Sub-Category\nP1,Yard,Pots\nP2,Desk,"Pads, Books"\nP1,Desk,Pens\n'
EXPECTED_KPIS = [
    *(
        ("year", None, None, year, profit)
        for year, profit in [(2025, 2.02), (2024, -0.13), (None, None)]
    ),
    *(
        ("category_year", "Yard", None, 2025, 2.02),
        ("category_year", "Desk", None, 2024, -0.13),
    ),
    ("category_year", "Yard", None, None, None),
    *(("customer", None, "C1", None, 2.02), ("customer", None, "C2", None, -0.13)),
    *(
        ("customer_year", None, "C1", 2025, 2.02),
        ("customer_year", None, "C2", 2024, -0.13),
    ),
    ("customer_year", None, "C2", None, None),
]


def write_source_files(
    landing_dir, orders=ORDERS, customers=CUSTOMERS, order_key="Order ID", stray=None
):
    order_columns = (order_key, "Order Date", "Customer ID", "Product ID", "Profit")
    customer_columns = ("Customer ID", "Customer Name", "Country")
    files = {
        "orders/Orders.json": json.dumps(
            [dict(zip(order_columns, order)) for order in orders], indent=1
        ).encode(),
        "orders/Stray.json": json.dumps(stray or []).encode(),
        "products/Products.csv": PRODUCTS,
        "customers/Customers.xlsx": build_workbook(
            {"Worksheet": build_rows_xml([customer_columns, *customers])}
        ),
    }
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def test_refresh_is_idempotent_and_new_batch_overwrites_facts_and_upserts_dimensions(
    warehouse, tmp_path
):
    landing = write_source_files(tmp_path / "first")
    assert_rows_equal(refresh_kpis(warehouse, landing=landing), EXPECTED_KPIS)
    assert collect_rows(warehouse.enriched.read().filter("order_id = 'O2'")) == [
        (
            "Ada Quill",
            "C1",
            "Keth",
            "O2",
            date(2025, 1, 2),
            Decimal("1.01"),
            "P1",
            "Yard",
            "Pots",
            2025,
        )
    ]
    assert_rows_equal(refresh_kpis(warehouse, landing=landing), EXPECTED_KPIS)

    Refresh(
        warehouse,
        landing=write_source_files(
            tmp_path / "second", customers=[("C2", "Émile", "Vandorra")]
        ),
    ).run()
    expected_totals = [
        ("Desk", "Pads, Books", "C2", 2024, Decimal("-0.13")),
        ("Yard", "Pots", "C2", None, None),
    ]
    assert_rows_equal(warehouse.snapshot.read(), expected_totals)
    assert_rows_equal(
        warehouse.dimension("customers").read(),
        [("Ada Quill", "C1", "Keth"), ("Émile", "C2", "Vandorra")],
    )


def test_failed_refresh_resumes_from_persisted_state(
    spark, warehouse, tmp_path, monkeypatch
):
    original_publish = Table._publish

    def fail_on_products(table, *args):
        if table.name.endswith("silver_products"):
            raise OSError("power cut")
        original_publish(table, *args)

    failed_refresh = Refresh(
        warehouse, landing=write_source_files(tmp_path), run_id="nightly"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_publish", fail_on_products)
        failed_refresh.run()
    assert (
        not warehouse.dimension("products").exists() and not warehouse.snapshot.exists()
    )

    reopened_warehouse = Warehouse.open(
        spark.newSession(), warehouse.location, f"{warehouse.database}_again"
    )
    resumed_refresh = Refresh(
        reopened_warehouse, landing=str(tmp_path / "no longer there"), run_id="nightly"
    )
    assert resumed_refresh.run() == ["silver_products", "sales_snapshot"]
    assert resumed_refresh.run() == []
    assert [
        spark.table(table.name).count() for table in resumed_refresh.tables().values()
    ] == [9, 4, 3, 2, 2, 4, 3]


def test_refresh_uses_custom_source_config_and_rules_file(spark, warehouse, tmp_path):
    write_source_files(tmp_path)
    sources, rules = (
        read_config(spark, None, name) for name in ("sources.json", "rules.json")
    )
    sources["Tills"] = {
        **sources.pop("orders"),
        "target": {"table": "tills", "path": str(tmp_path / "elsewhere")},
    }
    rules["orders"] = {
        "filters": {"Order_ID": ["not_empty"]},
        "dedup_key": ["Order_ID", "Product_ID"],
    }
    config_paths = []
    for name, config in [
        ("sources", sources),
        ("rules", rules),
        ("misspelt", {"order": rules["orders"]}),
    ]:
        (tmp_path / f"{name}.json").write_text(json.dumps(config))
        config_paths.append(str(tmp_path / f"{name}.json"))

    kpis = refresh_kpis(
        warehouse,
        config_paths[0],
        config_paths[1],
        source_names=["Tills", "customers", "products"],
    )
    assert ("customer", None, "C2", None, 499.87) in collect_rows(kpis)
    assert Table.at(spark, str(tmp_path / "elsewhere")).read().count() == len(ORDERS)
    with pytest.raises(ValueError, match="unknown tables"):
        Refresh(warehouse, rule_file=config_paths[2])


def test_refresh_tolerates_schema_drift_across_restarts(warehouse, tmp_path):
    drifted_record = {
        "profit": 500,
        "Order_ID": "O7",
        "_file_id": 1,
        **{f"key {n}": n for n in range(1001)},
    }
    landing = write_source_files(tmp_path, stray=drifted_record)
    (tmp_path / "products" / "More.csv").write_text(
        "Product ID,Sub Category\nP3,Hoses\n"
    )
    Refresh(warehouse, landing=landing, run_id="one").run(stop_after="silver_customers")
    resumed_refresh = Refresh(warehouse, landing=landing, run_id="one")
    resumed_refresh.run()
    assert_rows_equal(compute_all_kpis(warehouse.snapshot.read()), EXPECTED_KPIS)
    bronze = resumed_refresh.tables()["bronze_orders"].read()
    column_values = list(
        zip(map(own_name, bronze.schema), bronze.filter("key_1000 = '1000'").first())
    )
    assert (
        ("profit", "500") in column_values
        and ("Order_ID", "O7") in column_values
        and ("Profit", None) in column_values
    )


def test_refresh_parses_free_form_dates_when_enabled_and_preserves_large_profits(
    warehouse, tmp_path
):
    landing = write_source_files(
        tmp_path,
        [
            ("O1", "Fri 5 Mar 2021", "C1", "P1", 1e16),
            ("O2", "3/5/2021", "C1", "P1", 0.01),
        ],
    )
    Refresh(warehouse, landing=landing, free_form_dates=True).run()
    assert collect_rows(warehouse.snapshot.read()) == [
        ("Yard", "Pots", "C1", 2021, Decimal("10000000000000000.01"), 2, 1)
    ]


def test_batch_without_ids_fails_before_silver(warehouse, tmp_path):
    refresh = Refresh(
        warehouse, landing=write_source_files(tmp_path, order_key="Order No")
    )
    with pytest.raises(checks.CheckFailed, match="order_id"):
        refresh.run()
    assert refresh.finished() == ["bronze_customers", "bronze_products"]


def test_bronze_check_short_circuits_on_first_non_null_id(
    spark, warehouse, monkeypatch
):
    (source,) = load_sources(spark, ["orders"])
    null_columns = {
        clean_name(name): lit(None).cast(data_type)
        for name, data_type in source.columns.items()
    }

    def run_check(row_count, order_id_expr):
        df = spark.range(row_count, numPartitions=4).withColumns(
            {**null_columns, "Order_ID": expr(order_id_expr)}
        )
        monkeypatch.setattr(Table, "read", lambda table: df.drop("id"))
        checks.check_bronze(warehouse.bronze(source), source, "order_id")

    run_check(100, "IF(id < 25, 'O1', raise_error('read too far'))")
    run_check(100, "IF(id = 99, '', NULL)")
    run_check(0, "string(NULL)")
    with pytest.raises(checks.CheckFailed, match="None of the 100 records"):
        run_check(100, "string(NULL)")


def test_year_and_category_kpis_share_one_scan(spark, warehouse):
    snapshot_rows = [("Yard", "C1", 2024, Decimal("0.1"))] * 2 + [
        (None, None, 2024, Decimal("0.1")),
        (None, "", None, None),
    ]
    schema = "category string, customer_id string, order_year int, total_profit decimal(38,2)"
    warehouse.snapshot.unclustered().overwrite(
        spark.createDataFrame(snapshot_rows, schema)
    )
    kpis = compute_all_kpis(spark.table(warehouse.snapshot.name))
    assert get_executed_plan(kpis).count("FileScan") == 3
    assert_rows_equal(
        kpis.filter("kpi IN ('year', 'category_year')").drop("customer_id"),
        [
            *(
                ("year", None, 2024, 0.3),
                ("year", None, None, None),
                ("category_year", "Yard", 2024, 0.2),
            ),
            *(("category_year", None, 2024, 0.1), ("category_year", None, None, None)),
        ],
    )
    assert compute_all_kpis(warehouse.snapshot.read([])).isEmpty()


def test_checks_detect_duplicate_keys_and_mismatched_totals(warehouse, tmp_path):
    Refresh(warehouse, landing=write_source_files(tmp_path)).run()
    for table in (warehouse.enriched, warehouse.dimension("products")):
        table.append(table.read())
    with pytest.raises(checks.CheckFailed, match="4 rows for 2"):
        checks.check_dimension(warehouse.dimension("products"), "product_id")
    with pytest.raises(checks.CheckFailed, match="4 repeated orders"):
        checks.check_enriched(warehouse.enriched, ["order_id"])
    with pytest.raises(checks.CheckFailed, match="1.89, not 3.78"):
        checks.check_snapshot(warehouse.snapshot, warehouse.enriched)


def test_cli_runs_and_resumes_refresh_and_prints_reports(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("tillroll.__main__.build_session", lambda: spark)
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "from_command_line",
    ]
    refresh_args = [
        "refresh",
        *warehouse_args,
        "--landing",
        write_source_files(tmp_path / "landing"),
        "--run-id",
        "one",
    ]
    main([*refresh_args, "--stop-after", "bronze_orders"])
    main(refresh_args)
    main(["kpi", "year", *warehouse_args])
    main(["preview", "silver_customers", *warehouse_args])
    stdout = capsys.readouterr().out
    assert (
        "Stages run: bronze_orders\n" in stdout
        and f"Stages run: {', '.join(STAGES[1:])}\n" in stdout
    )
    assert "|2025      |2.02" in stdout and "Ada Quill" in stdout
