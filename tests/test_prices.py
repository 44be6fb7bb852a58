from tests.support import collect_rows
from tillroll.reports.prices import find_price_mismatches


def test_prices_are_compared_at_full_precision(spark):
    # Each case is (list price, charged price, quantity, discount).
    cases = [
        (1000.0, 0.0, 3, 1 / 3),
        (10.010000001, 10.0, 1, 0.0),
        (10.01, 10.0, 1, 0.0),
        (1e300, 1e300, 1, 1e-290),
    ]
    order_lines = [(n, n, f"P{n}", *case[1:]) for n, case in enumerate(cases)]
    list_prices = [(f"P{n}", case[0]) for n, case in enumerate(cases)]
    mismatches = find_price_mismatches(
        spark.createDataFrame(
            order_lines,
            ["row_no", "row_id", "product_id", "price", "quantity", "discount"],
        ),
        spark.createDataFrame(list_prices, ["product_id", "price_per_product"]),
    )
    assert dict(collect_rows(mismatches.select("row_id", "expected_price"))) == {
        0: 2000.0,
        1: 10.010000001,
        3: 1e300,
    }
