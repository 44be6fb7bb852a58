"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from tests.support import connect_duckdb, collect_rows
from tillroll.queries import estimates
from tillroll.queries.data_sql import WITH_FEEDS, parse_date_sql
from tillroll.reports.estimates import find_frequent_values


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT nullif(customer_id, '')), count(DISTINCT nullif(order_id, ''))
        FROM (
            SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
            FROM (SELECT *, {parse_date_sql("order_date")} AS day FROM raw_orders) WHERE day IS NOT NULL
        ) GROUP BY period ORDER BY period""")
    result = sorted(collect_rows(estimates.approx_active_customers(spark, data_dir)))
    for actual, expected in zip(result, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""{WITH_FEEDS}
        SELECT category, list(profit ORDER BY profit) FROM raw_orders JOIN kept_products USING (product_id)
        WHERE profit IS NOT NULL GROUP BY category""")
    profits = dict(exact.fetchall())
    result = collect_rows(estimates.approx_profit_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (category, p) for category in profits for p in (1, 5, 25, 50, 75, 95, 99)
    }
    for category, percentile, count, estimate in result:
        assert count == len(profits[category]) and estimate in profits[category]
        min_rank = bisect_left(profits[category], estimate) + 1
        max_rank = bisect_right(profits[category], estimate)
        tolerance = 0.002 * count + 1
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    connection = connect_duckdb(data_dir)
    ((total,),) = connection.sql("SELECT count(*) FROM raw_orders").fetchall()
    counts = {
        (column, value): count
        for column in ("order_id", "customer_id", "product_id")
        for value, count in connection.sql(
            f"SELECT {column}, count({column}) FROM raw_orders GROUP BY ALL"
        ).fetchall()
    }
    result = collect_rows(estimates.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for column, value, estimate, row_count in result:
        assert row_count == total and counts[column, value] >= 0.004 * total
        assert abs(estimate - counts[column, value]) <= 0.001 * total


def test_detects_hot_key_followed_by_many_distinct_values(spark):
    df = spark.range(0, 600_000, numPartitions=3).selectExpr(
        "CASE WHEN id < 3000 THEN 'early' WHEN id >= 597700 THEN 'too rare' ELSE string(id) END AS key"
    )
    ((_, value, estimate, _),) = collect_rows(find_frequent_values(df, ["key"]))
    assert value == "early" and abs(estimate - 3000) <= 600
