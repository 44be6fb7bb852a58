"""DuckDB SQL reference queries for `sales`."""

from tillroll.queries.data_sql import (
    WITH_FEEDS,
    parse_date_sql,
    to_decimal_sql,
    first_row_per_key_sql,
)

PROFIT_SUBTOTALS = f"""{WITH_FEEDS}
SELECT product_level, all_years,
       CASE WHEN product_level <> 'all' THEN category END AS category,
       CASE WHEN product_level = 'sub_category' THEN sub_category END AS sub_category,
       CASE WHEN NOT all_years THEN order_year END AS order_year,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(profit)::DOUBLE AS total_profit
FROM (
    SELECT *, unnest([false, true]) AS all_years
    FROM (SELECT *, unnest(['sub_category', 'category', 'all']) AS product_level FROM enriched)
) GROUP BY 1, 2, 3, 4, 5
"""

YEAR_OVER_YEAR = f"""{WITH_FEEDS},
totals AS (
    SELECT customer_id, order_year, sum(coalesce(profit, 0)) AS total
    FROM enriched WHERE order_year IS NOT NULL GROUP BY ALL
)
SELECT order_year,
       CASE WHEN earlier IS NULL THEN 'gained' WHEN total IS NULL THEN 'lost'
            ELSE ['down', 'flat', 'up'][2 + sign(total - earlier)] END AS movement,
       count(*) AS customer_count, sum(coalesce(earlier, 0))::DOUBLE AS prior_profit,
       sum(coalesce(total, 0))::DOUBLE AS total_profit
FROM totals
FULL JOIN (SELECT customer_id, order_year + 1 AS order_year, total AS earlier FROM totals)
USING (customer_id, order_year)
WHERE order_year > (SELECT min(order_year) FROM totals) AND order_year <= (SELECT max(order_year) FROM totals)
GROUP BY ALL
"""

TOP_CUSTOMERS = f"""{WITH_FEEDS},
totals AS (
    SELECT category, order_year, customer_id, sum(profit) AS total FROM enriched WHERE profit IS NOT NULL GROUP BY ALL
)
SELECT category, order_year, side, place::INT AS place, customer_id, total::DOUBLE AS total_profit
FROM (
    SELECT *, 'best' AS side, rank() OVER (PARTITION BY category, order_year ORDER BY total DESC, customer_id) AS place
    FROM totals
    UNION ALL SELECT *, 'worst', rank() OVER (PARTITION BY category, order_year ORDER BY total, customer_id) FROM totals
) WHERE place <= 10
"""

PROFIT_CONCENTRATION = f"""{WITH_FEEDS}
SELECT customer_id, total::DOUBLE AS total_profit, row_number() OVER w AS place,
       (sum(total) OVER w)::DOUBLE AS running_profit,
       sum(total) OVER w / nullif(sum(total) OVER (), 0) AS running_share
FROM (SELECT customer_id, sum(coalesce(profit, 0)) AS total FROM enriched GROUP BY ALL)
WINDOW w AS (ORDER BY total DESC, customer_id)
"""

WITH_MONTHLY_PROFIT = f"""{WITH_FEEDS},
dated AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, profit
    FROM enriched WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT category, unnest(generate_series(
        (SELECT min(month_start) FROM dated), (SELECT max(month_start) FROM dated),
        INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM dated)
),
monthly AS (
    SELECT c.category, c.month_start, coalesce(sum(profit), 0) AS total
    FROM calendar c LEFT JOIN dated d ON c.category IS NOT DISTINCT FROM d.category AND c.month_start = d.month_start
    GROUP BY ALL
)"""

MONTHLY_TREND = f"""{WITH_MONTHLY_PROFIT}
SELECT category, month_start, total::DOUBLE AS total_profit,
       (sum(total) OVER (PARTITION BY category, year(month_start) ORDER BY month_start))::DOUBLE AS year_to_date,
       (sum(total) OVER (PARTITION BY category ORDER BY month_start ROWS 11 PRECEDING))::DOUBLE AS trailing_12
FROM monthly
"""

CATEGORY_RESTATEMENT = f"""{WITH_FEEDS}
SELECT order_year, s.category AS old_category, s.sub_category AS old_sub_category, e.category, e.sub_category,
       count(DISTINCT product_id) AS product_count, count(*) AS order_count, sum(profit)::DOUBLE AS moved_profit
FROM enriched e JOIN stored_products s USING (product_id)
WHERE e.category IS DISTINCT FROM s.category OR e.sub_category IS DISTINCT FROM s.sub_category
GROUP BY ALL
"""

PROFIT_BY_TERRITORY = f"""{WITH_FEEDS}
SELECT * REPLACE (revenue::DOUBLE AS revenue),
       revenue / nullif(sum(revenue) OVER (PARTITION BY order_year), 0) AS revenue_share
FROM (
    SELECT country, region, segment, year({parse_date_sql("order_date")})::INT AS order_year, count(*) AS line_count,
           count(DISTINCT customer_id) AS customer_count, sum({to_decimal_sql("price")}) AS revenue,
           sum({to_decimal_sql("profit")})::DOUBLE AS total_profit
    FROM current_lines JOIN ({first_row_per_key_sql("raw_customers", "customer_id")}) USING (customer_id) GROUP BY ALL
)
"""

PROFIT_BY_DISCOUNT = f"""{WITH_FEEDS}
SELECT *, CASE WHEN revenue >= 0.005 THEN total_profit / revenue END AS margin
FROM (
    SELECT category, sub_category, discount, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_count,
           sum(quantity)::BIGINT AS units, sum({to_decimal_sql("price")})::DOUBLE AS revenue,
           sum({to_decimal_sql("profit")})::DOUBLE AS total_profit
    FROM current_lines JOIN kept_products USING (product_id) GROUP BY ALL
)
"""

SHIPPING_DELAYS = f"""{WITH_FEEDS},
shipments AS (
    SELECT ship_mode, {parse_date_sql("order_date")} AS ordered, {parse_date_sql("ship_date")} - ordered AS delay FROM current_lines
)
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_days,
       delays[(len(delays) * 50 + 99) // 100]::INT AS median_days,
       delays[(len(delays) * 95 + 99) // 100]::INT AS p95_days
FROM (
    SELECT ship_mode, year(ordered)::INT AS order_year, count(*) AS line_count,
           count(*) FILTER (delay IS NULL) AS undated_count, count(*) FILTER (delay < 0) AS early_count,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM shipments WHERE ordered IS NOT NULL GROUP BY ALL
)
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', {parse_date_sql("order_date")})::DATE AS visited
    FROM raw_orders WHERE customer_id <> '' AND visited IS NOT NULL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min(visited) AS cohort_month FROM visits GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, visited)::INT AS months_since, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN members USING (customer_id) GROUP BY cohort_month, visited, cohort_size
"""

PRODUCT_PAIRS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM raw_orders)
    WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT *, together::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / baskets_a / baskets_b AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
) WHERE together >= 3
"""

FREQUENT_SETS = f"""{WITH_FEEDS},
members AS (
    SELECT DISTINCT order_id, sub_category FROM raw_orders JOIN kept_products USING (product_id)
    WHERE trim(order_id, ' ') <> '' AND sub_category <> ''
),
all_baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
grown(order_id, sub_categories) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(sub_categories, sub_category) FROM grown JOIN members USING (order_id)
    WHERE sub_category > coalesce(sub_categories[-1], '')
    QUALIFY count(*) OVER (PARTITION BY sub_categories, sub_category) * 500 >= greatest(2500, (FROM all_baskets))
)
SELECT sub_categories, len(sub_categories)::INT AS set_size, count(*) AS basket_count,
       count(*) / (FROM all_baskets) AS support
FROM grown WHERE len(sub_categories) > 0 GROUP BY sub_categories
"""
