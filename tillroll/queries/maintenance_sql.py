"""DuckDB reference queries for the `maintenance` results that do not depend on file layout."""

from tillroll.queries.data_sql import (
    WITH_FEEDS,
    round_to_cents_sql,
    parse_date_sql,
    first_row_per_key_sql,
)

UPSERTED_LINES = f"""{WITH_FEEDS},
first_load AS (
    SELECT row_id, max(row_no) AS stored_row_no FROM raw_orders
    WHERE landed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY row_id
)
SELECT row_id, row_no, order_id, customer_id, product_id, quantity, profit,
       year({parse_date_sql("order_date")})::INT AS order_year,
       CASE WHEN stored_row_no IS NULL THEN 'inserted'
            WHEN stored_row_no < row_no THEN 'updated' ELSE 'kept' END AS action
FROM current_lines LEFT JOIN first_load USING (row_id)
"""

SNAPSHOT_WITH_ORDER_COUNTS = f"""{WITH_FEEDS}
SELECT category, sub_category, customer_id, order_year, sum(profit)::DOUBLE AS total_profit, count(*) AS order_count
FROM enriched GROUP BY ALL
"""

BACKFILLED_SNAPSHOT = f"""{WITH_FEEDS}
SELECT category, sub_category, customer_id, order_year, sum(profit)::DOUBLE AS total_profit
FROM enriched WHERE order_year = 2023 GROUP BY ALL
UNION ALL
SELECT category, sub_category, customer_id, year(order_date)::INT, sum({round_to_cents_sql("profit")})::DOUBLE
FROM kept_orders JOIN stored_customers USING (customer_id) JOIN stored_products USING (product_id)
WHERE year(order_date) IS DISTINCT FROM 2023 GROUP BY ALL
"""

_EARLY_ORDERS = first_row_per_key_sql(
    "raw_orders", "order_id", "landed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'"
)

SNAPSHOT_CHANGES = f"""{WITH_FEEDS},
older AS (
    SELECT {{category: category, sub_category: sub_category, customer_id: customer_id,
             order_year: year({parse_date_sql("order_date")})::INT}} AS grain,
           sum({round_to_cents_sql("profit")}) AS old_total, true AS in_old
    FROM ({_EARLY_ORDERS}) JOIN stored_customers USING (customer_id) JOIN stored_products USING (product_id) GROUP BY 1
),
newer AS (
    SELECT struct_pack(category, sub_category, customer_id, order_year) AS grain, sum(profit) AS new_total,
           true AS in_new
    FROM enriched GROUP BY 1
)
SELECT unnest(grain), CASE WHEN in_old IS NULL THEN 'insert' WHEN in_new IS NULL THEN 'delete' ELSE 'update' END change,
       old_total::DOUBLE AS old_profit, new_total::DOUBLE AS new_profit
FROM older FULL JOIN newer USING (grain)
WHERE in_old IS NULL OR in_new IS NULL OR old_total IS DISTINCT FROM new_total
"""

TOTALS_AFTER_ERASURE = f"""{WITH_FEEDS},
active AS (
    SELECT DISTINCT customer_id AS active_id FROM (FROM raw_orders UNION ALL BY NAME FROM raw_customers)
    WHERE landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
blanked AS (FROM enriched LEFT JOIN active ON customer_id = active_id),
remaining(table_name, customer_id, profit) AS (
    SELECT 'enriched', active_id, profit FROM blanked
    UNION ALL SELECT 'sales_snapshot', active_id, sum(profit) FROM blanked
              GROUP BY category, sub_category, active_id, order_year
    UNION ALL SELECT 'bronze_orders', active_id, NULL FROM raw_orders LEFT JOIN active ON customer_id = active_id
    UNION ALL SELECT 'bronze_customers', customer_id, NULL FROM raw_customers
              WHERE customer_id IS NULL OR customer_id IN (FROM active)
    UNION ALL SELECT 'silver_customers', active_id, NULL FROM active
              WHERE active_id IN (SELECT customer_id FROM kept_customers UNION SELECT customer_id FROM stored_customers)
)
SELECT table_name, customer_id, count(*) AS row_count, sum(profit)::DOUBLE AS total_profit FROM remaining GROUP BY ALL
"""
