"""DuckDB SQL reference queries for the final output of `streams`. Cleansed orders and the snapshot match the batch results."""

from tillroll.queries.data_sql import (
    LANDED_DAY,
    VALID_NAME_PREDICATE,
    round_to_cents_sql,
    parse_date_sql,
)

ROUTED_LINES = f"""
SELECT DISTINCT row_no, order_id, customer_id, product_id, customer_name, country, category, sub_category,
       year({parse_date_sql("order_date")})::INT AS order_year, {round_to_cents_sql("profit")}::DOUBLE AS profit,
       CASE WHEN c.customer_id IS NULL OR p.product_id IS NULL THEN 'unmatched' ELSE 'enriched' END AS route
FROM raw_orders LEFT JOIN stored_customers c USING (customer_id) LEFT JOIN stored_products p USING (product_id)
"""

LATEST_CUSTOMERS = f"""
WITH newest AS (
    SELECT customer_id, customer_name, country, row_no AS source_row_no
    FROM raw_customers WHERE customer_id <> '' AND {VALID_NAME_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, row_no) = 1
)
FROM newest
UNION ALL SELECT customer_id, customer_name, country, NULL FROM stored_customers ANTI JOIN newest USING (customer_id)
"""

SETTLED_ORDERS = """
WITH first_records AS (
    FROM raw_customers WHERE customer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, row_no) = 1
)
SELECT DISTINCT o.row_no, o.customer_id,
       CASE WHEN c.row_no IS NULL THEN 'expired'
            WHEN c.landed_at <= o.landed_at THEN 'known' ELSE 'waited' END AS status,
       c.row_no AS customer_row_no, country
FROM raw_orders o
LEFT JOIN first_records c ON o.customer_id = c.customer_id AND c.landed_at <= o.landed_at + INTERVAL 720 HOUR
"""

FEED_HEALTH = f"""
SELECT landed_day, count(*) AS row_count, count(*) - count(nullif(order_id, '')) AS bad_id_count,
       count(*) - count(lag_days) AS bad_date_count, count(*) FILTER (lag_days > 7) AS late_count,
       max(lag_days)::INT AS max_lag_days
FROM (SELECT order_id, {LANDED_DAY} AS landed_day, landed_day - {parse_date_sql("order_date")} AS lag_days FROM raw_orders)
GROUP BY landed_day
"""
