"""DuckDB SQL reference query for `refresh_hand_typed_orders`."""

from tillroll.queries.data_sql import (
    WITH_FEEDS,
    round_to_cents_sql,
    first_row_per_key_sql,
    free_form_dates,
)

HAND_TYPED_SNAPSHOT = f"""{WITH_FEEDS}
SELECT category, sub_category, customer_id, year(day)::INT AS order_year, count(*) AS order_count,
       count(day) - count(standard_day) AS recovered_count, sum({round_to_cents_sql("profit")})::DOUBLE AS total_profit
FROM ({first_row_per_key_sql("manual_orders", "order_id")})
JOIN kept_customers USING (customer_id) JOIN kept_products USING (product_id)
LEFT JOIN ({free_form_dates("manual_orders", "order_date")}) ON raw_text = order_date
GROUP BY ALL
"""
