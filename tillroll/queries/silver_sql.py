"""DuckDB SQL reference queries for `silver`."""

from tillroll.queries.data_sql import WITH_FEEDS, round_to_cents_sql, parse_date_sql


def _upsert_sql(feed: str, key: str, first_col: str, second_col: str) -> str:
    return f"""
    SELECT {key}, n.{first_col}, n.{second_col},
           CASE WHEN s.{key} IS NULL THEN 'inserted'
                WHEN n.{first_col} IS DISTINCT FROM s.{first_col} OR n.{second_col} IS DISTINCT FROM s.{second_col} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM kept_{feed} n LEFT JOIN stored_{feed} s USING ({key})
    UNION ALL SELECT {key}, {first_col}, {second_col}, 'kept' FROM stored_{feed} ANTI JOIN kept_{feed} USING ({key})"""


_CUSTOMER_UPSERT_SQL = _upsert_sql(
    "customers", "customer_id", "customer_name", "country"
)
_PRODUCT_UPSERT_SQL = _upsert_sql("products", "product_id", "category", "sub_category")

ENRICHED_ORDERS = (
    f"{WITH_FEEDS} SELECT * REPLACE (profit::DOUBLE AS profit) FROM enriched"
)

UPSERTED_CUSTOMERS = WITH_FEEDS + _CUSTOMER_UPSERT_SQL

UPSERTED_PRODUCTS = WITH_FEEDS + _PRODUCT_UPSERT_SQL

PRODUCTS_AFTER_DELIVERIES = """
SELECT product_id, category, sub_category,
       CASE WHEN landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 1
            WHEN landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 2 ELSE 3 END AS delivery
FROM raw_products WHERE product_id <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivery DESC, row_no) = 1
"""

_WITH_CUSTOMER_INSTANTS = """
WITH instants AS (
    FROM raw_customers WHERE customer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY row_no) = 1
)"""

CUSTOMER_VERSIONS = f"""{_WITH_CUSTOMER_INSTANTS},
starts AS (
    FROM instants WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
    QUALIFY row_number() OVER w = 1
        OR lag(customer_name) OVER w IS DISTINCT FROM customer_name OR lag(country) OVER w IS DISTINCT FROM country
)
SELECT customer_id, (row_number() OVER v)::INT AS version_no, customer_name, country,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY customer_id ORDER BY landed_at)
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""{_WITH_CUSTOMER_INSTANTS}
SELECT DISTINCT o.row_no, o.customer_id, c.row_no AS customer_row_no, country, segment
FROM raw_orders o ASOF LEFT JOIN instants c ON o.customer_id = c.customer_id AND o.landed_at >= c.landed_at
"""

ENRICHED_LINES = f"""{WITH_FEEDS}
SELECT order_id, product_id, customer_id, year({parse_date_sql("order_date")})::INT AS order_year,
       {round_to_cents_sql("profit")}::DOUBLE AS profit, c.row_no IS NOT NULL AS customer_found, customer_name, country,
       p.row_no IS NOT NULL AS product_found, category, sub_category
FROM (
    FROM raw_orders WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_no) = 1
) LEFT JOIN kept_customers c USING (customer_id) LEFT JOIN kept_products p USING (product_id)
"""

ENRICHED_FROM_MERGED = f"""{WITH_FEEDS}
SELECT customer_name, customer_id, country, order_id, order_date, {round_to_cents_sql("profit")}::DOUBLE AS profit, product_id,
       category, sub_category, year(order_date)::INT AS order_year, 'kept' IN (c.action, p.action) AS recovered
FROM kept_orders JOIN ({_CUSTOMER_UPSERT_SQL}) c USING (customer_id) JOIN ({_PRODUCT_UPSERT_SQL}) p USING (product_id)
"""
