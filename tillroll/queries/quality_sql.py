"""DuckDB SQL reference queries for `quality`."""

from tillroll.queries.cleansing_sql import WITH_RULE_TESTS
from tillroll.queries.data_sql import (
    LANDED_DAY,
    WITH_FEEDS,
    clean_date_text_sql,
    round_to_cents_sql,
    parse_date_sql,
    to_decimal_sql,
)


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_count,
           coalesce(sum(n) FILTER (cell LIKE ' %' OR cell LIKE '% '), 0)::BIGINT AS padded_count,
           count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
           first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
           max(n) FILTER (cell IS NOT NULL) AS top_count
    FROM (
        SELECT column_name, doc ->> column_name AS cell, count(doc) AS n
        FROM (DESCRIBE raw_{table}) LEFT JOIN (SELECT to_json(r) AS doc FROM raw_{table} r) ON true
        WHERE column_type = 'VARCHAR' GROUP BY ALL
    ) GROUP BY column_name"""


def _key_conflicts_sql(table: str, key: str, compare_columns: list[str]) -> str:
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in compare_columns
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS own_id, count(*) AS row_count,
           count(DISTINCT row({", ".join(compare_columns)})) AS variant_count,
           concat_ws(',', {conflict_exprs}) AS differing_columns, min(row_no) AS first_row_no
    FROM raw_{table} WHERE {key} <> '' GROUP BY {key} HAVING variant_count > 1"""


def _near_misses_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{key}' AS column_name, sent_id, min({key}) AS suggested_id, count(*) AS candidates, order_count,
           total_profit
    FROM (
        SELECT {key} AS sent_id, count(*) AS order_count, sum({round_to_cents_sql("profit")})::DOUBLE AS total_profit
        FROM kept_orders ANTI JOIN kept_{table} USING ({key}) GROUP BY ALL
    ) JOIN kept_{table} ON upper(trim(sent_id, ' ')) = upper(trim({key}, ' '))
    WHERE trim(sent_id, ' ') <> '' GROUP BY ALL"""


NEAR_MISS_IDS = f"""{WITH_FEEDS}
{_near_misses_sql("customers", "customer_id")} UNION ALL {_near_misses_sql("products", "product_id")}
"""

COLUMN_PROFILES = " UNION ALL ".join(
    _profile_sql(table) for table in ("orders", "customers", "products")
)

KEY_CONFLICTS = f"""
{_key_conflicts_sql("orders", "order_id", ["customer_id", "order_date", "product_id", "profit"])}
UNION ALL {_key_conflicts_sql("customers", "customer_id", ["country", "customer_name"])}
UNION ALL {_key_conflicts_sql("products", "product_id", ["category", "sub_category"])}
"""

RULE_VIOLATIONS = f"""{WITH_RULE_TESTS},
counted AS (
    SELECT rule_id, sum(copies) AS checked, sum(copies) FILTER (fails) AS failed,
           sum(copies) FILTER (fails AND failures = 1) AS alone
    FROM (SELECT *, sum(fails::INT) OVER (PARTITION BY rule_set, table_name, row_no) AS failures FROM tests)
    GROUP BY rule_id
)
SELECT rule_id, rule_set, applied,
       CASE WHEN applied THEN coalesce(checked, 0) END::BIGINT AS rows_checked,
       CASE WHEN applied THEN coalesce(failed, 0) END::BIGINT AS rows_failed,
       CASE WHEN applied THEN coalesce(alone, 0) END::BIGINT AS rows_failed_alone
FROM (SELECT *, rule_id IN (SELECT rule_id FROM applicable) AS applied FROM cleansing_rules)
LEFT JOIN counted USING (rule_id) WHERE rule_text <> 'dedup_key'
"""

ORPHAN_ORDERS = f"""{WITH_FEEDS}
FROM (
    SELECT order_id, customer_id, product_id, profit,
           CASE WHEN coalesce(customer_id, '') = '' THEN 'no_id'
                WHEN customer_id IN (SELECT customer_id FROM kept_customers) THEN 'ok'
                WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'bad_name'
                WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'stored_only'
                ELSE 'unknown' END AS customer_status,
           CASE WHEN coalesce(product_id, '') = '' THEN 'no_id'
                WHEN product_id IN (SELECT product_id FROM raw_products) THEN 'ok'
                WHEN product_id IN (SELECT product_id FROM stored_products) THEN 'stored_only'
                ELSE 'unknown' END AS product_status
    FROM kept_orders
) WHERE customer_status <> 'ok' OR product_status <> 'ok'
"""

PROFIT_RECONCILIATION = f"""{WITH_FEEDS}
SELECT year({parse_date_sql("order_date")})::INT AS order_year, outcome, count(*) AS row_count,
       sum({round_to_cents_sql("profit")})::DOUBLE AS total_profit
FROM (
    SELECT order_date, profit,
           CASE WHEN coalesce(order_id, '') = '' THEN 'no_order_id'
                WHEN row_number() OVER (PARTITION BY order_id ORDER BY o.row_no) > 1 THEN 'repeated_order_id'
                WHEN c.row_no IS NULL THEN 'no_customer'
                WHEN p.row_no IS NULL THEN 'no_product'
                ELSE 'reported' END AS outcome
    FROM raw_orders o LEFT JOIN kept_customers c USING (customer_id) LEFT JOIN kept_products p USING (product_id)
) GROUP BY ALL
"""

AMBIGUOUS_DATES = rf"""
WITH parts AS MATERIALIZED (
    SELECT DISTINCT row_no, order_date AS raw_text, {LANDED_DAY} AS landed,
           regexp_split_to_array({clean_date_text_sql("order_date")}, '[-/]')::INT[] AS n
    FROM raw_orders
    WHERE regexp_full_match({clean_date_text_sql("order_date")}, '\d\d?[-/]\d\d?[-/]\d+') AND {parse_date_sql("order_date")} IS NOT NULL
)
SELECT row_no, raw_text, make_date(n[3], n[1], n[2]) AS month_first, make_date(n[3], n[2], n[1]) AS day_first,
       abs(day_first - landed) < abs(month_first - landed) AS likely_swapped
FROM parts WHERE n[1] <> n[2] AND n[1] <= 12 AND n[2] <= 12
"""

PRICE_MISMATCHES = f"""{WITH_FEEDS},
offers AS (
    SELECT row_id, product_id, price, price_per_product AS list_price,
           {to_decimal_sql("price_per_product", 8)} * quantity * (1 - {to_decimal_sql("discount", 8)}) AS expected,
           abs(expected - {to_decimal_sql("price")}) AS gap
    FROM current_lines JOIN raw_products USING (product_id) WHERE product_id <> ''
)
SELECT row_id, product_id, price, list_price, expected::DOUBLE AS expected_price
FROM offers WHERE gap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap, list_price) = 1 AND gap > 0.01
"""

LINKED_CUSTOMERS = """
WITH RECURSIVE accounts AS (FROM raw_customers WHERE trim(customer_id, ' ') <> ''),
contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM accounts WHERE email LIKE '%@%'
    UNION SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM accounts WHERE length(digits) >= 7
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (contact)
),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""
