"""DuckDB reference queries for `cleansing`."""

from tillroll.queries.data_sql import (
    VALID_NAME_PREDICATE,
    WITH_FEEDS,
    parse_date_sql,
    free_form_dates,
    normalize_hand_typed_date_sql,
)

CLEANSED_CUSTOMERS = (
    f"{WITH_FEEDS} SELECT customer_name, customer_id, country FROM kept_customers"
)

CLEANSED_PRODUCTS = (
    f"{WITH_FEEDS} SELECT product_id, category, sub_category FROM kept_products"
)

CLEANSED_ORDERS = f"{WITH_FEEDS} SELECT * EXCLUDE (row_no) FROM kept_orders"

# CTEs that evaluate each applicable rule against every distinct row of its table.
WITH_RULE_TESTS = """
WITH all_rows AS (
    SELECT 'orders' AS table_name, row_no, to_json(r) AS doc, count(*) AS copies FROM raw_orders r GROUP BY ALL
    UNION ALL SELECT 'customers', row_no, to_json(r), count(*) FROM raw_customers r GROUP BY ALL
    UNION ALL SELECT 'products', row_no, to_json(r), count(*) FROM raw_products r GROUP BY ALL
),
all_columns AS (
    SELECT 'orders' AS table_name, column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE raw_products)
),
applicable AS (
    SELECT * FROM cleansing_rules JOIN all_columns USING (table_name, column_name)
    WHERE rule_text IN ('not_null', 'not_empty', 'dedup_key') OR (rule_text LIKE 'regex:%' AND column_type = 'VARCHAR')
),
tests AS (
    SELECT rule_id, rule_set, rule_text, table_name, row_no, copies, doc ->> column_name AS cell,
           NOT coalesce(CASE rule_text
               WHEN 'dedup_key' THEN true
               WHEN 'not_null' THEN cell IS NOT NULL
               WHEN 'not_empty' THEN cell <> ''
               ELSE regexp_matches(cell, regexp_replace(rule_text[7:], '[$]$', '(\r?\n)?$'))
           END, false) AS fails
    FROM applicable JOIN all_rows USING (table_name)
)"""

FINANCE_SURVIVORS = f"""{WITH_RULE_TESTS},
passing AS (
    SELECT r.table_name, r.row_no, r.copies,
           list(cell ORDER BY rule_id) FILTER (rule_text = 'dedup_key') AS dedup_key
    FROM all_rows r
    LEFT JOIN (FROM tests WHERE rule_set = 'finance') t ON t.table_name = r.table_name AND t.row_no = r.row_no
    GROUP BY ALL HAVING NOT coalesce(bool_or(fails), false)
)
SELECT table_name, row_no, copies FROM passing WHERE dedup_key IS NULL
UNION ALL
SELECT table_name, min(row_no), 1 FROM passing WHERE dedup_key IS NOT NULL GROUP BY table_name, dedup_key
"""

REJECTED_ROWS = f"""
WITH all_rows AS (
    SELECT 'orders' AS table_name, row_no, order_id AS own_id, true AS good_name FROM raw_orders
    UNION ALL SELECT 'customers', row_no, customer_id, coalesce({VALID_NAME_PREDICATE}, false) FROM raw_customers
    UNION ALL SELECT 'products', row_no, product_id, true FROM raw_products
),
faulted AS (
    SELECT *, CASE WHEN own_id IS NULL THEN 'null_id' WHEN own_id = '' THEN 'empty_id'
                   WHEN NOT good_name THEN 'bad_name' ELSE 'duplicate' END AS reason
    FROM all_rows
),
numbered AS (
    SELECT *, row_number() OVER id AS place, CASE WHEN reason = 'duplicate' THEN min(row_no) OVER id END AS kept_row_no
    FROM faulted WINDOW id AS (PARTITION BY table_name, own_id, reason ORDER BY row_no)
)
SELECT table_name, row_no, own_id, reason, kept_row_no, count(*) AS dropped
FROM numbered WHERE reason <> 'duplicate' OR place > 1 GROUP BY ALL
"""

ORDER_DATES = f"""
SELECT row_no, raw_text, {parse_date_sql("raw_text")} AS order_date, year(order_date)::INT AS order_year
FROM (SELECT DISTINCT row_no, order_date AS raw_text FROM raw_orders)
"""

SHIP_DATE_SPELLINGS = f"""
WITH texts AS (
    SELECT ship_date AS raw_text, count(*) AS row_count FROM raw_orders WHERE ship_date IS NOT NULL GROUP BY ALL
),
tidied AS MATERIALIZED (SELECT *, {normalize_hand_typed_date_sql("raw_text")} AS tidy FROM texts),
readings AS (SELECT *, {parse_date_sql("raw_text")} AS standard, {parse_date_sql("tidy")} AS fallback FROM tidied)
SELECT raw_text, row_count, coalesce(standard, fallback) AS parsed_date,
       CASE WHEN standard IS NOT NULL THEN 'standard' WHEN fallback IS NULL THEN 'none' ELSE 'fallback' END AS method
FROM readings
"""

RESOLVED_SHIP_DATES = f"""
SELECT DISTINCT row_no, o.ship_date AS raw_text, day AS ship_date
FROM raw_orders o LEFT JOIN ({free_form_dates("raw_orders", "ship_date")}) d ON d.raw_text = o.ship_date
"""

REPAIRED_NAMES = rf"""
SELECT DISTINCT row_no, customer_id, customer_name,
       nullif(nfc_normalize(customer_name)
           .regexp_replace('[\t-\r\x{{85}}\pZ-]', ' ', 'g')
           .regexp_replace('[^\pL ]', '', 'g')
           .regexp_replace(' +', ' ', 'g')
           .trim(' '), '') AS repaired_name
FROM raw_customers WHERE NOT {VALID_NAME_PREDICATE}
"""
