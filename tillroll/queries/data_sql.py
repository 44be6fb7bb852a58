"""Shared DuckDB SQL fragments for date parsing, cleansed feeds, latest order lines and enriched orders."""

# The last group allows one trailing line terminator, matching the behavior of `$` in a Java regex.
VALID_NAME_PREDICATE = r"regexp_full_match(customer_name, '\p{L}+( \p{L}+)*(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')"

MONTH_PATTERN = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
WEEKDAY_PATTERN = "(?:mon(?:day)?|tue(?:sday)?|wed(?:nesday)?|thu(?:rsday)?|fri(?:day)?|sat(?:urday)?|sun(?:day)?)"

LANDED_DAY = "make_timestamp(epoch_us(landed_at))::DATE"


def clean_date_text_sql(column: str) -> str:
    """Build SQL that trims and lowercases a date string and strips any trailing time."""
    return rf"regexp_replace(lower(trim({column}, ' ')), '[ t]\d\d?:\d\d(:\d\d)?$', '')"


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a date string in any of the standard formats."""
    cleaned = clean_date_text_sql(column)
    return rf"""(CASE
        WHEN regexp_matches({cleaned}, '^0000|\D0000$') THEN NULL
        WHEN regexp_full_match({cleaned}, '\d{{8}}')
            THEN try_strptime(regexp_replace({cleaned}, '(....)(..)(..)', '\1-\2-\3'), '%Y-%m-%d')
        WHEN regexp_full_match({cleaned}, '\d{{4}}[-/]\d\d?[-/]\d\d?') THEN try_strptime({cleaned}, ['%Y-%m-%d', '%Y/%m/%d'])
        WHEN regexp_full_match({cleaned}, '\d\d?[-/]\d\d?[-/]\d{{4}}')
            THEN try_strptime({cleaned}, ['%m/%d/%Y', '%m-%d-%Y', '%d/%m/%Y', '%d-%m-%Y'])
        WHEN regexp_full_match({cleaned}, '(\d\d?[- ]{MONTH_PATTERN}[- ]|{MONTH_PATTERN} \d\d?, )\d{{4}}')
            THEN try_strptime({cleaned}, ['%d %B %Y', '%d %b %Y', '%d-%B-%Y', '%d-%b-%Y', '%B %d, %Y', '%b %d, %Y'])
    END)::DATE"""


def normalize_hand_typed_date_sql(column: str) -> str:
    """Build SQL that normalizes a hand-typed date to a standard format."""
    return rf"""lower(trim({column}, ' '))
        .regexp_replace('^{WEEKDAY_PATTERN}(, *| +)', '')
        .regexp_replace('(:\d\d)( ?[ap]m)?( ?(z|[-+]\d\d(:?\d\d)?))?$', '\1')
        .regexp_replace('(\d)(st|nd|rd|th)\b', '\1', 'g')
        .replace(' of ', ' ')
        .regexp_replace('\b({MONTH_PATTERN})\.', '\1')
        .replace('.', '/')
        .regexp_replace('^(\d\d?\W\w+\W|\pL+ \d\d?, )(\d\d)([ t]\d\d?:\d\d(:\d\d)?)?$', '\120\2')"""


def normalize_loose_date_sql(column: str) -> str:
    """Build SQL that normalizes a loosely formatted date to a standard format."""
    separator = "(?:[,.]? |[-/])"
    day = r"(\d\d?)(?:st|nd|rd|th)?"
    year = r"(\d\d\d\d|\d\d)"
    return rf"""lower(trim({column}, ' '))
        .regexp_replace(' +', ' ', 'g')
        .regexp_replace('^{WEEKDAY_PATTERN},? ', '')
        .regexp_replace('( at | |t)\d\d?:\d\d(:\d\d(\.\d+)?)?( ?[ap]m)?( ?(z|utc|gmt|[-+]\d\d:?\d\d))?$', '')
        .regexp_replace('sept([^e])', 'sep\1')
        .regexp_replace('^({MONTH_PATTERN}){separator}{day}{separator}{year}$', '\2 \1 \3')
        .regexp_replace('^{day}{separator}({MONTH_PATTERN}){separator}{year}$', '\1 \2 \3')
        .regexp_replace('^(\d\d\d\d){separator}({MONTH_PATTERN}){separator}{day}$', '\3 \2 \1')
        .regexp_replace('^(\d\d?)({MONTH_PATTERN}){year}$', '\1 \2 \3')
        .regexp_replace('^(\d+ \pL+ )(\d\d)$', '\120\2')
        .regexp_replace('^(\d+) (\d+) (\d+)$', '\1-\2-\3')"""


def free_form_dates(table: str, column: str) -> str:
    """Build a query that parses each distinct `raw_text` into `standard_day` and, with free-form fallbacks, `day`."""
    return f"""
    WITH rewritten AS MATERIALIZED (
        SELECT raw_text, {normalize_hand_typed_date_sql("raw_text")} AS tidy, {normalize_loose_date_sql("raw_text")} AS loose
        FROM (SELECT DISTINCT {column} AS raw_text FROM {table})
    )
    SELECT raw_text, {parse_date_sql("raw_text")} AS standard_day,
           coalesce(standard_day, {parse_date_sql("tidy")}, {parse_date_sql("loose")}) AS day
    FROM rewritten"""


def to_decimal_sql(amount: str, scale: int = 12) -> str:
    """Build SQL that casts a double to a decimal via its shortest string representation."""
    return f"{amount}::VARCHAR::DECIMAL(38, {scale})"


def round_to_cents_sql(amount: str) -> str:
    return f"round({to_decimal_sql(amount, 20)}, 2)"


def first_row_per_key_sql(table: str, key: str, condition: str = "true") -> str:
    """Build a query that keeps the row with the lowest `row_no` for each non-null, non-empty key."""
    return (
        f"SELECT * FROM {table} WHERE {key} <> '' AND {condition} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1"
    )


WITH_FEEDS = f"""
WITH RECURSIVE
kept_customers AS ({first_row_per_key_sql("raw_customers", "customer_id", VALID_NAME_PREDICATE)}),
kept_products AS ({first_row_per_key_sql("raw_products", "product_id")}),
kept_orders AS (
    SELECT row_no, order_id, {parse_date_sql("order_date")} AS order_date, customer_id, product_id, profit
    FROM ({first_row_per_key_sql("raw_orders", "order_id")})
),
enriched AS (
    SELECT customer_name, customer_id, country, order_id, order_date, {round_to_cents_sql("profit")} AS profit,
           product_id, category, sub_category, year(order_date)::INT AS order_year
    FROM kept_orders JOIN kept_customers USING (customer_id) JOIN kept_products USING (product_id)
),
current_lines AS (
    SELECT * FROM raw_orders WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_no DESC) = 1
)"""
