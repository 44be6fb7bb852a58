"""DuckDB reference queries for `gold`."""

from tillroll.queries.data_sql import WITH_FEEDS


def _profit_by_sql(group_columns: str) -> str:
    return f"{WITH_FEEDS} SELECT {group_columns}, sum(profit)::DOUBLE AS total_profit FROM enriched GROUP BY ALL"


SALES_SNAPSHOT = _profit_by_sql("category, sub_category, customer_id, order_year")
PROFIT_BY_YEAR = _profit_by_sql("order_year")
PROFIT_BY_CATEGORY_YEAR = _profit_by_sql("category, order_year")
PROFIT_BY_CUSTOMER = _profit_by_sql("customer_id")
PROFIT_BY_CUSTOMER_YEAR = _profit_by_sql("customer_id, order_year")
