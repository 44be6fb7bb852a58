"""DuckDB SQL reference queries for the least-squares fits in `models`."""

from tillroll.queries.data_sql import WITH_FEEDS
from tillroll.queries.sales_sql import WITH_MONTHLY_PROFIT

DISCOUNT_MARGIN_FITS = f"""{WITH_FEEDS},
margins AS (
    SELECT sub_category, discount, profit * (1 - discount) / price AS margin
    FROM current_lines JOIN kept_products USING (product_id)
    WHERE profit IS NOT NULL AND price > 0 AND discount >= 0 AND discount < 1
)
SELECT *, CASE WHEN slope < -0.001 THEN -intercept / slope END AS break_even_discount
FROM (
    SELECT sub_category, count(*) AS line_count,
           CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(margin, discount) END AS intercept,
           CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(margin, discount) END AS slope
    FROM margins GROUP BY sub_category
)
"""

PROFIT_FORECAST = f"""{WITH_MONTHLY_PROFIT},
centred AS (
    SELECT category, month_start, year(month_start) * 12 + month(month_start) AS t,
           t - avg(t) OVER season AS x, avg(total) OVER season AS level, total - level AS y
    FROM monthly WINDOW season AS (PARTITION BY category, month(month_start))
)
SELECT category, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
       level + (x + 12) * sum(x * y) OVER whole / sum(x * x) OVER whole AS forecast_profit
FROM centred WINDOW whole AS (PARTITION BY category)
QUALIFY count(*) OVER whole >= 24 AND t > max(t) OVER whole - 12
"""
