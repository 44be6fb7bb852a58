"""Forecast monthly profit one year ahead with a linear trend and monthly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regr_sxx, regr_sxy

from tillroll.functions.dates import month_index_to_date

MIN_HISTORY_MONTHS = 24


def forecast_next_year(monthly_df: DataFrame) -> DataFrame:
    """Forecast twelve months of `total_profit` per category, given at least two years of consecutive months.

    The model has a shared slope and one intercept per calendar month. Its least-squares fit has a closed form: the
    slope pools the covariances within the twelve calendar months, and each month's line passes through its mean.
    """
    profit = col("total_profit").cast("double")
    seasonal_stats_df = monthly_df.groupBy("category", col("month") % 12).agg(
        count("*").alias("months"),
        avg("month").alias("mean_month"),
        avg(profit).alias("mean_profit"),
        regr_sxy(profit, "month").alias("covariation"),
        regr_sxx(profit, "month").alias("variation"),
        (F.max("month") + 12).alias("next_month"),
    )
    category_window = Window.partitionBy("category")
    pooled_df = seasonal_stats_df.withColumns(
        {
            name: F.sum(name).over(category_window)
            for name in ("months", "covariation", "variation")
        }
    )
    return pooled_df.filter(col("months") >= MIN_HISTORY_MONTHS).select(
        "category",
        month_index_to_date("next_month").alias("month_start"),
        expr(
            "mean_profit + covariation / variation * (next_month - mean_month) AS forecast_profit"
        ),
    )
