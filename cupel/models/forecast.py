"""Seven-day purchase revenue forecast per region and category, from trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.anomalies import AMOUNT_LIMIT
from cupel.operators.revenue import is_reported_purchase

_SERIES_KEYS = ("region", "category")
_DAYS_PER_WEEK = 7


def forecast_revenue(
    clean: DataFrame,
    first_day: date,
    last_day: date,
    min_active_days: int = 14,
    max_amount: float = AMOUNT_LIMIT,
) -> DataFrame:
    """Forecast the seven days after ``last_day`` for each series with enough days of sales.

    Least squares with an intercept per weekday and a common slope has a closed form: centre day and
    revenue within each weekday, then regress revenue on day. Amounts above ``max_amount`` are
    excluded, and days without sales count as 0. Each series has one row per day, so window
    partitions stay small.
    """
    n_days = (last_day - first_day) // timedelta(days=1) + 1
    if n_days <= _DAYS_PER_WEEK:
        raise ValueError(
            "A weekday pattern and a trend need more than a week of history"
        )
    is_eligible = is_reported_purchase() & (F.col("amount") <= max_amount)
    sales = (
        clean.filter(is_eligible & F.col("event_date").between(first_day, last_day))
        .groupBy(*_SERIES_KEYS, F.datediff("event_date", F.lit(first_day)).alias("day"))
        .agg(F.sum("amount").alias("revenue"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "revenue"))).alias(
                "by_day"
            )
        )
        .filter(F.size("by_day") >= min_active_days)
    )
    day, revenue = F.col("day"), F.col("revenue")
    weekday_window = Window.partitionBy(*_SERIES_KEYS, day % _DAYS_PER_WEEK)
    series_window = Window.partitionBy(*_SERIES_KEYS)
    offset = F.col("offset")
    level = F.col("level")
    slope = F.col("daily_trend")
    fitted = (
        sales.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .withColumn("revenue", F.coalesce(F.try_element_at("by_day", day), F.lit(0.0)))
        .withColumn("offset", day - F.avg(day).over(weekday_window))
        .withColumn("level", F.avg(revenue).over(weekday_window))
        .withColumn(
            "daily_trend", F.regr_slope(revenue - level, offset).over(series_window)
        )
        .withColumn(
            "rmse",
            F.sqrt(F.avg((revenue - level - slope * offset) ** 2).over(series_window)),
        )
    )
    return fitted.filter(day >= n_days - _DAYS_PER_WEEK).select(
        *_SERIES_KEYS,
        F.date_add(F.lit(first_day), day + _DAYS_PER_WEEK).alias("forecast_date"),
        (level + slope * (offset + _DAYS_PER_WEEK)).alias("forecast_revenue"),
        "daily_trend",
        "rmse",
    )
