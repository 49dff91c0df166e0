"""User engagement: weekly cohort retention and sessionization.

Events are pre-aggregated by user and time period to limit skew. Window partition size is then
bounded by the number of periods, even for a user who accounts for a third of all events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import sum_or_zero
from cupel.functions.times import period_index, add_seconds, utc_date, week_start
from cupel.operators.traffic import ACTIVE_WINDOW_SECONDS


def compute_cohort_retention(clean_events: DataFrame) -> DataFrame:
    """Compute retention and value per cohort and active week, grouping users by first-seen week.

    ``value_per_user`` is the cohort's cumulative value through that week, divided by cohort size.
    """
    week = week_start(utc_date("timestamp")).alias("week")
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_activity_df = (
        clean_events.filter(F.col("timestamp").isNotNull())
        .groupBy("user_id", week)
        .agg(F.sum("amount").alias("value"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"), F.sum("value").alias("week_value"))
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_size = F.first("active_users").over(cumulative_window)
    return cohort_activity_df.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        (100 * F.col("active_users") / cohort_size).alias("retention_pct"),
        "week_value",
        (F.sum("week_value").over(cumulative_window) / cohort_size).alias(
            "value_per_user"
        ),
    )


def sessionize_events(
    clean_events: DataFrame, gap_seconds: int = ACTIVE_WINDOW_SECONDS
) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap_seconds``.

    Events are pre-aggregated into periods of that length, since a gap within one cannot split a
    session. A session is ``converted`` if it has a purchase strictly after one of its clicks.
    """
    event_time = F.col("timestamp")
    is_click = F.col("event_type") == "click"
    is_purchase = F.col("event_type") == "purchase"
    periods_df = (
        clean_events.filter(event_time.isNotNull())
        .groupBy("user_id", period_index(event_time, gap_seconds).alias("period"))
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            F.count("*").alias("events"),
            F.count_if(is_click).alias("clicks"),
            F.count_if(is_purchase).alias("purchases"),
            sum_or_zero(F.when(is_purchase, F.col("amount"))).alias("purchase_amount"),
            F.min(F.when(is_click, event_time)).alias("first_click"),
            F.max(F.when(is_purchase, event_time)).alias("last_purchase"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_new_session = F.col("first") > add_seconds(
        F.lag("last").over(user_window), gap_seconds
    )
    sum_columns = ("events", "clicks", "purchases", "purchase_amount")
    return (
        periods_df.withColumn("after_pause", is_new_session)
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_columns),
            (F.max("last_purchase") > F.min("first_click"))
            .eqNullSafe(True)
            .alias("converted"),
        )
        .drop("visit")
    )
