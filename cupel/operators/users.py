"""Gold user aggregates: lifetime value, activity and churn."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import (
    DAY,
    days_since,
    timestamp_literal,
    period_index,
    add_seconds,
    utc_date,
)
from cupel.operators.groups import get_top_n
from cupel.operators.revenue import sum_and_avg_aggs

# A user counts as churned after this many full days without an event.
CHURN_DAYS = 21


def user_aggs(exact: bool = False) -> list[Column]:
    """Return aggregates for order count, lifetime value, average order value and last activity."""
    return [
        F.count("*").alias("total_orders"),
        *sum_and_avg_aggs("lifetime_value", exact),
        F.max("timestamp").alias("last_seen"),
    ]


def summarize_users(clean_df: DataFrame, exact: bool = False) -> DataFrame:
    """Aggregate events to one row per user.

    Every event type counts as an order, so refunds increase lifetime value.
    """
    return clean_df.groupBy("user_id").agg(*user_aggs(exact))


def with_churn(
    users_df: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``days_since_last`` and ``is_churned``. A null ``last_seen`` counts as not churned."""
    inactive_days = days_since("last_seen", as_of)
    return users_df.withColumns(
        {
            "days_since_last": inactive_days,
            "is_churned": F.coalesce(inactive_days >= churn_days, F.lit(False)),
        }
    )


def summarize_churn(users_df: DataFrame) -> DataFrame:
    """Return one row with the churned and total user counts."""
    return users_df.agg(
        F.count_if("is_churned").alias("churned_users"),
        F.count("*").alias("total_users"),
    )


def top_spenders(users_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` users by lifetime value rounded to cents, breaking ties by user id."""
    ranked_df = get_top_n(users_df, [F.round("lifetime_value", 2).desc(), "user_id"], n)
    return ranked_df.select(
        "position", "user_id", "lifetime_value", "total_orders", "last_seen"
    )


def aggregate_user_activity(
    clean_df: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute each user's ``first_seen`` and ``last_seen`` per ``period`` of ``churn_days`` days.

    No gap within a period can reach the churn threshold, so churn depends only on these two
    timestamps. Even a high-volume user is reduced to one row per period (three weeks by default).
    """
    period = period_index("timestamp", churn_days * DAY).alias("period")
    return (
        clean_df.filter(F.col("timestamp").isNotNull())
        .groupBy("user_id", period)
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def _find_inactivity_gaps(activity_df: DataFrame, churn_days: int) -> DataFrame:
    """Add the potential churn time and the user's next activity time to each active period."""
    user_window = Window.partitionBy("user_id").orderBy("period")
    return activity_df.withColumns(
        {
            "churned_at": add_seconds("last_seen", churn_days * DAY),
            "returned_at": F.lead("first_seen").over(user_window),
            "is_first": F.row_number().over(user_window) == 1,
        }
    )


def churn_spells(
    activity_df: DataFrame, as_of: datetime | None = None, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row for each time a user churned. ``returned_at`` is null until they return."""
    gap_end = F.coalesce("returned_at", timestamp_literal(as_of))
    churned_df = _find_inactivity_gaps(activity_df, churn_days).filter(
        F.col("churned_at") <= gap_end
    )
    return churned_df.select("user_id", "last_seen", "churned_at", "returned_at")


def _status_change(effective_date: Column, change_type: str) -> Column:
    return F.struct(effective_date.alias("as_of"), F.lit(change_type).alias("kind"))


def compute_churn_trend(
    clean_df: DataFrame, start_date: date, end_date: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count total, churned, newly churned and returned users as of the start of each UTC day.

    Each user's history is reduced to status changes, and the totals are running sums by date. This
    avoids a cross join of users and dates.
    """
    history_df = clean_df.filter(
        F.col("timestamp") < timestamp_literal(datetime.combine(end_date, time(), UTC))
    )
    joined_on = F.when(F.col("is_first"), utc_date("first_seen") + 1)
    churned_on = utc_date(F.timestamp_micros(F.unix_micros("churned_at") - 1)) + 1
    returned_on = utc_date("returned_at") + 1
    spans_midnight = returned_on.isNull() | (churned_on < returned_on)
    status_changes = F.array(
        _status_change(joined_on, "joined"),
        _status_change(F.when(spans_midnight, churned_on), "churned"),
        _status_change(F.when(spans_midnight, returned_on), "returned"),
    )
    changes_df = _find_inactivity_gaps(
        aggregate_user_activity(history_df, churn_days), churn_days
    ).select(F.inline(status_changes))
    calendar_df = clean_df.sparkSession.range(
        (end_date - start_date) // timedelta(days=1) + 1
    ).select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("as_of"))
    daily_changes_df = (
        changes_df.filter(F.col("as_of") <= end_date)
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            F.count_if(F.col("kind") == "joined").alias("new_users"),
            F.count_if(F.col("kind") == "churned").alias("newly_churned"),
            F.count_if(F.col("kind") == "returned").alias("returned_users"),
        )
    )
    cumulative_window = Window.orderBy("as_of")
    return daily_changes_df.select(
        "as_of",
        F.sum("new_users").over(cumulative_window).alias("total_users"),
        F.sum(F.col("newly_churned") - F.col("returned_users"))
        .over(cumulative_window)
        .alias("churned_users"),
        "newly_churned",
        "returned_users",
    ).filter(F.col("as_of") >= start_date)
