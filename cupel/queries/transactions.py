"""Queries for the transaction medallion pipeline and its downstream revenue and user reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import anomalies, engagement, revenue, users
from cupel.plans import gold, medallion
from cupel.queries import inputs
from cupel.queries.inputs import PERIOD_END, PERIOD_START
from cupel.schemas import DAILY_KEY
from cupel.workspace import make_unique_path

_GOLD_INPUTS = (*DAILY_KEY, "user_id", "event_type", "timestamp")


def _build_profiles(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return users.with_churn(user_summary(spark, data_dir), as_of)


def _build_layers(spark: SparkSession, data_dir: str) -> medallion.Layers:
    silver_df = inputs.silver(spark, data_dir, *_GOLD_INPUTS)
    bronze_df = inputs.events(spark, data_dir)
    daily_df = revenue.aggregate_daily_purchases(silver_df)
    return medallion.Layers(
        bronze_df, silver_df, daily_df, users.summarize_users(silver_df)
    )


def medallion_run(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Write bronze, silver and gold, and report revenue by region, churn and top spenders."""
    root = make_unique_path(spark, "medallion")
    layers = medallion.run_medallion(inputs.events(spark, data_dir), root, as_of)
    return medallion.build_sales_report(layers.daily, layers.users)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, then silver: deduplicated, valid rows with an event date and anomaly flag."""
    root = make_unique_path(spark, "medallion")
    bronze_df = medallion.write_bronze(inputs.events(spark, data_dir), root)
    return medallion.write_silver(bronze_df, root)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each layer, along with amount statistics and the anomaly count."""
    return medallion.compute_layer_counts(_build_layers(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-sigma baseline: count, mean and standard deviation of clean amounts."""
    return anomalies.compute_global_stats(
        inputs.read_clean_transactions(spark, data_dir)
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both gold tables, publish them to a second location and summarize the copies."""
    source_path = make_unique_path(spark, "gold")
    with inputs.staged_silver(spark, data_dir, *_GOLD_INPUTS) as silver_df:
        gold.write_gold(
            source_path,
            daily=revenue.aggregate_daily_purchases(silver_df),
            users=users.summarize_users(silver_df),
        )
    return gold.publish_gold(spark, source_path, make_unique_path(spark, "published"))


def daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics across all event types, keeping groups with null keys."""
    return revenue.aggregate_daily(
        inputs.silver(spark, data_dir, *DAILY_KEY, "user_id")
    )


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily purchase aggregates to the gold daily table."""
    table = gold.get_gold_tables(spark, make_unique_path(spark, "gold"))["daily"]
    with inputs.staged_silver(
        spark, data_dir, *DAILY_KEY, "user_id", "event_type"
    ) as silver_df:
        return table.replace(revenue.aggregate_daily_purchases(silver_df))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by purchase revenue."""
    silver_df = anomalies.flag_sigma_anomalies(
        inputs.read_clean_transactions(spark, data_dir)
    )
    return revenue.rank_regions_by_revenue(revenue.aggregate_daily_purchases(silver_df))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily metrics to every dashboard drill-down level."""
    return revenue.compute_revenue_rollup(
        inputs.silver(spark, data_dir, *DAILY_KEY, "user_id")
    )


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals by event type and net revenue (purchases minus refunds)."""
    return revenue.compute_net_revenue(inputs.read_clean_transactions(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's order count, lifetime value, order size and latest activity."""
    return users.summarize_users(inputs.read_clean_transactions(spark, data_dir))


def user_churn_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Write the gold user table, including days of inactivity and the churn flag."""
    table = gold.get_gold_tables(spark, make_unique_path(spark, "gold"))["users"]
    return table.replace(_build_profiles(spark, data_dir, as_of))


def churn_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Count churned users and total users."""
    return users.summarize_churn(_build_profiles(spark, data_dir, as_of))


def churn_trend(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute the churn summary as of the end of each day in the period."""
    first_day = start.date() + timedelta(days=1)
    return users.compute_churn_trend(
        inputs.read_clean_transactions(spark, data_dir), first_day, end.date()
    )


def top_spenders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` users by lifetime value."""
    return users.top_spenders(user_summary(spark, data_dir), n)


def churned_top_spenders(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END, n: int = 100
) -> DataFrame:
    """Return the top ``n`` churned users by lifetime value as win-back candidates."""
    return users.top_spenders(
        _build_profiles(spark, data_dir, as_of).filter("is_churned"), n
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value for weekly cohorts of new users."""
    return engagement.compute_cohort_retention(
        inputs.read_clean_transactions(spark, data_dir)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and flag sessions with a click followed by a purchase."""
    return engagement.sessionize_events(inputs.read_clean_transactions(spark, data_dir))
