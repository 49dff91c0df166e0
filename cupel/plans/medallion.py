"""Medallion pipeline from typed transactions to bronze, silver, gold and the sales report."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import mean_and_deviation
from cupel.operators.anomalies import flag_sigma_anomalies
from cupel.operators.cleaning import with_audit_timestamp, clean_transactions
from cupel.operators.revenue import aggregate_daily_purchases, rank_regions_by_revenue
from cupel.operators.users import summarize_churn, top_spenders, with_churn
from cupel.plans.gold import build_all_events_gold, build_user_gold, write_gold
from cupel.schemas import TRANSACTION_FIELDS
from cupel.sources.tables import DATE_PARTITIONING, Table, check_no_input_overwrite
from cupel.workspace import staged

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layers:
    """The output tables of a pipeline run."""

    bronze: DataFrame
    silver: DataFrame
    daily: DataFrame
    users: DataFrame


def write_bronze(events_df: DataFrame, root: str) -> DataFrame:
    """Overwrite bronze with all input rows and an ingestion timestamp."""
    table = Table(events_df.sparkSession, f"{root}/bronze")
    return table.replace(with_audit_timestamp(events_df, "_ingested_at"))


def write_silver(bronze_df: DataFrame, root: str) -> DataFrame:
    """Overwrite silver with cleaned bronze rows plus event date, anomaly flag and processing time.

    Rows are deduplicated once and staged, and the anomaly statistics read a single column of that
    result. The table is partitioned by date.
    """
    columns = [*TRANSACTION_FIELDS, "event_date"]
    table = Table(bronze_df.sparkSession, f"{root}/silver", DATE_PARTITIONING)
    with staged(
        clean_transactions(bronze_df).select(*columns, "_ingested_at")
    ) as clean_df:
        flagged_df = flag_sigma_anomalies(clean_df).select(
            *columns, "is_anomaly", "_ingested_at"
        )
        return table.replace(with_audit_timestamp(flagged_df, "_processed_at"))


def run_medallion(events_df: DataFrame, root: str, as_of: datetime) -> Layers:
    """Overwrite every layer under ``root``, building each from the stored upstream layer."""
    check_no_input_overwrite(
        events_df, *(f"{root}/{layer}" for layer in ("bronze", "silver", "gold"))
    )
    bronze_df = write_bronze(events_df, root)
    silver_df = write_silver(bronze_df, root)
    gold_dfs = write_gold(
        f"{root}/gold",
        daily=aggregate_daily_purchases(silver_df),
        users=with_churn(build_user_gold(silver_df), as_of),
        all_events=build_all_events_gold(silver_df),
    )
    layers = Layers(bronze_df, silver_df, gold_dfs["daily"], gold_dfs["users"])
    logger.info(
        "Layers written to %s: %s", root, compute_layer_counts(layers).first().asDict()
    )
    return layers


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def compute_layer_counts(layers: Layers) -> DataFrame:
    """Return one row with each layer's row count and silver's amount stats and anomaly count."""
    silver_stats_df = layers.silver.agg(
        F.count("*").alias("silver_rows"),
        mean_and_deviation(F.col("amount")).alias("amounts"),
        F.count_if("is_anomaly").alias("anomalies"),
    )
    return silver_stats_df.select(
        row_count(layers.bronze).alias("bronze_rows"),
        "silver_rows",
        F.col("amounts.mean").alias("amount_mean"),
        F.col("amounts.deviation").alias("amount_stddev"),
        "anomalies",
        row_count(layers.daily).alias("daily_rows"),
        row_count(layers.users).alias("user_rows"),
    )


def build_sales_report(daily_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Build a report of numbered rows in three sections: revenue by region, churn, top spenders."""

    def build_section(name: str, df: DataFrame) -> DataFrame:
        renamed_df = df.toDF("position", "label", "amount", "n")
        return renamed_df.select(F.lit(name).alias("section"), "*")

    regions_df = rank_regions_by_revenue(daily_df).select(
        "position", "region", "total_revenue", "total_events"
    )
    churn_df = summarize_churn(users_df).selectExpr(
        "stack(2, 1, 'churned', NULL, churned_users, 2, 'users', NULL, total_users)"
    )
    top_spenders_df = top_spenders(users_df).drop("last_seen")
    return (
        build_section("revenue", regions_df)
        .unionByName(build_section("churn", churn_df))
        .unionByName(build_section("top_spenders", top_spenders_df))
    )
