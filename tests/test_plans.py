"""Tests for physical plan properties that affect performance on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from cupel.operators import groups
from cupel.operators.messages import get_invalid_messages
from cupel.plans import market_run, medallion
from cupel.queries import inputs, market, monitoring, quality, transactions
from cupel.sources.tables import DATE_PARTITIONING, Table
from tests.builders import NOON, column, events, silver


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "query",
    [
        transactions.daily_aggregate,
        transactions.churn_trend,
        quality.anomaly_flag_drift,
        market.market_silver,
        market.coin_flag_history,
        market.tier_changes,
        monitoring.consumer_lag_series,
        monitoring.active_users_sliding,
    ],
)
def test_plans_avoid_cartesian_products_nested_loops_and_python_udfs(
    cluster_like, sample_dir, query
):
    plan = get_physical_plan(query(cluster_like, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize("query", [transactions.user_summary, market.top_market_cap])
def test_window_group_limit_applies_before_shuffle(cluster_like, sample_dir, query):
    pre_shuffle_plan = get_physical_plan(query(cluster_like, sample_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_group_aggregates_spread_skewed_key_across_partitions(cluster_like):
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.floor(F.col("id") / 100))
    skewed_df = cluster_like.range(300_000).withColumn("key", key)
    result_df = groups.with_group_aggregates(
        skewed_df, ["key"], "id", F.avg("id").alias("mean")
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(F.count("mean"))
    assert max(column(partition_counts_df, "count(mean)")) < 2 * 300_000 / 32


def test_deduplication_allows_column_pruning_and_filter_pushdown(
    cluster_like, sample_dir
):
    plan = get_physical_plan(transactions.global_stats(cluster_like, sample_dir))
    assert (
        "ReadSchema: struct<seq:bigint,id:string,user_id:string,amount:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_top_spenders_avoids_global_sort(cluster_like, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        transactions.top_spenders(cluster_like, sample_dir)
    )


def test_validation_parses_each_message_once(cluster_like, sample_dir):
    plan = get_physical_plan(
        get_invalid_messages(
            inputs.broker(sample_dir).read(cluster_like, "transactions")
        )
    )
    assert plan.count("StructField(user_id,") == 1
    assert "EqualTo(topic,transactions)" in plan


def test_update_scans_only_affected_partitions(cluster_like, tmp_path):
    table = Table(cluster_like, str(tmp_path), DATE_PARTITIONING)
    silver_df = silver(cluster_like, {})
    table.replace(silver_df)
    plan = get_physical_plan(table.read_partitions_of(silver_df))
    assert re.search(rf"PartitionFilters: \[[^\]]*{NOON.date()}", plan)


def test_market_documents_use_one_aggregation_per_layer(
    cluster_like, sample_dir, tmp_path
):
    responses_df = inputs.read(cluster_like, sample_dir, "market_responses")
    plan = get_physical_plan(
        market_run.build_documents(
            market_run.write_layers(responses_df, str(tmp_path)), "feed"
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_date_filter_prunes_silver_partitions(cluster_like, tmp_path):
    bronze_df = medallion.write_bronze(events(cluster_like, {}), str(tmp_path))
    silver_df = medallion.write_silver(bronze_df, str(tmp_path))
    filtered_df = silver_df.where(F.col("event_date") == NOON.date())
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{NOON.date()}", get_physical_plan(filtered_df)
    )
