"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import MINUTE, period_start, add_seconds, week_start
from cupel.operators.revenue import has_daily_key
from cupel.operators.traffic import ACTIVE_WINDOW_SECONDS, select_user_timestamps
from cupel.schemas import DAILY_KEY

# 2**14 registers give a 0.8% standard error in at most 16 KB (a few bytes at low cardinality).
_HLL_LG_CONFIG_K = 14

_MERGE_GROUPS = 1024


def _user_sketch_agg() -> Column:
    # Hash the id because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users")


def _approx_users_agg() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")


def build_daily_user_sketches(clean_df: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch of users for each complete daily key."""
    grouped = clean_df.filter(has_daily_key()).groupBy(*DAILY_KEY)
    return grouped.agg(F.count("*").alias("total_events"), _user_sketch_agg())


def estimate_weekly_users(sketches_df: DataFrame) -> DataFrame:
    """Sum events and estimate distinct users per week and region. A null region means "all"."""
    with_week_df = sketches_df.withColumn("week_start", week_start("event_date"))
    grouped = with_week_df.groupingSets(
        [["week_start", "region"], ["week_start"]], "week_start", "region"
    )
    return grouped.agg(F.sum("total_events").alias("total_events"), _approx_users_agg())


def build_minute_user_sketches(events_df: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of users per ``minute`` (batch or streaming)."""
    grouped = select_user_timestamps(events_df).groupBy(
        period_start("timestamp", MINUTE).alias("minute")
    )
    return grouped.agg(F.count("*").alias("events"), _user_sketch_agg())


def estimate_sliding_window_users(
    sketches_df: DataFrame, seconds: int = ACTIVE_WINDOW_SECONDS
) -> DataFrame:
    """Merge per-minute sketches into event counts and user estimates per sliding window.

    The slide interval is one minute.
    """
    window_ends = F.array(
        *[
            add_seconds("minute", offset)
            for offset in range(MINUTE, seconds + 1, MINUTE)
        ]
    )
    grouped = sketches_df.withColumn("window_end", F.explode(window_ends)).groupBy(
        "window_end"
    )
    return grouped.agg(F.sum("events").alias("events"), _approx_users_agg())


def estimate_amount_quantiles(
    clean_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 98, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per region and category, within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated_df = clean_df.groupBy("region", "category").agg(
        F.count("*").alias("events"),
        F.percentile_approx("amount", probabilities, math.ceil(1 / rank_error)).alias(
            "amounts"
        ),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts"))
    exploded_df = aggregated_df.select("*", quantiles.alias("percentile", "amount"))
    return exploded_df.select("region", "category", "percentile", "events", "amount")


def find_heavy_hitters(
    events_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all users with at least ``min_share`` of events, and none below ``min_share - tolerance``.

    A single scan builds a frequent-items sketch per task, avoiding a shuffle by user. Sketches are
    merged in two stages so that no task receives them all. The count error is less than
    ``3.5 / num_counters`` of all events; ``num_counters`` is sized to keep it under half the
    tolerance.
    """
    num_counters = math.ceil(8 / tolerance)
    max_heavy_hitters = math.ceil(1 / (min_share - tolerance))
    partial_sketches_df = (
        events_df.filter(F.col("user_id").isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
            F.count("*").alias("events"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_heavy_hitters})"
    # Without a grouping key, an empty partition would emit a sketch that cannot be combined.
    summary_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(top_k_expr).alias("leaders"), F.sum("events").alias("total_events")
    )
    candidates_df = summary_df.select(
        F.inline("leaders").alias("user_id", "approx_events"), "total_events"
    )
    return candidates_df.filter(
        F.col("approx_events") >= (min_share - tolerance / 2) * F.col("total_events")
    )
