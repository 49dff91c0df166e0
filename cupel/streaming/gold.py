"""Streaming jobs that incrementally update the gold tables from the silver table.

No job sets a watermark, so a late event always updates its date, user or churn spell.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.operators.revenue import sum_and_avg_aggs
from cupel.operators.users import churn_spells, aggregate_user_activity, user_aggs
from cupel.schemas import DAILY_KEY
from cupel.streaming.novelty import with_new_key_markers
from cupel.streaming.sinks import (
    StreamJob,
    StreamOutput,
    accumulate_each_batch,
    log_each_batch,
)


def _compute_daily_deltas(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*DAILY_KEY).agg(
        F.count_if(~F.col("is_marker")).alias("total_events"),
        *sum_and_avg_aggs("total_revenue", exact=False),
        F.count_if("is_marker").alias("unique_users"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )


def start_daily_gold(silver: DataFrame, output: StreamOutput) -> StreamJob:
    """Incrementally update the daily table without rereading earlier events.

    Streaming state tracks the users seen for each daily key. Counting only a user's first
    occurrence makes the distinct user count additive across batches, like the other measures.
    """
    events_df = silver.select(*DAILY_KEY, "user_id", "amount", "is_anomaly")
    marked_df = with_new_key_markers(events_df, [*DAILY_KEY, "user_id"])
    sum_cols = ("total_events", "total_revenue", "unique_users", "anomaly_count")
    avg_order = (F.sum("total_revenue") / F.sum("total_events")).alias("avg_order")
    agg_exprs = [*(F.sum(name).alias(name) for name in sum_cols), avg_order]
    return accumulate_each_batch(
        marked_df, output, _compute_daily_deltas, DAILY_KEY, agg_exprs
    )


def _select_profile_columns(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "total_orders",
        "lifetime_value",
        "avg_order",
        "anomaly_count",
        "last_seen",
    )


def start_user_profiles(
    silver: DataFrame, output: StreamOutput, view: str = "live_user_profiles"
) -> StreamJob:
    """Maintain each user's order count, lifetime value, anomaly count and latest activity.

    Profiles are stored as a change log, and the catalog ``view`` exposes one row per user.
    """
    anomaly_count = F.count_if("is_anomaly").alias("anomaly_count")
    users_df = silver.groupBy("user_id").agg(*user_aggs(), anomaly_count)
    return log_each_batch(users_df, output, ["user_id"], view, _select_profile_columns)


def start_churn_spells(
    silver: DataFrame,
    output: StreamOutput,
    as_of: datetime | None = None,
    view: str = "live_user_activity",
) -> StreamJob:
    """Track when each user churned and reactivated, up to ``as_of`` (default: now).

    The state and ``view`` hold two timestamps per user per three-week period. Churn spells are
    derived on read, since a late event can split or cancel one and elapsed time alone can start
    one.
    """
    if as_of is not None:
        silver = silver.filter(F.col("timestamp") <= timestamp_literal(as_of))
    compute_spells = partial(churn_spells, as_of=as_of)
    return log_each_batch(
        aggregate_user_activity(silver),
        output,
        ["user_id", "period"],
        view,
        compute_spells,
    )
