"""Traffic metrics over raw events: counts, anomalies and active users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import MINUTE, period_index, period_start, add_seconds
from cupel.operators.anomalies import AMOUNT_LIMIT

# A user is active for this many seconds after an event.
ACTIVE_WINDOW_SECONDS = 5 * MINUTE
SCRAPE_INTERVAL_SECONDS = 15


def events_processed(events_df: DataFrame) -> DataFrame:
    """Count events per region and category (batch or streaming)."""
    return events_df.groupBy("region", "category").agg(
        F.count("*").alias("events_processed")
    )


def count_anomalies(events_df: DataFrame, threshold: float = AMOUNT_LIMIT) -> DataFrame:
    """Count non-null amounts and those above ``threshold`` per region (batch or streaming)."""
    scored_count = F.count("amount")
    anomaly_count = F.count_if(F.col("amount") > threshold)
    return events_df.groupBy("region").agg(
        scored_count.alias("scored_events"),
        anomaly_count.alias("anomalies"),
        F.try_divide(100 * anomaly_count, scored_count).alias("anomaly_rate_pct"),
    )


def select_user_timestamps(events_df: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``timestamp`` from events where both are non-null."""
    has_user_and_timestamp = (
        F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return events_df.filter(has_user_and_timestamp).select("user_id", "timestamp")


def window_bounds(seconds: int) -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns of an event's tumbling window."""
    start = period_start("timestamp", seconds)
    return [
        start.alias("window_start"),
        add_seconds(start, seconds).alias("window_end"),
    ]


def count_active_users(
    events_df: DataFrame, seconds: int = ACTIVE_WINDOW_SECONDS
) -> DataFrame:
    """Compute the exact distinct user count and the event count per tumbling window."""
    return (
        select_user_timestamps(events_df)
        .groupBy(*window_bounds(seconds))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("*").alias("events"),
        )
    )


def count_current_active_users(
    events_df: DataFrame, seconds: int = ACTIVE_WINDOW_SECONDS
) -> DataFrame:
    """Return one row with the distinct user count for the window ending at the latest arrival."""
    latest_arrival = events_df.agg(F.max("arrived_at")).scalar()
    in_window = (F.col("timestamp") > add_seconds(latest_arrival, -seconds)) & (
        F.col("timestamp") <= latest_arrival
    )
    return events_df.filter(in_window).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def count_active_users_sliding(
    events_df: DataFrame,
    seconds: int = ACTIVE_WINDOW_SECONDS,
    every: int = SCRAPE_INTERVAL_SECONDS,
) -> DataFrame:
    """Count exact distinct users in the ``seconds`` before each scrape, omitting empty windows.

    Scrapes are grouped into blocks one window long. An event keeps its user active for the end of
    one block and the start of the next, so it explodes into two rows instead of one per scrape.
    """
    scrapes_per_block, remainder = divmod(seconds, every)
    if remainder:
        raise ValueError("The window must be a whole number of scrape intervals")
    block = period_index("timestamp", seconds)
    offset = period_index("timestamp", every) - block * scrapes_per_block
    active_intervals = F.array(
        F.struct(block.alias("block"), F.lit(0).alias("until"), offset.alias("since")),
        F.struct(
            (block + 1).alias("block"),
            offset.alias("until"),
            F.lit(scrapes_per_block).alias("since"),
        ),
    )
    user_intervals_df = (
        select_user_timestamps(events_df)
        .select("user_id", F.inline(active_intervals))
        .groupBy("block", "user_id")
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )
    count_aggs = [
        F.count_if((F.col("until") > i) | (F.col("since") <= i))
        for i in range(scrapes_per_block)
    ]
    active_counts_df = (
        user_intervals_df.groupBy("block")
        .agg(F.array(*count_aggs).alias("counts"))
        .select("block", F.posexplode("counts").alias("offset", "active_users"))
        .filter(F.col("active_users") > 0)
    )
    scrape_at = F.timestamp_seconds(
        F.col("block") * seconds + (F.col("offset") + 1) * every
    )
    return active_counts_df.select(scrape_at.alias("scrape_at"), "active_users")
