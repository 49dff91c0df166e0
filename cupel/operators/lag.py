"""Compute consumer lag from readings of each partition's committed and latest offsets.

Lag is a gauge: a partition's latest complete reading (one with both offsets) is carried forward
until a newer one replaces it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import MINUTE, period_index
from cupel.operators.sequences import blocks_covering, blocks_containing

STEP_SECONDS = 5 * MINUTE


def _is_complete() -> Column:
    return F.col("committed_offset").isNotNull() & F.col("latest_offset").isNotNull()


def _latest_reading_agg() -> Column:
    """Return an aggregate for the latest complete reading. Negative lag is clamped to zero."""
    lag = F.greatest(F.col("latest_offset") - F.col("committed_offset"), F.lit(0))
    return F.max(
        F.when(_is_complete(), F.struct("observed_at", "reading_id", lag.alias("lag")))
    )


def compute_partition_lag(offset_readings: DataFrame) -> DataFrame:
    """Return each partition's current ``lag`` and observation time, for batch or streaming input."""
    latest_df = offset_readings.groupBy("topic", "partition_id").agg(
        _latest_reading_agg().alias("last")
    )
    return latest_df.select("topic", "partition_id", "last.observed_at", "last.lag")


def topic_lag(partition_lags: DataFrame) -> DataFrame:
    """Sum ``compute_partition_lag`` output per topic. Lag is null for a topic with no commits."""
    return partition_lags.groupBy("topic").agg(
        F.count("lag").alias("partition_count"),
        F.sum("lag").alias("lag_messages"),
        F.min("observed_at").alias("oldest_reading"),
        F.max("observed_at").alias("newest_reading"),
    )


def compute_lag_series(offset_readings: DataFrame) -> DataFrame:
    """Compute each topic's lag at the end of every five-minute step where it has a complete reading.

    A partition that stops reporting is forward-filled from its last reading. Rather than exploding
    that reading into every later step, it is assigned to a few blocks of steps, and each step is
    joined to the blocks that contain it.
    """
    steps_df = (
        offset_readings.filter(_is_complete())
        .groupBy(
            "topic",
            "partition_id",
            period_index("observed_at", STEP_SECONDS).alias("step"),
        )
        .agg(_latest_reading_agg()["lag"].alias("lag"))
    )
    next_step = F.lead("step").over(
        Window.partitionBy("topic", "partition_id").orderBy("step")
    )
    block_aggs_df = (
        steps_df.withColumn("next_step", next_step)
        .withColumn(
            "block", F.explode(blocks_covering(F.col("step"), F.col("next_step")))
        )
        .groupBy("topic", "block")
        .agg(
            F.count("*").alias("count"),
            F.sum("lag").alias("sum"),
            F.max("lag").alias("max"),
        )
    )
    step_blocks_df = (
        steps_df.select("topic", "step")
        .distinct()
        .withColumn("block", F.explode(blocks_containing(F.col("step"))))
    )
    window_end = F.timestamp_seconds((F.col("step") + 1) * STEP_SECONDS)
    return (
        step_blocks_df.join(block_aggs_df, ["topic", "block"])
        .groupBy("topic", window_end.alias("window_end"))
        .agg(
            F.sum("count").alias("partition_count"),
            F.sum("sum").alias("lag_messages"),
            F.max("max").alias("max_partition_lag"),
        )
    )
