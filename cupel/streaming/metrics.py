"""Streaming health metrics. Late rows are always counted in their event-time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import utc_date
from cupel.operators import alarms, batches, lag, sketches, traffic
from cupel.streaming.novelty import detect_new_keys, with_new_key_markers
from cupel.streaming.sinks import (
    StreamJob,
    StreamOutput,
    accumulate_each_batch,
    replace_each_batch,
    upsert_each_batch,
)


def start_events_processed(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the running count of events per region and category."""
    return replace_each_batch(traffic.events_processed(events), output)


def start_anomalies_detected(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the running count and rate of anomalies per region."""
    return replace_each_batch(traffic.count_anomalies(events), output)


def start_latency_histogram(log: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain each job's cumulative histogram of batch latency."""
    return replace_each_batch(batches.latency_histogram(log), output)


def start_consumer_lag(readings: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain each topic's current consumer lag. The state holds one offset reading per partition."""
    return replace_each_batch(
        lag.compute_partition_lag(readings), output, finish=lag.topic_lag
    )


def start_failure_alarm(
    reports: DataFrame,
    output: StreamOutput,
    seconds: int = alarms.ALARM_PERIOD_SECONDS,
    threshold: int = alarms.ALARM_FAILURE_THRESHOLD,
) -> StreamJob:
    """Maintain the alarm state per job and period, ignoring duplicate reports."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        periods = alarms.evaluate_failure_alarm(batch, seconds, threshold)
        return periods.withColumn("event_date", utc_date("period_start"))

    new_reports = detect_new_keys(reports, alarms.REPORT_COLUMNS)
    merge_aggs = [
        F.sum("reports").alias("reports"),
        *alarms.alarm_aggregates(threshold),
    ]
    keys = ["job_name", "period_start"]
    return accumulate_each_batch(new_reports, output, aggregate_batch, keys, merge_aggs)


def start_active_users(
    events: DataFrame,
    output: StreamOutput,
    seconds: int = traffic.ACTIVE_WINDOW_SECONDS,
) -> StreamJob:
    """Maintain the exact count of distinct users per tumbling window.

    The state is keyed by window and user, to avoid collecting a window's users in a single task.
    """
    window_columns = ["window_start", "window_end"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*window_columns).agg(
            F.count_if("is_marker").alias("active_users"),
            F.count_if(~F.col("is_marker")).alias("events"),
            utc_date("window_start").alias("event_date"),
        )

    user_events = traffic.select_user_timestamps(events).select(
        *traffic.window_bounds(seconds), "user_id"
    )
    with_markers = with_new_key_markers(user_events, [*window_columns, "user_id"])
    merge_aggs = [F.sum(name).alias(name) for name in ("active_users", "events")]
    return accumulate_each_batch(
        with_markers, output, aggregate_batch, window_columns, merge_aggs
    )


def start_user_sketches(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain a bounded-size user sketch per minute, as input to ``estimate_sliding_window_users``."""
    minute_sketches = sketches.build_minute_user_sketches(events).withColumn(
        "event_date", utc_date("minute")
    )
    return upsert_each_batch(minute_sketches, output, ["minute"])
