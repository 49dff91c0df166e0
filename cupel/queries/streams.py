"""Messaging and streaming queries. Each processes all available input and returns its table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.messages import parse_events
from cupel.plans import publishing
from cupel.queries import inputs
from cupel.queries.inputs import PERIOD_END, create_available_now_output
from cupel.schemas import MESSAGE_KEY, TRANSACTION_FIELDS, TRANSACTION_MESSAGE_SCHEMA
from cupel.sources.broker import DEFAULT_TOPIC, FolderBroker
from cupel.streaming import gold, ingest, metrics
from cupel.streaming.market import start_market_status
from cupel.streaming.replay import QuarantiningIngest
from cupel.streaming.silver import start_silver
from cupel.streaming.sinks import StreamJob, StreamOutput
from cupel.workspace import make_unique_path


def _subscribe_to_topic(
    spark: SparkSession, data_dir: str, output: StreamOutput
) -> DataFrame:
    return inputs.broker(data_dir).subscribe(
        spark, DEFAULT_TOPIC, "earliest", output.checkpoint
    )


def _start_silver_job(spark: SparkSession, data_dir: str) -> StreamJob:
    """Start the silver job with a single micro-batch, as files may not be in ``seq`` order."""
    events = inputs.read_stream(spark, data_dir, "txn_events", bounded=False)
    return start_silver(events, create_available_now_output(spark, "silver"))


def _follow_after_catch_up(job: StreamJob, bounded: bool = True) -> DataFrame:
    job.query.awaitTermination()
    return job.follow(bounded)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each transaction as a JSON message, then read the messages back and parse them."""
    broker = FolderBroker(make_unique_path(spark, "broker"))
    publishing.publish_events(inputs.events(spark, data_dir), broker)
    messages_df = broker.read(spark, DEFAULT_TOPIC).select(
        F.col("value").cast("string").alias("message")
    )
    return messages_df.select(
        "message", F.inline(F.array(F.from_json("message", TRANSACTION_MESSAGE_SCHEMA)))
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the date-partitioned event table and publish the table to gold."""
    job = ingest.start_ingest(
        spark,
        inputs.broker(data_dir),
        create_available_now_output(spark, "events"),
        gold=make_unique_path(spark, "gold-events"),
        starting_offsets="earliest",
    )
    return job.finish().select(
        *MESSAGE_KEY, *TRANSACTION_FIELDS, "event_date", "is_anomaly"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail schema validation and return them with rejection reasons."""
    output = create_available_now_output(spark, "quarantine")
    job = ingest.start_quarantine(_subscribe_to_topic(spark, data_dir, output), output)
    return job.finish().select(*MESSAGE_KEY, "broker_ts", "value_bytes", "reason")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages, repair and replay quarantined ones, and return each event once."""
    job = QuarantiningIngest(
        inputs.broker(data_dir),
        create_available_now_output(spark, "events"),
        quarantine=make_unique_path(spark, "quarantine"),
        stand_in=FolderBroker(make_unique_path(spark, "replays")),
    )
    job.start(spark).finish()
    job.replay(spark)
    output_columns = (
        *MESSAGE_KEY,
        "replayed",
        *TRANSACTION_FIELDS,
        "event_date",
        "is_anomaly",
    )
    return job.start(spark).finish().select(*output_columns)


def stream_sigma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on message amounts more than three standard deviations from the historical mean."""
    output = create_available_now_output(spark, "alerts")
    history_df = inputs.read_clean_transactions(spark, data_dir)
    return ingest.start_sigma_alerts(
        _subscribe_to_topic(spark, data_dir, output), history_df, output
    ).finish()


def stream_events_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of the topic's messages by region and category."""
    output = create_available_now_output(spark, "events-processed")
    events = parse_events(_subscribe_to_topic(spark, data_dir, output))
    return metrics.start_events_processed(events, output).finish()


def stream_anomalies_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count and rate of the topic's threshold anomalies by region."""
    output = create_available_now_output(spark, "anomalies-detected")
    events = parse_events(_subscribe_to_topic(spark, data_dir, output))
    return metrics.start_anomalies_detected(events, output).finish()


def stream_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a latency histogram for each job from the batch log stream."""
    batch_log = inputs.read_stream(spark, data_dir, "batch_log")
    return metrics.start_latency_histogram(
        batch_log, create_available_now_output(spark, "latency")
    ).finish()


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track consumer lag for each topic from the offset log stream."""
    offset_log = inputs.read_stream(spark, data_dir, "offset_log")
    return metrics.start_consumer_lag(
        offset_log, create_available_now_output(spark, "lag")
    ).finish()


def stream_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the task failure alarm for each job and period from the task report stream."""
    reports = inputs.read_stream(spark, data_dir, "task_reports")
    job = metrics.start_failure_alarm(
        reports, create_available_now_output(spark, "alarm")
    )
    return job.finish().drop("event_date")


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact distinct user counts per five-minute window from the transaction stream."""
    events = inputs.read_stream(spark, data_dir, "txn_events")
    job = metrics.start_active_users(
        events, create_available_now_output(spark, "active-users")
    )
    return job.finish().drop("event_date")


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate streamed transactions into the silver table."""
    return _start_silver_job(spark, data_dir).finish()


def stream_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions through silver into the gold daily table."""
    silver_stream = _follow_after_catch_up(_start_silver_job(spark, data_dir))
    return gold.start_daily_gold(
        silver_stream, create_available_now_output(spark, "daily")
    ).finish()


def topic_to_live_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain three streams from the topic, through the event table and silver, to daily gold."""
    output = create_available_now_output(spark, "events")
    job = ingest.start_ingest(
        spark, inputs.broker(data_dir), output, starting_offsets="earliest"
    )
    job = start_silver(
        _follow_after_catch_up(job, bounded=False),
        create_available_now_output(spark, "silver"),
    )
    return gold.start_daily_gold(
        _follow_after_catch_up(job), create_available_now_output(spark, "daily")
    ).finish()


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions through silver into the gold user table."""
    silver_stream = _follow_after_catch_up(_start_silver_job(spark, data_dir))
    return gold.start_user_profiles(
        silver_stream, create_available_now_output(spark, "users")
    ).finish()


def stream_churn_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Stream transactions through silver to track user churn and reactivation."""
    silver_stream = _follow_after_catch_up(_start_silver_job(spark, data_dir))
    return gold.start_churn_spells(
        silver_stream, create_available_now_output(spark, "spells"), as_of
    ).finish()


def stream_market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream coin quotes and return the latest snapshot with anomaly and volume spike flags."""
    quotes = inputs.read_stream(spark, data_dir, "coin_quotes")
    status_df = start_market_status(
        quotes, create_available_now_output(spark, "market-status")
    ).finish()
    quote_columns = ("quote_id", "fetched_at", "id", "price_usd", "price_change_24h")
    return status_df.select(*quote_columns, "is_anomaly", "volume_spike")
