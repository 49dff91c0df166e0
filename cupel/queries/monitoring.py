"""Job monitoring queries over stored events and logs."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import alarms, batches, health, lag, traffic
from cupel.operators.cleaning import with_finite_amounts
from cupel.plans.metrics_file import write_metrics_file
from cupel.queries import inputs
from cupel.sources.tables import Table
from cupel.workspace import make_unique_path


def health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics table: events, anomalies, batch latency, consumer lag and active users."""
    logs = [inputs.read(spark, data_dir, name) for name in ("batch_log", "offset_log")]
    metrics_df = health.compute_health_metrics(inputs.events(spark, data_dir), *logs)
    return Table(spark, make_unique_path(spark, "metrics")).replace(metrics_df)


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics to a file in Prometheus text exposition format and return its lines."""
    return write_metrics_file(
        health_metrics(spark, data_dir), make_unique_path(spark, "exposition")
    )


def events_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events by region and category."""
    return traffic.events_processed(inputs.events(spark, data_dir))


def anomalies_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of threshold anomalies in stored events by region."""
    return traffic.count_anomalies(with_finite_amounts(inputs.events(spark, data_dir)))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per five-minute tumbling window."""
    return traffic.count_active_users(inputs.events(spark, data_dir))


def active_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over a five-minute window that slides every 15 seconds."""
    return traffic.count_active_users_sliding(inputs.events(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative batch latency histogram for each job."""
    return batches.latency_histogram(inputs.read(spark, data_dir, "batch_log"))


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's daily median and tail latency from the histogram buckets."""
    return batches.latency_quantiles(inputs.read(spark, data_dir, "batch_log"))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, empty batches and overruns for each job."""
    return batches.hourly_throughput(inputs.read(spark, data_dir, "batch_log"))


def batch_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed and unlogged batches, and the rows a plain append would have duplicated."""
    return batches.audit_replays(inputs.read(spark, data_dir, "batch_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current consumer lag for each topic."""
    return lag.topic_lag(
        lag.compute_partition_lag(inputs.read(spark, data_dir, "offset_log"))
    )


def consumer_lag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's consumer lag time series at five-minute intervals."""
    return lag.compute_lag_series(inputs.read(spark, data_dir, "offset_log"))


def failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the task failure alarm for each job and five-minute period."""
    reports = alarms.deduplicate_reports(inputs.read(spark, data_dir, "task_reports"))
    return alarms.evaluate_failure_alarm(reports)


def failure_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alarm periods into incidents with a start, end and failed task count."""
    return alarms.group_alarm_incidents(failure_alarm(spark, data_dir))
