"""Task failure alarm, based on the task counts reported by running batch jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import period_index, period_start, add_seconds

ALARM_PERIOD_SECONDS = 300
ALARM_FAILURE_THRESHOLD = 1

REPORT_COLUMNS = ("report_id", "job_name", "reported_at", "failed_tasks")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Drop duplicate reports. Rows that share a ``report_id`` are assumed to be identical."""
    return reports.select(*REPORT_COLUMNS).distinct()


def alarm_aggregates(threshold: int = ALARM_FAILURE_THRESHOLD) -> list[Column]:
    """Return aggregates for ``failed_tasks`` (null if no count was reported) and alarm state."""
    failed_tasks = F.sum("failed_tasks")
    return [
        failed_tasks.alias("failed_tasks"),
        F.coalesce(failed_tasks >= threshold, F.lit(False)).alias("in_alarm"),
    ]


def evaluate_failure_alarm(
    reports: DataFrame,
    period_seconds: int = ALARM_PERIOD_SECONDS,
    threshold: int = ALARM_FAILURE_THRESHOLD,
) -> DataFrame:
    """Compute the alarm state for each job and period in the already deduplicated ``reports``."""
    period = period_start("reported_at", period_seconds).alias("period_start")
    return reports.groupBy("job_name", period).agg(
        F.count("*").alias("reports"), *alarm_aggregates(threshold)
    )


def group_alarm_incidents(
    periods: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS
) -> DataFrame:
    """Merge a job's consecutive firing periods into incidents.

    A non-firing or missing period ends an incident. The window has one row per firing period, so
    its size is bounded by the time range.
    """
    row_number = F.row_number().over(
        Window.partitionBy("job_name").orderBy("period_start")
    )
    return (
        periods.filter("in_alarm")
        .withColumn(
            "episode", period_index("period_start", period_seconds) - row_number
        )
        .groupBy("job_name", "episode")
        .agg(
            F.min("period_start").alias("alarm_start"),
            add_seconds(F.max("period_start"), period_seconds).alias("alarm_end"),
            F.count("*").alias("periods"),
            F.sum("failed_tasks").alias("failed_tasks"),
            F.max("failed_tasks").alias("peak_failed"),
        )
        .drop("episode")
    )
