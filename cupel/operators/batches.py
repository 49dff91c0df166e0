"""Latency, throughput and replay metrics for streaming jobs, from a log of micro-batch attempts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import is_finite, sum_or_zero
from cupel.functions.times import HOUR, period_start, utc_date

# Upper bounds of the latency histogram's buckets, in seconds.
LATENCY_BOUNDS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
BATCH_SECONDS = 30


def _has_valid_latency() -> Column:
    return is_finite(F.col("latency_s")) & (F.col("latency_s") >= 0)


def _cumulative_counts(bounds: Sequence[float]) -> Column:
    return F.array(*[F.count_if(F.col("latency_s") <= bound) for bound in bounds])


def latency_histogram(
    batch_log: DataFrame,
    by: Sequence[str] = ("job_name",),
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Build a cumulative latency histogram with one row per group and upper bound ``le``.

    Each row also has the group's latency sum and count. Null, negative and non-finite latencies are
    ignored. Works on both batch and streaming DataFrames.
    """
    histograms = (
        batch_log.filter(_has_valid_latency())
        .groupBy(*by)
        .agg(
            F.array_append(_cumulative_counts(bounds), F.count("*")).alias("counts"),
            sum_or_zero("latency_s").alias("latency_sum"),
            F.count("*").alias("latency_count"),
        )
    )
    bucket_labels = F.lit([*(str(float(bound)) for bound in bounds), "+Inf"])
    buckets = F.explode(F.map_from_arrays(bucket_labels, "counts")).alias(
        "le", "bucket_count"
    )
    return histograms.select(*by, buckets, "latency_sum", "latency_count")


def latency_quantiles(
    batch_log: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Estimate each job's daily latency percentiles from the histogram, as a dashboard would.

    Each percentile is linearly interpolated within its bucket and capped at the last bound.
    """
    daily_histograms = (
        batch_log.filter(_has_valid_latency())
        .groupBy("job_name", utc_date("started_at").alias("log_date"))
        .agg(
            F.count("*").alias("batches"),
            F.array_prepend(_cumulative_counts(bounds), F.lit(0).cast("long")).alias(
                "counts"
            ),
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
    )
    rank = F.col("batches") * F.col("percentile") / 100
    estimates = []
    for bucket, (lower, upper) in enumerate(pairwise([0.0, *bounds])):
        lower_count = F.col("counts")[bucket]
        upper_count = F.col("counts")[bucket + 1]
        fraction = F.try_divide(rank - lower_count, upper_count - lower_count)
        estimates.append(
            F.when(upper_count >= rank, lower + (upper - lower) * fraction)
        )
    latency = F.coalesce(*estimates, F.lit(float(bounds[-1])))
    return daily_histograms.select(
        "job_name", "log_date", "percentile", "batches", latency.alias("latency_s")
    )


def hourly_throughput(
    batch_log: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute attempts, rows, throughput and batch interval overruns per job and UTC hour."""
    input_rows = F.col("input_rows")
    latency = F.when(_has_valid_latency(), F.col("latency_s"))
    has_metrics = input_rows.isNotNull() & _has_valid_latency()
    throughput = F.try_divide(
        F.sum(F.when(has_metrics, input_rows)), F.sum(F.when(has_metrics, latency))
    )
    return batch_log.groupBy(
        "job_name", period_start("started_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(input_rows == 0).alias("empty_batches"),
        sum_or_zero(input_rows).alias("total_rows"),
        F.count_if(latency > batch_seconds).alias("overruns"),
        F.max(latency).alias("max_latency_s"),
        throughput.alias("rows_per_second"),
    )


def audit_replays(batch_log: DataFrame) -> DataFrame:
    """Count replayed batches, reprocessed rows and missing batch ids per job and checkpoint."""
    input_rows = F.coalesce("input_rows", F.lit(0))
    batches = batch_log.groupBy("job_name", "checkpoint_id", "batch_id").agg(
        F.count("*").alias("tries"),
        (
            F.sum(input_rows) - F.min_by(input_rows, F.struct("started_at", "log_id"))
        ).alias("repeated_rows"),
    )
    return batches.groupBy("job_name", "checkpoint_id").agg(
        F.sum("tries").alias("attempts"),
        F.count("*").alias("batches"),
        F.count_if(F.col("tries") > 1).alias("replayed_batches"),
        F.sum("repeated_rows").alias("replayed_rows"),
        F.max("batch_id").alias("last_batch_id"),
        (F.max("batch_id") - F.min("batch_id") - F.count("*") + 1).alias(
            "missing_batches"
        ),
    )
