"""Compute the five pipeline health metrics as one table of labelled series."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.batches import latency_histogram
from cupel.operators.cleaning import with_finite_amounts
from cupel.operators.groups import add_row_numbers
from cupel.operators.lag import compute_partition_lag, topic_lag
from cupel.operators.traffic import count_current_active_users

METRIC_LABELS = ("region", "category", "topic", "le")

# Maps each metric family to its Prometheus type and help text.
METRIC_FAMILIES = {
    "events_processed_total": ("counter", "Events received, by region and category."),
    "anomalies_total": (
        "counter",
        "Events with an amount above the threshold, by region.",
    ),
    "processing_latency_seconds": ("histogram", "Seconds that micro-batches took."),
    "consumer_lag_messages": ("gauge", "Messages not yet consumed, by topic."),
    "active_users_total": ("gauge", "Distinct users in the latest five minutes."),
}


def _to_metric_series(df: DataFrame, metric_name: str, value_column: str) -> DataFrame:
    missing_labels = {
        name: F.lit(None).cast("string")
        for name in METRIC_LABELS
        if name not in df.columns
    }
    return df.withColumns(missing_labels).select(
        F.lit(metric_name).alias("metric"),
        *METRIC_LABELS,
        F.col(value_column).cast("double").alias("value"),
    )


def _compute_counters(events: DataFrame) -> DataFrame:
    """Count events by region and category, and anomalies by region, in a single pass."""
    flagged_df = flag_threshold_anomalies(with_finite_amounts(events))
    counts_df = flagged_df.groupBy("region", "category").agg(
        F.count("*").alias("events_processed_total"),
        F.count_if("is_anomaly").alias("anomalies_total"),
    )
    category = F.when(F.col("metric") == "events_processed_total", F.col("category"))
    return (
        counts_df.unpivot(["region", "category"], None, "metric", "value")
        .groupBy("metric", "region", category.alias("category"))
        .agg(F.sum("value").cast("double").alias("value"))
    )


def compute_health_metrics(
    events: DataFrame, batch_log: DataFrame, offset_readings: DataFrame
) -> DataFrame:
    """Return one row per metric and label set. Labels that do not apply to a metric are null."""
    buckets_df = latency_histogram(batch_log, by=())
    latency_totals_df = buckets_df.filter(F.col("le") == "+Inf").drop("le")
    topic_lag_df = topic_lag(compute_partition_lag(offset_readings)).filter(
        F.col("partition_count") > 0
    )
    series_dfs = [
        _to_metric_series(
            buckets_df, "processing_latency_seconds_bucket", "bucket_count"
        ),
        _to_metric_series(
            latency_totals_df, "processing_latency_seconds_sum", "latency_sum"
        ),
        _to_metric_series(
            latency_totals_df, "processing_latency_seconds_count", "latency_count"
        ),
        _to_metric_series(topic_lag_df, "consumer_lag_messages", "lag_messages"),
        _to_metric_series(
            count_current_active_users(events), "active_users_total", "active_users"
        ),
    ]
    combined_df = reduce(DataFrame.unionByName, series_dfs)
    return combined_df.unionByName(_compute_counters(events), allowMissingColumns=True)


def _format_label_pair(label: str) -> Column:
    partially_escaped = F.regexp_replace(label, r'(["\\])', r"\\$1")
    escaped = F.replace(partially_escaped, F.lit("\n"), F.lit(r"\n"))
    return F.concat(F.lit(f'{label}="'), escaped, F.lit('"'))


def format_exposition_lines(series: DataFrame, prefix: str = "pipeline_") -> DataFrame:
    """Return each ``series`` with its ``value`` and its ``line`` in the Prometheus text format.

    Prometheus treats empty and missing labels as equal, so series differing only in that are summed.
    """
    label_pairs = F.concat_ws(
        ",",
        *[
            F.when(F.col(label) != "", _format_label_pair(label))
            for label in METRIC_LABELS
        ],
    )
    label_set = F.when(label_pairs != "", F.concat(F.lit("{"), label_pairs, F.lit("}")))
    series_name = F.concat_ws("", F.lit(prefix), "metric", label_set)
    totals_df = series.groupBy("metric", "le", series_name.alias("series")).agg(
        F.sum("value").alias("value")
    )
    return totals_df.withColumn("line", F.concat_ws(" ", "series", "value"))


def build_exposition(series: DataFrame, prefix: str = "pipeline_") -> DataFrame:
    """Build the full Prometheus exposition, one row per ``line`` with a 1-based ``position``.

    Each metric family starts with its HELP and TYPE lines, then its samples, with buckets ascending.
    """
    family = F.regexp_replace("metric", "_(bucket|sum|count)$", "").alias("family")
    upper_bound = F.col("le").try_cast("double").alias("bound")
    samples_df = format_exposition_lines(series, prefix).select(
        family, "metric", upper_bound, "line"
    )
    header_structs = [
        F.struct(F.lit(name).alias("family"), F.lit(line).alias("line"))
        for name, (metric_type, help_text) in METRIC_FAMILIES.items()
        for line in (
            f"# HELP {prefix}{name} {help_text}",
            f"# TYPE {prefix}{name} {metric_type}",
        )
    ]
    headers_df = series.sparkSession.range(1).select(F.inline(F.array(*header_structs)))
    lines_df = samples_df.unionByName(headers_df, allowMissingColumns=True)
    return add_row_numbers(lines_df, ["family", "metric", "bound", "line"]).select(
        "position", "line"
    )
