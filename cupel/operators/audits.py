"""Audits of raw transactions: duplicates, late arrivals, reconciliation and CSV schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import DECIMAL_NUMBER, sum_or_zero
from cupel.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_timestamp,
    utc_date,
    week_start,
)
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.cleaning import (
    deduplicate_events,
    is_valid_transaction,
    with_event_date,
    with_finite_amounts,
)
from cupel.operators.revenue import is_reported_purchase
from cupel.schemas import TRANSACTION_FIELDS

# Inclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {"within_30s": 30, "within_5m": 5 * MINUTE, "within_1d": DAY}


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return each id delivered more than once, with its number of copies and distinct versions.

    ``valid_copy_lost`` marks ids that cleaning drops because the first copy is invalid, even though
    a valid one arrived later.
    """
    versions = (
        events.filter(F.col("id").isNotNull())
        .groupBy(*TRANSACTION_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.min("seq").alias("first_seq"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )
    is_valid = is_valid_transaction()
    id_stats = versions.groupBy("id").agg(
        F.sum("rows").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_arrived").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"),
        sum_or_zero(F.when(is_valid, F.col("rows"))).alias("valid_copies"),
        (F.bool_or(is_valid) & ~F.min_by(is_valid, "first_seq")).alias(
            "valid_copy_lost"
        ),
    )
    return id_stats.filter(F.col("copies") > 1)


def summarize_late_arrivals(events: DataFrame) -> DataFrame:
    """Return the event count, maximum delay and last arrival per event date and delay band."""
    delay_seconds = micros_between("timestamp", "arrived_at") / MICROS_PER_SECOND
    band = F.coalesce(
        F.when(delay_seconds < 0, "early"),
        *[
            F.when(delay_seconds <= max_delay, name)
            for name, max_delay in DELAY_BANDS.items()
        ],
        F.lit("later"),
    )
    dated_events = with_event_date(events.filter(F.col("timestamp").isNotNull()))
    return dated_events.groupBy("event_date", band.alias("band")).agg(
        F.count("*").alias("events"),
        F.count_if(utc_date("arrived_at") > F.col("event_date")).alias(
            "after_midnight"
        ),
        F.max(delay_seconds).alias("max_delay_s"),
        F.max("arrived_at").alias("last_arrived"),
    )


def reconcile_paths(events: DataFrame) -> DataFrame:
    """Reconcile counts and revenue across the raw stream, silver and purchases, per event date."""
    dated_events = with_event_date(with_finite_amounts(events))
    amount = F.col("amount")
    raw_totals = dated_events.groupBy("event_date").agg(
        F.count("*").alias("stream_events"),
        F.sum(amount).alias("stream_revenue"),
        F.count("id").alias("with_id"),
    )
    is_valid = is_valid_transaction()
    is_purchase = is_valid & is_reported_purchase()
    clean_totals = (
        deduplicate_events(dated_events)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("first_copies"),
            F.count_if(is_valid).alias("clean_events"),
            F.sum(F.when(is_valid, amount)).alias("clean_revenue"),
            F.count_if(is_purchase).alias("purchase_events"),
            F.sum(F.when(is_purchase, amount)).alias("purchase_revenue"),
        )
    )

    def sum_metrics(prefix: str) -> list[Column]:
        return [
            sum_or_zero(name).alias(name)
            for name in (f"{prefix}_events", f"{prefix}_revenue")
        ]

    duplicate_count = (sum_or_zero("with_id") - sum_or_zero("first_copies")).alias(
        "duplicate_events"
    )
    return (
        raw_totals.unionByName(clean_totals, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *sum_metrics("stream"),
            duplicate_count,
            *sum_metrics("clean"),
            *sum_metrics("purchase"),
        )
    )


def audit_offset_coverage(event_table: DataFrame) -> DataFrame:
    """Summarize the messages in the streamed event table per topic partition and event date.

    No message was written twice if ``row_count`` equals ``distinct_offsets`` in every row.
    """
    return event_table.groupBy("partition_id", "event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.count_if("is_anomaly").alias("anomalies"),
    )


def profile_date_partitions(events: DataFrame, file_layout: DataFrame) -> DataFrame:
    """Profile each date partition of a raw event table and join it with the file layout report.

    ``arrival_weeks`` explains fragmentation: it counts the distinct weeks in which rows arrived.
    """
    arrival_weeks = F.collect_set(week_start(utc_date("arrived_at")))
    flagged = flag_threshold_anomalies(with_finite_amounts(events))
    daily_stats = flagged.groupBy(F.col("event_date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.size(arrival_weeks).cast("long").alias("arrival_weeks"),
    )
    joined = daily_stats.join(file_layout, F.col("day").eqNullSafe(F.col("event_date")))
    return joined.select("event_date", *joined.drop("day", "event_date").columns)


def _infer_value_type(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\r\f\v"))
    return (
        F.when(text.isNull(), "null")
        .when(trimmed.rlike(r"^[+-]?\d{1,18}\z"), "integer")
        .when(trimmed.rlike(rf"^({DECIMAL_NUMBER}|NaN|-?Infinity)\z"), "decimal")
        .when(parse_timestamp(trimmed).isNotNull(), "timestamp")
        .otherwise("other")
    )


def infer_column_types(
    records: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Count value types per file and column of text records, and infer a type that fits them all."""
    values = records.unpivot(
        file_column, list(TRANSACTION_FIELDS), "column_name", "text"
    )
    value_types = values.select(
        file_column, "column_name", _infer_value_type(F.col("text")).alias("kind")
    )
    type_counts = value_types.groupBy(file_column, "column_name").agg(
        *[
            F.count_if(F.col("kind") == value_type).alias(f"{value_type}_count")
            for value_type in ("null", "integer", "decimal", "timestamp", "other")
        ]
    )
    numeric_count = F.col("integer_count") + F.col("decimal_count")
    non_null_count = numeric_count + F.col("timestamp_count") + F.col("other_count")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("integer_count") == non_null_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .when(F.col("timestamp_count") == non_null_count, "timestamp")
        .otherwise("string")
    )
    return type_counts.withColumn("inferred_type", inferred_type)
