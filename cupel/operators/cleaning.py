"""Deduplicate and validate raw transactions, and report the rejected rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import finite_or_null, is_finite, parse_number
from cupel.functions.times import timestamp_literal, parse_timestamp, utc_date
from cupel.operators.groups import Ordering, dedupe_by_key, with_group_aggregates
from cupel.schemas import ARRIVAL_ORDER_KEYS, TRANSACTION_FIELDS


def with_audit_timestamp(
    df: DataFrame, column_name: str, audit_time: datetime | None = None
) -> DataFrame:
    """Add a constant audit timestamp column, defaulting to the current time."""
    return df.withColumn(column_name, timestamp_literal(audit_time))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp``. Late events keep their event-time date."""
    return events.withColumn("event_date", utc_date("timestamp"))


def cast_records(records: DataFrame) -> DataFrame:
    """Parse ``amount`` and ``timestamp`` from strings. Unparseable values become null."""
    return records.withColumns(
        {
            "amount": parse_number(F.col("amount")),
            "timestamp": parse_timestamp(F.col("timestamp")),
        }
    )


def with_finite_amounts(events: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null so that uncleaned events can be aggregated."""
    return events.withColumn("amount", finite_or_null(F.col("amount")))


def is_valid_transaction() -> Column:
    """Return a predicate for rows with a user id and a finite, positive amount. Never null."""
    amount = F.col("amount")
    return F.col("user_id").isNotNull() & is_finite(amount) & (amount > 0)


def get_arrival_order_columns(events: DataFrame) -> tuple[str, ...]:
    """Return the columns that define arrival order: sequence, broker position or file position."""
    for order_columns in ARRIVAL_ORDER_KEYS:
        if set(order_columns) <= set(events.columns):
            return order_columns
    raise ValueError(
        f"Events need one of these sets of columns to order them: {ARRIVAL_ORDER_KEYS}"
    )


def deduplicate_events(
    events: DataFrame, order_by: Ordering | None = None
) -> DataFrame:
    """Keep the first row for each non-null id, valid or not. Defaults to arrival order."""
    non_null_id_df = events.filter(F.col("id").isNotNull())
    return dedupe_by_key(
        non_null_id_df, ["id"], order_by or get_arrival_order_columns(events)
    )


def clean_transactions(
    events: DataFrame, order_by: Ordering | None = None
) -> DataFrame:
    """Deduplicate by id, drop invalid rows and add ``event_date``.

    Deduplication runs before validation, so a later duplicate never replaces an invalid first row.
    Rows with a missing timestamp or label are kept.
    """
    return with_event_date(
        deduplicate_events(events, order_by).filter(is_valid_transaction())
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Deduplicate, cast and validate transactions read from CSV files as strings.

    Files have no arrival order, so deduplication keeps the record whose fields sort first. Records
    with a null timestamp are dropped; those with an unparseable one are kept with it set to null.
    """
    sort_columns = [
        F.col(name).asc_nulls_last() for name in TRANSACTION_FIELDS if name != "id"
    ]
    deduped_df = deduplicate_events(records.select(*TRANSACTION_FIELDS), sort_columns)
    typed_df = cast_records(deduped_df.filter(F.col("timestamp").isNotNull()))
    return with_event_date(typed_df.filter(is_valid_transaction()))


def get_rejected_transactions(events: DataFrame) -> DataFrame:
    """Return the full rows that ``clean_transactions`` drops, with the first matching ``reason``.

    Requires a ``seq`` column. For a ``duplicate``, ``first_seq`` identifies the first occurrence.
    """
    seq, amount = F.col("seq"), F.col("amount")
    first_seq_df = with_group_aggregates(
        events, ["id"], "seq", F.min(seq).alias("first_seq"), min_rows=2
    )
    is_duplicate = seq > F.col("first_seq")
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(is_duplicate, "duplicate")
        .when(F.col("user_id").isNull(), "null_user")
        .when(~is_finite(amount), "bad_amount")
        .when(amount <= 0, "not_positive")
    )
    return first_seq_df.select(
        *events.columns,
        reason.alias("reason"),
        F.when(is_duplicate, F.col("first_seq")).alias("first_seq"),
    ).filter(F.col("reason").isNotNull())
