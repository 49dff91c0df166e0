"""Tests for deduplication, validation, rejected-row reporting and event table audits."""

import math

import pytest

from cupel.operators import audits, cleaning
from cupel.schemas import TRANSACTION_RECORD_SCHEMA
from tests.builders import parse_utc, events, collect_sorted_rows


def test_cleaning_requires_id_user_and_finite_positive_amount(spark):
    amounts = [
        {"amount": amount} for amount in (0.01, 0.0, -1.0, math.nan, math.inf, None)
    ]
    raw_df = events(spark, *amounts, {"id": None}, {"user_id": None})
    assert collect_sorted_rows(cleaning.clean_transactions(raw_df), "amount") == [
        (0.01,)
    ]


def test_cleaning_keeps_rows_with_null_timestamp_and_dimensions(spark):
    raw_df = events(
        spark, {"timestamp": None, "region": None, "category": None, "event_type": None}
    )
    assert collect_sorted_rows(
        cleaning.clean_transactions(raw_df), "id", "event_date"
    ) == [("t1", None)]


def test_valid_duplicate_is_dropped_when_first_record_is_invalid(spark):
    raw_df = events(spark, {"id": "a", "seq": 9}, {"id": "a", "seq": 2, "amount": -5.0})
    assert cleaning.clean_transactions(raw_df).isEmpty()
    assert collect_sorted_rows(
        audits.find_duplicate_ids(raw_df), "copies", "valid_copy_lost"
    ) == [(2, True)]


def test_deduplication_requires_ordering_column(spark):
    with pytest.raises(ValueError, match="to order them"):
        cleaning.clean_transactions(events(spark).drop("seq"))


def test_every_row_is_valid_or_rejected_for_first_failed_check(spark):
    raw_df = events(
        spark,
        {"id": "a"},
        {"id": "a", "user_id": None},
        {"id": None, "amount": None},
        {"id": None},
        {"user_id": None, "amount": None},
        {"amount": math.nan},
        {"amount": 0.0},
    )
    assert collect_sorted_rows(cleaning.clean_transactions(raw_df), "seq") == [(1,)]
    assert collect_sorted_rows(
        cleaning.get_rejected_transactions(raw_df), "seq", "reason", "first_seq"
    ) == [
        (2, "duplicate", 1),
        (3, "null_id", None),
        (4, "null_id", None),
        (5, "null_user", None),
        (6, "bad_amount", None),
        (7, "not_positive", None),
    ]


def test_version_count_deduplicates_nulls_nans_and_signed_zeros(spark):
    amounts = (math.nan, math.nan, 0.0, -0.0, None, None)
    raw_df = events(spark, *[{"id": "a", "amount": amount} for amount in amounts])
    assert collect_sorted_rows(
        audits.find_duplicate_ids(raw_df), "copies", "versions"
    ) == [(6, 3)]


def test_offset_coverage_detects_duplicate_offsets(spark):
    rows = [(0, None, offset, offset == 9) for offset in (4, 4, 9)]
    schema = "partition_id long, event_date date, msg_offset long, is_anomaly boolean"
    coverage_df = audits.audit_offset_coverage(spark.createDataFrame(rows, schema))
    assert collect_sorted_rows(coverage_df) == [(0, None, 3, 2, 4, 9, 1)]


def test_partition_profile_starts_weeks_on_monday_and_counts_only_finite_anomalies(
    spark,
):
    sunday_event = {
        "timestamp": None,
        "arrived_at": parse_utc("2026-01-04 23:59"),
        "amount": math.inf,
    }
    monday_event = {
        "timestamp": None,
        "arrived_at": parse_utc("2026-01-05"),
        "amount": 3001.0,
        "id": None,
    }
    file_counts_df = spark.createDataFrame([(None, 5)], "event_date date, files long")
    profile_df = audits.profile_date_partitions(
        cleaning.with_event_date(events(spark, sunday_event, monday_event)),
        file_counts_df,
    )
    assert collect_sorted_rows(profile_df) == [(None, 2, 1, 1, 2, 5)]


def test_csv_cleaning_deduplicates_lexicographically_and_requires_raw_timestamp(spark):
    records = [
        ("a", "ann", None, None, "9", None, "2026-01-01T00:00:00"),
        ("a", "ann", None, None, "10", None, "unreadable"),
        ("a", None, None, None, "1", None, "2026-01-01T00:00:00"),
        ("b", "bob", None, None, "5", None, None),
    ]
    clean_df = cleaning.clean_records(
        spark.createDataFrame(records, TRANSACTION_RECORD_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "id", "amount", "event_date") == [
        ("a", 10.0, None)
    ]
