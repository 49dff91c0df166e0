"""Tests for audits and engagement reports, using small inputs and hand-computed results."""

import math
from datetime import date, timedelta

from cupel.operators import audits, engagement
from cupel.operators.anomalies import compare_rules
from cupel.operators.constraints import find_monthly_append_violations
from cupel.sources.csv_files import parse_csv_lines
from tests.builders import (
    CSV_LINES_SCHEMA,
    NOON,
    parse_utc,
    events,
    collect_sorted_rows,
)

NEW_YEARS_DAY = date(2026, 1, 1)


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_delay_band_upper_bounds_are_inclusive(spark):
    delays = [-1, 0, 30, 31, 300, 86_400, 86_401]
    events_df = events(
        spark,
        *[{"arrived_at": seconds_after_noon(delay)} for delay in delays],
        {"timestamp": None},
    )
    bands_df = audits.summarize_late_arrivals(events_df)
    assert collect_sorted_rows(
        bands_df, "band", "events", "after_midnight", "max_delay_s"
    ) == [
        ("early", 1, 0, -1),
        ("later", 1, 1, 86_401),
        ("within_1d", 1, 1, 86_400),
        ("within_30s", 2, 0, 30),
        ("within_5m", 2, 0, 300),
    ]


def test_reconciliation_accounts_for_rows_dropped_between_paths(spark):
    duplicate = {"id": "t1", "amount": 20.0}
    refund = {"event_type": "refund", "amount": 5.0}
    events_df = events(
        spark, {}, duplicate, refund, {"amount": -1.0}, {"id": None, "amount": math.nan}
    )
    assert collect_sorted_rows(audits.reconcile_paths(events_df)) == [
        (NEW_YEARS_DAY, 5, 34, 1, 2, 15, 1, 10)
    ]


def test_compare_rules_sums_amounts_where_rules_disagree(spark):
    rows = [(3000.0, False), (3001.0, False), (9000.0, True), (2000.0, True)]
    schema = "region string, category string, amount double, is_anomaly boolean"
    silver_df = spark.createDataFrame([("east", None, *row) for row in rows], schema)
    assert collect_sorted_rows(compare_rules(silver_df)) == [
        ("east", None, 4, 1, 1, 1, 5001)
    ]


def test_single_mismatched_value_widens_inferred_type(spark):
    lines = [
        "header",
        "007,ann,,east,1,click,2026-01-01T00:00:00",
        "8,9,,east,1.5,click,",
    ]
    lines_df = spark.createDataFrame(
        [(1, n, NOON, line) for n, line in enumerate(lines, 1)], CSV_LINES_SCHEMA
    )
    inferred_df = audits.infer_column_types(parse_csv_lines(lines_df), "file_id")
    types = dict(collect_sorted_rows(inferred_df, "column_name", "inferred_type"))
    assert [types[name] for name in ("id", "user_id", "amount", "timestamp")] == [
        "bigint",
        "string",
        "double",
        "timestamp",
    ]


def test_key_in_two_monthly_appends_is_reported_as_duplicate(spark):
    late_event = {"arrived_at": parse_utc("2026-02-01")}
    null_user_event = {"user_id": None, "amount": 1e14}
    violations_df = find_monthly_append_violations(
        events(spark, {}, late_event, null_user_event)
    )
    assert collect_sorted_rows(
        violations_df, "target", "user_id", "rule", "candidates"
    ) == [
        ("daily_events", None, "duplicate_key", 2),
        ("user_profiles", "ann", "duplicate_key", 2),
        ("user_profiles", None, "null_key", 1),
        ("user_profiles", None, "out_of_range", 1),
    ]


def test_cohort_retention_reports_only_active_weeks(spark):
    sunday_event = {"user_id": "bob", "timestamp": parse_utc("2026-01-04 23:59")}
    return_time = parse_utc("2026-01-12")
    events_df = events(
        spark,
        {},
        sunday_event,
        {"timestamp": return_time, "amount": 30.0},
        {"timestamp": None},
    )
    assert collect_sorted_rows(engagement.compute_cohort_retention(events_df)) == [
        (date(2025, 12, 29), 0, 2, 2, 100, 20, 10),
        (date(2025, 12, 29), 2, 2, 1, 50, 30, 25),
    ]


def test_session_ends_only_when_gap_exceeds_five_minutes(spark):
    steps = [
        (0, "click"),
        (300, "refund"),
        (600, "purchase"),
        (901, "click"),
        (901, "purchase"),
    ]
    events_df = events(
        spark,
        *[
            {"timestamp": seconds_after_noon(seconds), "event_type": event_type}
            for seconds, event_type in steps
        ],
    )
    assert collect_sorted_rows(engagement.sessionize_events(events_df)) == [
        ("ann", seconds_after_noon(0), seconds_after_noon(600), 3, 1, 1, 10, True),
        ("ann", seconds_after_noon(901), seconds_after_noon(901), 2, 1, 1, 10, False),
    ]
