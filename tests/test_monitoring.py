"""Tests for health metrics at bucket and window boundaries."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cupel.operators import alarms, batches, health, lag, traffic
from cupel.plans.metrics_file import write_metrics_file
from cupel.queries import monitoring
from cupel.streaming import progress
from tests.builders import (
    BATCH_LOG_SCHEMA,
    NOON,
    OFFSET_READINGS_SCHEMA,
    TASK_REPORTS_SCHEMA,
    column,
    events,
    collect_dicts,
    collect_sorted_rows,
)


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_latency_buckets_include_upper_bound_and_skip_invalid_values(spark):
    latencies = [0.1, 0.2, 0.5, 2.5, 11.0, None, math.nan, math.inf, -0.25]
    log_df = spark.createDataFrame(
        [(0, "job", 0, 0, NOON, 0, s) for s in latencies], BATCH_LOG_SCHEMA
    )
    histogram_df = batches.latency_histogram(log_df)
    assert column(histogram_df, "le") == [
        "0.1",
        "0.5",
        "1.0",
        "2.0",
        "5.0",
        "10.0",
        "+Inf",
    ]
    assert column(histogram_df, "bucket_count") == [1, 3, 3, 3, 4, 4, 5]
    assert column(batches.latency_quantiles(log_df), "latency_s") == pytest.approx(
        [0.4, 10, 10]
    )


def test_replay_audit_orders_attempts_by_start_time_then_log_id(spark):
    attempts = [
        (1, 3, seconds_after_noon(9), 1),
        (2, 3, NOON, 10),
        (3, 3, NOON, 100),
        (4, 6, NOON, None),
    ]
    rows = [
        (log_id, "job", 0, batch_id, started_at, row_count, 1.0)
        for log_id, batch_id, started_at, row_count in attempts
    ]
    audit_df = batches.audit_replays(spark.createDataFrame(rows, BATCH_LOG_SCHEMA))
    assert collect_sorted_rows(
        audit_df, "replayed_batches", "replayed_rows", "missing_batches"
    ) == [(1, 101, 2)]


def test_tumbling_window_includes_start_and_excludes_end(spark):
    events_df = events(
        spark,
        *[
            {"timestamp": seconds_after_noon(seconds)}
            for seconds in (0, 299.999999, 300)
        ],
    )
    assert collect_sorted_rows(traffic.count_active_users(events_df)) == [
        (seconds_after_noon(0), seconds_after_noon(300), 1, 2),
        (seconds_after_noon(300), seconds_after_noon(600), 1, 1),
    ]


@pytest.mark.parametrize("seconds, every", [(300, 15), (60, 60), (90, 30)])
def test_sliding_active_users_match_brute_force_count(spark, seconds, every):
    rng = random.Random(seconds)
    user_events = [
        (f"user{rng.randrange(6)}", rng.randrange(0, 3000, 5)) for _ in range(80)
    ]
    expected = defaultdict(set)
    for user, event_time in user_events:
        for scrape_time in range(0, 3600, every):
            if scrape_time - seconds <= event_time < scrape_time:
                expected[seconds_after_noon(scrape_time)].add(user)
    events_df = events(
        spark,
        *[
            {"user_id": user, "timestamp": seconds_after_noon(event_time)}
            for user, event_time in user_events
        ],
    )
    gauge_df = traffic.count_active_users_sliding(events_df, seconds, every)
    assert dict(collect_sorted_rows(gauge_df)) == {
        scrape_time: len(users) for scrape_time, users in expected.items()
    }


def test_sliding_window_must_be_multiple_of_scrape_interval(spark):
    with pytest.raises(ValueError, match="whole number"):
        traffic.count_active_users_sliding(events(spark), seconds=100, every=15)


def test_lag_series_forward_fills_last_complete_reading_per_partition(spark):
    readings = [
        (1, seconds_after_noon(0), "t", 0, 0, 7),
        (2, seconds_after_noon(0), "t", 1, 0, 100),
        (3, seconds_after_noon(0), "t", 1, 0, 2),
        (4, seconds_after_noon(9000), "t", 1, 9, 5),
        (5, seconds_after_noon(9999), "t", 0, None, 50),
    ]
    series_df = lag.compute_lag_series(
        spark.createDataFrame(readings, OFFSET_READINGS_SCHEMA)
    )
    assert collect_sorted_rows(series_df) == [
        ("t", seconds_after_noon(300), 2, 9, 7),
        ("t", seconds_after_noon(9300), 2, 7, 7),
    ]


def test_offset_log_includes_only_kafka_sources(spark):
    # Synthetic report in Spark's streaming progress format.
    kafka_source = {
        "endOffset": {"t": {"0": 5, "1": 7}},
        "latestOffset": {"t": {"0": 9, "1": 7}},
    }
    file_source = {"endOffset": {"logOffset": 3}, "latestOffset": None}
    report = {
        "batchId": 4,
        "timestamp": "2026-01-01T12:00:00.000Z",
        "sources": [file_source, kafka_source],
    }
    readings_df = progress.offset_log(
        progress.parse_progress(spark, [json.dumps(report)])
    )
    assert (
        readings_df.dtypes == spark.createDataFrame([], OFFSET_READINGS_SCHEMA).dtypes
    )
    assert collect_sorted_rows(
        lag.topic_lag(lag.compute_partition_lag(readings_df))
    ) == [("t", 2, 4, NOON, NOON)]


def test_alarm_incidents_split_on_gaps_and_ignore_duplicate_reports(spark):
    failures = [(1, 0, 2), (1, 0, 2), (2, 300, 1), (3, 900, 4), (4, 1200, None)]
    rows = [
        (report_id, "job", seconds_after_noon(seconds), 0, failed)
        for report_id, seconds, failed in failures
    ]
    periods_df = alarms.evaluate_failure_alarm(
        alarms.deduplicate_reports(spark.createDataFrame(rows, TASK_REPORTS_SCHEMA))
    )
    assert collect_sorted_rows(alarms.group_alarm_incidents(periods_df)) == [
        ("job", seconds_after_noon(0), seconds_after_noon(600), 2, 3, 2),
        ("job", seconds_after_noon(900), seconds_after_noon(1200), 1, 4, 4),
    ]


def test_exposition_escapes_labels_and_merges_empty_and_null_labels(spark):
    rows = [('a"b\\c\nd', "food", 1.0), ("", None, 2.0), (None, None, 3.0)]
    metrics_df = spark.createDataFrame(
        [("total", *row, None, None) for row in rows],
        "metric string, region string, category string, value double, topic string, le string",
    )
    assert sorted(column(health.format_exposition_lines(metrics_df), "line")) == [
        "pipeline_total 5.0",
        r'pipeline_total{region="a\"b\\c\nd",category="food"} 1.0',
    ]


def test_parsed_exposition_matches_metrics_table(spark, sample_dir):
    expected, actual = Counter(), {}
    for row in collect_dicts(monitoring.health_metrics(spark, sample_dir)):
        labels = tuple((name, row[name]) for name in health.METRIC_LABELS if row[name])
        expected[f"pipeline_{row['metric']}", labels] += row["value"]
    samples_df = monitoring.metrics_exposition(spark, sample_dir).filter(
        "line NOT LIKE '#%'"
    )
    for line in column(samples_df, "line"):
        name, labels, value = re.fullmatch(r"(\w+)(.*) (\S+)", line).groups()
        actual[name, tuple(re.findall(r'(\w+)="([^"]*)"', labels))] = float(value)
    assert actual == pytest.approx(dict(expected))


def test_metrics_file_declares_each_family_before_its_samples(
    spark, sample_dir, tmp_path
):
    metrics_df = monitoring.health_metrics(spark, sample_dir)
    for _ in range(2):
        write_metrics_file(metrics_df, str(tmp_path))
    [metrics_path] = tmp_path.glob("*.prom")
    families = [
        section.splitlines()
        for section in metrics_path.read_text().split("# HELP ")[1:]
    ]
    assert len(families) == len(health.METRIC_FAMILIES)
    for help_line, type_line, *samples in families:
        name = help_line.split()[0]
        assert re.fullmatch(f"# TYPE {name} (counter|gauge|histogram)", type_line)
        assert samples and all(sample.startswith(name) for sample in samples)
    bounds = re.findall(r'le="(.*?)"', metrics_path.read_text())
    assert bounds == ["0.1", "0.5", "1.0", "2.0", "5.0", "10.0", "+Inf"]


def test_throughput_excludes_batches_with_null_row_count_or_latency(spark):
    attempts = [
        (0, 100, 30.0),
        (10, 20, 30.5),
        (20, 0, 19.5),
        (3599, 7, None),
        (3600, None, 2.0),
    ]
    log_rows = [
        (n, "job", 0, n, seconds_after_noon(start), *rest)
        for n, (start, *rest) in enumerate(attempts)
    ]
    assert collect_sorted_rows(
        batches.hourly_throughput(spark.createDataFrame(log_rows, BATCH_LOG_SCHEMA))
    ) == [
        ("job", seconds_after_noon(0), 4, 1, 127, 1, 30.5, 1.5),
        ("job", seconds_after_noon(3600), 1, 0, 0, 0, 2.0, None),
    ]


def test_current_active_users_use_five_minute_window_ending_at_last_arrival(spark):
    seconds_by_user = {
        "too_early": -300,
        "ann": -299,
        "bob": 0,
        "fast_clock": 1,
        None: 0,
    }
    rows = [
        {"user_id": user, "timestamp": seconds_after_noon(seconds)}
        for user, seconds in seconds_by_user.items()
    ]
    assert collect_sorted_rows(
        traffic.count_current_active_users(events(spark, *rows, {}))
    ) == [(2,)]
