"""Tests for threshold and three-sigma anomaly detection."""

import statistics

import pytest

from cupel.operators import anomalies
from tests.builders import parse_utc, column, events, collect_dicts


def make_events_with_amounts(spark, amounts, **fields):
    return events(spark, *[{"amount": amount, **fields} for amount in amounts])


def test_threshold_is_exclusive_and_propagates_null(spark):
    flagged_df = anomalies.flag_threshold_anomalies(
        make_events_with_amounts(spark, [3000.0, 3000.01, None])
    )
    assert column(flagged_df, "is_anomaly") == [False, True, None]


@pytest.mark.parametrize(
    "values, flagged",
    [
        ([10.0] * 10 + [1000.0], [1000.0]),
        ([10.0] * 9 + [1000.0], []),
        ([1000.0] * 10 + [10.0], [10.0]),
        ([0.1] * 30, []),
        ([5.0], []),
    ],
)
def test_three_sigma_flag_is_two_sided_and_never_null(spark, values, flagged):
    result = anomalies.flag_sigma_anomalies(make_events_with_amounts(spark, values))
    assert column(result, "is_anomaly") == [value in flagged for value in values]


def test_later_data_causes_flag_drift(spark):
    first = [10.0] * 10 + [1000.0]
    second = [2000.0] * 5
    events_df = make_events_with_amounts(spark, first).union(
        make_events_with_amounts(spark, second, arrived_at=parse_utc("2026-01-09"))
    )
    first_run, last_run = collect_dicts(
        anomalies.measure_flag_drift(events_df).orderBy("run_date")
    )
    assert (
        first_run["flagged_then"],
        first_run["flagged_now"],
        first_run["flags_changed"],
    ) == (1, 0, 1)
    assert (last_run["seen_rows"], last_run["new_rows"], last_run["flags_changed"]) == (
        16,
        5,
        0,
    )


def test_nightly_stddev_is_numerically_stable_for_large_amounts(spark):
    first = [1e12 + 1, 1e12 + 2]
    second = [1e12 + 4, 1e12 + 9]
    events_df = make_events_with_amounts(spark, first).union(
        make_events_with_amounts(spark, second, arrived_at=parse_utc("2026-01-09"))
    )
    stddevs = column(
        anomalies.measure_flag_drift(events_df).orderBy("run_date"), "amount_stddev"
    )
    assert stddevs == pytest.approx(
        [statistics.stdev(first), statistics.stdev(first + second)]
    )
