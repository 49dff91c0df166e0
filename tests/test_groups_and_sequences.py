"""Test that operators that split skewed keys match a naive per-key computation."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cupel.operators import groups, sequences
from tests.builders import NOON, collect_dicts, collect_sorted_rows


@pytest.fixture(scope="module")
def histories():
    """Return (timestamp, flag) pairs per key, at distinct times from minutes to hours apart."""
    rng = random.Random(1)
    return {
        key: [
            (NOON + timedelta(minutes=minute), rng.random() < flag_probability)
            for minute in sorted(rng.sample(range(1200), rng.choice([1, 15, 200])))
        ]
        for key, flag_probability in enumerate([0.0, 1.0, *[0.5, 0.9, 0.98] * 6])
    }


@pytest.fixture(scope="module")
def history_rows(spark, histories):
    rows = [(key, *event) for key, events in histories.items() for event in events]
    return spark.createDataFrame(rows, "key int, time timestamp, flag boolean")


def test_finds_previous_row_across_hour_boundaries(histories, history_rows):
    lagged_df = sequences.with_previous_row(history_rows, "key", "time", ["flag"])
    actual = defaultdict(list)
    for row in collect_dicts(lagged_df.orderBy("time")):
        actual[row["key"]].append(row["previous"] and tuple(row["previous"].values()))
    assert actual == {key: [None, *events[:-1]] for key, events in histories.items()}


def test_merges_streaks_across_hour_boundaries(histories, history_rows):
    def compute_expected_streak(events):
        runs = groupby(flag for _, flag in events)
        return max((len(list(run)) for flag, run in runs if flag), default=0)

    streaks_df = sequences.compute_longest_streak(
        history_rows, "key", "time", F.col("flag")
    )
    assert dict(collect_sorted_rows(streaks_df)) == {
        key: compute_expected_streak(events) for key, events in histories.items()
    }


def test_dyadic_blocks_cover_ranges_without_gaps_or_overlap(spark):
    ranges = [(start, end) for start in range(-20, 40) for end in range(start + 1, 41)]
    ranges_df = spark.createDataFrame(ranges, "start long, end long")
    blocks_df = ranges_df.withColumn(
        "blocks", sequences.blocks_covering(F.col("start"), F.col("end"))
    )
    for start, end, blocks in blocks_df.collect():
        steps = [
            step for level, n in blocks for step in range(n << level, (n + 1) << level)
        ]
        assert sorted(steps) == list(range(start, end))


@pytest.mark.parametrize("start", [-7, 0, 5_900_001])
def test_open_ended_range_covers_each_step_from_start_exactly_once(spark, start):
    steps_df = spark.createDataFrame(
        [(start + n,) for n in (-1, 0, 1, 10**8)], "step long"
    )
    range_blocks = sequences.blocks_covering(
        F.lit(start).cast("long"), F.lit(None).cast("long")
    )
    matching_blocks = F.array_intersect(
        range_blocks, sequences.blocks_containing(F.col("step"))
    )
    assert [row[0] for row in steps_df.select(F.size(matching_blocks)).collect()] == [
        0,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("stride", [1, -1, 1_000_003])
def test_group_aggregates_match_window_function_for_any_row_ids(spark, stride):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 50))
    df = spark.range(6000).select(
        skewed_key.alias("key"), (F.col("id") * stride).alias("row_id")
    )
    actual_df = groups.with_group_aggregates(
        df, ["key"], "row_id", F.sum("row_id").alias("total")
    )
    expected_df = df.withColumn(
        "total", F.sum("row_id").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_null_safe_anti_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None,), ("a",), ("b",)], "key string")
    right_df = left_df.filter(~F.col("key").eqNullSafe("b"))
    assert collect_sorted_rows(
        groups.null_safe_anti_join(left_df, right_df, ["key"])
    ) == [("b",)]
