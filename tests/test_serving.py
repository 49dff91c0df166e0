"""Tests for serving table constraints, full loads and upserts."""

import uuid
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from cupel.operators.constraints import (
    DAILY_EVENTS,
    USER_PROFILES,
    conform_to_serving_schema,
    count_constraint_violations,
)
from cupel.operators.revenue import aggregate_daily, aggregate_daily_purchases
from cupel.plans import upserts
from cupel.plans.gold import write_gold
from cupel.plans.serving_load import (
    read_dashboard,
    load_daily,
    load_serving,
    refresh_dashboard,
)
from cupel.plans.upserts import Load
from cupel.queries.serving import serving_load_daily
from cupel.sources.serving import CatalogTarget, JdbcTarget
from cupel.sources.tables import Table
from tests.builders import NOON, parse_utc, column, events, collect_sorted_rows, silver

JANUARY = parse_utc("2026-01-02")
FEBRUARY = parse_utc("2026-02-01")
USER_VALUES_SCHEMA = "user_id string, lifetime_value double"


@pytest.fixture
def target(spark, tmp_path):
    return CatalogTarget(
        spark, f"serving_{uuid.uuid4().hex}", str(tmp_path / "it's served")
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    gold_df = spark.createDataFrame(
        [("ann", None, 1.00005)], f"{USER_VALUES_SCHEMA}, avg_order double"
    )
    assert collect_sorted_rows(
        conform_to_serving_schema(gold_df, USER_PROFILES, NOON)
    ) == [("ann", 0, None, Decimal("1.0001"), None, False, NOON)]


def test_constraints_at_boundary_values(spark):
    rows = [
        ("é" * 64, 1e16 - 2),
        ("x" * 65, 1.0),
        ("big", -1e16),
        ("twice", 1.0),
        ("twice", None),
    ]
    gold_df = spark.createDataFrame([*rows, *[(None, 1.0)] * 2], USER_VALUES_SCHEMA)
    assert collect_sorted_rows(
        count_constraint_violations(gold_df, USER_PROFILES).drop("target")
    ) == [
        ("big", "out_of_range", 1),
        ("twice", "duplicate_key", 2),
        ("x" * 65, "too_long", 1),
        (None, "null_key", 2),
    ]


def test_full_load_overwrites_table_and_quarantines_invalid_rows(
    spark, target, tmp_path
):
    def load(*rows):
        gold_df = aggregate_daily(silver(spark, *rows), exact=True)
        return load_serving(gold_df, DAILY_EVENTS, target, str(tmp_path / "aside"))

    load({"region": "gone"})
    serving_df = load(
        {"region": ""}, {"region": "x" * 65, "category": None}, {"amount": 1e300}
    )
    assert collect_sorted_rows(serving_df, "region", "total_revenue") == [("", 10)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/daily_events")
    assert collect_sorted_rows(
        quarantined_df, "region", "broken_rules", "total_revenue", "overflow_total"
    ) == [
        ("east", ["out_of_range"], None, 1e300),
        ("x" * 65, ["null_key", "too_long"], 10, None),
    ]


def test_daily_load_rejects_purchases_only_gold(spark, target, tmp_path):
    write_gold(f"{tmp_path}/gold", daily=aggregate_daily_purchases(silver(spark, {})))
    with pytest.raises(ValueError, match="all event types"):
        load_daily(f"{tmp_path}/gold", target, f"{tmp_path}/aside")


def test_dashboard_keeps_first_duplicate_and_counts_all_event_types(
    spark, target, tmp_path
):
    duplicate = {"id": "t1", "amount": 99.0}
    refund = {"event_type": "refund", "amount": 2.005}
    dashboard_df = refresh_dashboard(
        silver(spark, {}, duplicate, refund), str(tmp_path), target
    )
    assert collect_sorted_rows(dashboard_df) == [
        ("east", 1, Decimal("12.01"), 2, Decimal("6.005"), 0)
    ]


def test_dashboard_ranks_regions_and_averages_daily_averages(spark, target, tmp_path):
    toy_rows = [{"category": "toys", "amount": 20.0}] * 3
    other_region_rows = [
        {"region": "west", "amount": 70.0},
        {"region": "z", "amount": 71.0},
    ]
    silver_df = silver(spark, {}, *toy_rows, *other_region_rows)
    load_serving(
        aggregate_daily(silver_df, exact=True),
        DAILY_EVENTS,
        target,
        str(tmp_path / "aside"),
    )
    assert column(read_dashboard(target), "region") == ["z", "east", "west"]
    assert column(read_dashboard(target), "avg_order") == [71, 15, 70]


def test_create_reregisters_table_dropped_from_catalog(spark, tmp_path):
    target = CatalogTarget(spark, f"serving_{uuid.uuid4().hex}")
    load_serving(
        aggregate_daily(silver(spark, {})), DAILY_EVENTS, target, str(tmp_path)
    )
    spark.sql(f"DROP TABLE {target.schema}.daily_events")
    target.create()
    assert column(read_dashboard(target), "region") == ["east"]


def test_reload_changes_only_loaded_at_and_preserves_earlier_result(spark, sample_dir):
    first_df, second_df = (serving_load_daily(spark, sample_dir) for _ in range(2))
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        spark.table("analytics.daily_events")
    )
    assert collect_sorted_rows(first_df.drop("loaded_at")) == collect_sorted_rows(
        second_df.drop("loaded_at")
    )
    [first_loaded_at], [second_loaded_at] = set(column(first_df, "loaded_at")), set(
        column(second_df, "loaded_at")
    )
    assert first_loaded_at < second_loaded_at
    assert "/warehouse/" in spark.catalog.getDatabase("analytics").locationUri


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="schema name"):
        CatalogTarget(spark, "a; DROP TABLE b").create()


def test_jdbc_target_runs_ddl_and_writes_only_valid_rows(spark, tmp_path):
    # Dummy URL; no connection is opened.
    jdbc_target = JdbcTarget(spark, "jdbc:postgresql://db.invalid/shop")
    with mock.patch.object(DataFrameReader, "load") as mock_load:
        jdbc_target.create()
    ddl = mock_load.call_args.kwargs["sessionInitStatement"]
    assert ddl.startswith("CREATE SCHEMA IF NOT EXISTS analytics;")
    assert "PRIMARY KEY (event_date, region, category)" in ddl
    assert "is_churned BOOLEAN DEFAULT FALSE" in ddl

    gold_df = aggregate_daily(silver(spark, {}, {"region": None}), exact=True)
    writes = []

    def record_write(writer, _url, name, mode, options):
        writes.append((name, mode, options["truncate"], column(writer._df, "region")))

    with (
        mock.patch.object(JdbcTarget, "create"),
        mock.patch.object(DataFrameReader, "jdbc"),
        mock.patch.object(DataFrameWriter, "jdbc", record_write),
    ):
        load_serving(gold_df, DAILY_EVENTS, jdbc_target, str(tmp_path))
    assert writes == [("analytics.daily_events", "overwrite", "true", ["east"])]


def test_jdbc_target_partitions_reads_and_updates_in_one_transaction(spark):
    # Dummy URL; no connection is opened.
    jdbc_target = JdbcTarget(
        spark, "jdbc:postgresql://db.invalid/shop", max_connections=4
    )
    empty_df = conform_to_serving_schema(spark.range(0), USER_PROFILES)
    with (
        mock.patch.object(DataFrameReader, "jdbc") as mock_read,
        mock.patch.object(DataFrameReader, "load") as mock_load,
        mock.patch.object(DataFrameWriter, "jdbc"),
    ):
        jdbc_target.read("user_profiles")
        jdbc_target.swap_rows(USER_PROFILES, empty_df, empty_df)
    assert len(set(mock_read.call_args.kwargs["predicates"])) == 4
    delete_sql, insert_sql = mock_load.call_args.kwargs["sessionInitStatement"].split(
        "; "
    )
    assert delete_sql.startswith(
        "DELETE FROM analytics.user_profiles WHERE (user_id) IN"
    )
    assert insert_sql.startswith("INSERT INTO analytics.user_profiles ")


def test_daily_upsert_counts_distinct_users_across_loads_and_quarantines_overflow(
    spark, target, tmp_path
):
    overflow_row = {"region": "huge", "timestamp": JANUARY}
    first_batch = Load(silver(spark, {}, {"region": "quiet"}, overflow_row), 1, JANUARY)
    second_batch = Load(
        silver(spark, {}, {"user_id": "bob"}, overflow_row | {"amount": 1e16}),
        2,
        FEBRUARY,
    )
    upserts.upsert_daily_events(first_batch, str(tmp_path), target)
    for batch in (second_batch, second_batch, first_batch):
        daily_df = upserts.upsert_daily_events(batch, str(tmp_path), target)
        assert collect_sorted_rows(
            read_dashboard(target), "region", "total_events"
        ) == [("east", 3), ("quiet", 1)]
        assert collect_sorted_rows(
            daily_df, "region", "total_events", "unique_users", "loaded_at"
        ) == [
            ("east", 3, 2, FEBRUARY),
            ("quiet", 1, 1, JANUARY),
        ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/set_aside/daily_events")
    assert collect_sorted_rows(quarantined_df, "region", "load_no") == [("huge", 2)]


def test_user_upsert_refreshes_churn_and_loads_quarantined_user_once_valid(
    spark, tmp_path
):
    churned_user = {"user_id": "gone", "timestamp": parse_utc("2025-06-01")}
    high_spender = {"user_id": "rich"}
    first_batch = Load(
        silver(
            spark, churned_user, {"user_id": "idle"}, high_spender | {"amount": 1e14}
        ),
        1,
        JANUARY,
    )
    second_batch = Load(
        silver(spark, high_spender | {"timestamp": parse_utc("2026-01-30")}),
        2,
        FEBRUARY,
    )
    profiles_df = upserts.upsert_user_profiles(first_batch, str(tmp_path))
    assert collect_sorted_rows(profiles_df, "user_id") == [("gone",), ("idle",)]
    for batch in (second_batch, second_batch, first_batch):
        profiles_df = upserts.upsert_user_profiles(batch, str(tmp_path))
        assert collect_sorted_rows(
            profiles_df, "user_id", "lifetime_value", "is_churned", "updated_at"
        ) == [
            ("gone", 10, True, JANUARY),
            ("idle", 10, True, FEBRUARY),
            ("rich", 10**14 + 10, False, FEBRUARY),
        ]


def test_small_user_upsert_is_append_only_and_view_deduplicates_users(spark, tmp_path):
    users = [{"user_id": f"u{n}"} for n in range(200)]
    upserts.upsert_user_profiles(Load(silver(spark, *users), 1, JANUARY), str(tmp_path))
    original_files = set((tmp_path / "user_profiles").rglob("*.parquet"))
    second_batch = Load(
        silver(spark, *users[:3], users[3] | {"amount": 1e300}),
        2,
        parse_utc("2026-01-03"),
    )
    upserts.upsert_user_profiles(
        second_batch, str(tmp_path), view="profiles_under_test"
    )
    assert original_files < set((tmp_path / "user_profiles").rglob("*.parquet"))
    assert spark.read.parquet(f"{tmp_path}/user_profiles/changes").count() == 204
    totals_df = spark.sql("SELECT count(*), sum(total_orders) FROM profiles_under_test")
    assert collect_sorted_rows(totals_df) == [(199, 202)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/set_aside/user_profiles")
    assert column(quarantined_df, "overflow_total") == [1e300]


def test_correction_rekeys_serving_rows_after_interrupted_merge(
    spark, target, tmp_path
):
    correction = {"id": "t1", "seq": 9, "user_id": "bob", "region": "west"}
    first_batch = Load(
        events(spark, {}, {"user_id": "cy", "region": "calm"}), 1, JANUARY
    )
    second_batch = Load(events(spark, correction), 2, FEBRUARY)
    upserts.merge_to_serving(first_batch, str(tmp_path), target)
    with (
        mock.patch.object(CatalogTarget, "create", side_effect=OSError),
        pytest.raises(OSError),
    ):
        upserts.merge_to_serving(second_batch, str(tmp_path), target)
    for batch in (
        second_batch,
        Load(second_batch.rows, 2, parse_utc("2026-03-01")),
        first_batch,
    ):
        upserts.merge_to_serving(batch, str(tmp_path), target)
        daily_df = target.read("daily_events")
        profiles_df = target.read("user_profiles")
        assert collect_sorted_rows(daily_df, "region", "loaded_at") == [
            ("calm", JANUARY),
            ("west", FEBRUARY),
        ]
        assert collect_sorted_rows(profiles_df, "user_id", "updated_at") == [
            ("bob", FEBRUARY),
            ("cy", JANUARY),
        ]


def test_merge_keeps_highest_seq_and_recovers_from_interrupted_partition_move(
    spark, tmp_path
):
    newer_row = {"id": "newer", "seq": 50, "timestamp": None}
    moved_row = {"id": "moved", "seq": 60, "timestamp": FEBRUARY, "region": None}
    first_batch = Load(
        events(spark, {"id": "moved"}, newer_row, {"id": None}), 1, JANUARY
    )
    second_batch = Load(events(spark, moved_row, {"id": "newer"}), 2, FEBRUARY)
    upserts.merge_transactions(first_batch, str(tmp_path))
    write_failure_patch = mock.patch.object(
        Table, "write_empty_partition", side_effect=OSError
    )
    with write_failure_patch, pytest.raises(OSError):
        upserts.merge_transactions(second_batch, str(tmp_path))
    for batch in (second_batch, first_batch):
        merged_df = upserts.merge_transactions(batch, str(tmp_path))
        assert collect_sorted_rows(
            merged_df, "id", "seq", "region", "event_date", "first_load", "last_load"
        ) == [
            ("moved", 60, None, date(2026, 2, 1), 1, 2),
            ("newer", 50, "east", None, 1, 1),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside/events"), "seq", "load_no"
    ) == [(3, 1)]
