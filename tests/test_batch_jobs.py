"""End-to-end tests for the CSV and medallion jobs. Invalid records are synthetic."""

import os
from datetime import date
from unittest import mock

import pytest

from cupel.plans import csv_etl, gold, medallion
from cupel.sources.csv_files import read_csv_transactions
from tests.builders import parse_utc, events, collect_dicts, collect_sorted_rows

CSV_HEADER = "id,user_id,category,region,amount,event_type,timestamp"


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *lines]) + "\n", encoding="utf-8")


def make_csv_line(event_id, user_id="ann", amount="10", day="05"):
    return f"{event_id},{user_id},food,east,{amount},purchase,2026-01-{day}T10:00:00"


def test_csv_reader_preserves_all_records_and_raw_text(spark, tmp_path):
    write_csv(tmp_path / "empty.csv")
    write_csv(
        tmp_path / "odd.csv",
        '007, Ann ,"home, garden","say ""hi""", 9.5 ,a\\b,2026-01-05T23:30:00-02:00,extra',
        "",
        ",,,,,,",
        CSV_HEADER,
        '#8,"",,,"1,234.50"',
    )
    assert collect_sorted_rows(
        read_csv_transactions(spark, str(tmp_path)).drop("source_file")
    ) == [
        ("#8", *[None] * 6),
        (
            "007",
            " Ann ",
            "home, garden",
            'say "hi"',
            9.5,
            "a\\b",
            parse_utc("2026-01-06 01:30"),
        ),
        ("id", "user_id", "category", "region", None, "event_type", None),
        (None,) * 7,
    ]


def test_column_pruning_preserves_field_alignment(spark, tmp_path):
    write_csv(tmp_path / "a.csv", '1,"",",food",east')
    assert collect_sorted_rows(
        read_csv_transactions(spark, str(tmp_path)), "category", "region"
    ) == [(",food", "east")]


def test_batch_etl_overwrites_both_tables_and_logs_row_counts(spark, tmp_path, caplog):
    write_csv(tmp_path / "old/a.csv", make_csv_line("a", day="04"))
    write_csv(
        tmp_path / "new/a.csv", make_csv_line("b"), make_csv_line("c", "bob", "5")
    )
    write_csv(
        tmp_path / "new/resent/a.csv",
        make_csv_line("b"),
        make_csv_line("d", amount="n/a"),
    )
    gold_dir = tmp_path / "gold"
    with caplog.at_level("INFO", "cupel"):
        for raw_dir in ("old", "new"):
            tables = csv_etl.run_batch_etl(
                spark, "nightly", str(tmp_path / raw_dir), str(gold_dir)
            )
    assert collect_sorted_rows(tables["daily"]) == [
        (date(2026, 1, 5), "east", "food", 2, 15.0, 7.5, 2, 0)
    ]
    assert collect_sorted_rows(tables["users"], "user_id", "lifetime_value") == [
        ("ann", 10.0),
        ("bob", 5.0),
    ]
    assert [path.name for path in gold_dir.glob("*/*=*")] == ["event_date=2026-01-05"]
    assert f"nightly wrote 2 rows to {gold_dir}/users" in caplog.messages


def test_incremental_etl_reads_each_file_once_and_retries_failed_rebuild(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    root = str(tmp_path / "lake")
    write_csv(raw_dir / "a.csv", make_csv_line("a"), make_csv_line("b"))
    csv_etl.run_incremental_etl(spark, str(raw_dir), root)

    write_csv(raw_dir / "years-old.csv", make_csv_line("b"), make_csv_line("c", "bob"))
    os.utime(raw_dir / "years-old.csv", (1e9, 1e9))
    with mock.patch.object(csv_etl, "write_gold", side_effect=OSError), pytest.raises(
        OSError
    ):
        csv_etl.run_incremental_etl(spark, str(raw_dir), root)
    csv_etl.run_incremental_etl(spark, str(raw_dir), root)

    files_before = collect_sorted_rows(gold.list_gold_files(spark, f"{root}/gold"))
    runs_df = csv_etl.run_incremental_etl(spark, str(raw_dir), root)
    assert collect_sorted_rows(runs_df) == [
        (1, 2, 2, 2, 1, 20.0),
        (2, 2, 4, 3, 2, 30.0),
        (3, 0, 4, 3, 2, 30.0),
    ]
    assert (
        collect_sorted_rows(gold.list_gold_files(spark, f"{root}/gold")) == files_before
    )


def test_medallion_rerun_overwrites_all_layers_with_one_timestamp_per_layer(
    spark, tmp_path
):
    as_of = parse_utc("2026-02-01")
    medallion.run_medallion(
        events(spark, {"timestamp": parse_utc("2025-01-01")}), str(tmp_path), as_of
    )
    refund = {"user_id": "bob", "event_type": "refund", "amount": 20.0}
    raw_df = events(spark, {}, {"id": "t1"}, refund)
    layers = medallion.run_medallion(raw_df, str(tmp_path), as_of)

    count_columns = ("bronze_rows", "silver_rows", "daily_rows", "user_rows")
    assert collect_sorted_rows(
        medallion.compute_layer_counts(layers), *count_columns
    ) == [(3, 2, 1, 2)]
    [(ingested_at, processed_at)] = set(
        collect_sorted_rows(layers.silver, "_ingested_at", "_processed_at")
    )
    assert ingested_at <= processed_at
    assert collect_sorted_rows(
        medallion.build_sales_report(layers.daily, layers.users)
    ) == [
        ("churn", 1, "churned", None, 2),
        ("churn", 2, "users", None, 2),
        ("revenue", 1, "east", 10.0, 1),
        ("top_spenders", 1, "bob", 20.0, 1),
        ("top_spenders", 2, "ann", 10.0, 1),
    ]


def test_jobs_fail_fast_when_output_would_overwrite_input(spark, tmp_path):
    events(spark, {}).write.parquet(f"{tmp_path}/silver")
    with pytest.raises(ValueError, match="onto itself"):
        silver_df = spark.read.parquet(f"{tmp_path}/silver")
        medallion.run_medallion(silver_df, str(tmp_path), parse_utc("2026-02-01"))
    write_csv(tmp_path / "daily/event_date=2026-01-05/a.csv", make_csv_line("a"))
    with pytest.raises(ValueError, match="onto itself"):
        csv_etl.run_batch_etl(spark, "nightly", f"{tmp_path}/daily", str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["daily", "silver"]


def test_publish_gold_is_idempotent_and_leaves_source_unchanged(spark, tmp_path):
    medallion.run_medallion(
        events(spark, {}, {"region": "west"}), str(tmp_path), parse_utc("2026-02-01")
    )
    source = str(tmp_path / "gold")
    mirror = tmp_path / "mirror"
    files_before = collect_sorted_rows(gold.list_gold_files(spark, source))
    for _ in range(2):
        summary_df = gold.publish_gold(spark, source, str(mirror))
    with pytest.raises(ValueError, match="onto itself"):
        gold.publish_gold(spark, source, f"file:{tmp_path}/")

    assert collect_sorted_rows(gold.list_gold_files(spark, source)) == files_before
    for table_stats in collect_dicts(summary_df):
        name = table_stats["table_name"]
        sizes = [
            path.stat().st_size for path in (mirror / "gold" / name).rglob("*.parquet")
        ]
        assert (table_stats["file_count"], table_stats["total_bytes"]) == (
            len(sizes),
            sum(sizes),
        )
        published_df = gold.read_gold(spark, f"{mirror}/gold")[name]
        assert collect_sorted_rows(published_df) == collect_sorted_rows(
            gold.read_gold(spark, source)[name]
        )
