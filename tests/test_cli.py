"""End-to-end tests that chain CLI commands into typical workflows."""

import shlex
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.cli import main
from cupel.queries import inputs, monitoring, serving_sql, streams_sql, transactions_sql
from cupel.schemas import TRANSACTION_FIELDS
from tests.builders import events, collect_sorted_rows
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path, sample_dir, capsys):
    """Provide a CLI runner that expands the ``{tmp}`` and ``{data}`` paths and returns stdout."""

    def run_command(command):
        main(
            [arg.format(tmp=tmp_path, data=sample_dir) for arg in shlex.split(command)],
            spark,
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_medallion_publish_and_serving_load_end_to_end(spark, run, read, sample_dir):
    report = run(
        "medallion --events {data}/txn_events.parquet --root {tmp} --as-of 2026-02-01"
    )
    assert "top_spenders" in report and "$" in report
    assert "/mirror/gold/daily/" in run(
        "publish-gold --gold {tmp}/gold --destination {tmp}/mirror"
    )
    file_count = read("mirror/gold_files").filter("table_name = 'daily'").count()
    assert file_count == len(read("mirror/gold/daily").inputFiles()) > 40

    schema = f"serving_{uuid.uuid4().hex}"
    path_args = "--gold {tmp}/mirror/gold --set-aside {tmp}/aside"
    assert "total_anomalies" in run(
        f"load-serving {path_args} --as-of 2026-02-01 --schema {schema}"
    )
    revenue_df, users_df = (
        spark.table(f"{schema}.{name}") for name in ("revenue_summary", "user_profiles")
    )
    assert_matches_sql(revenue_df, serving_sql.REVENUE_SUMMARY, sample_dir)
    assert_matches_sql(
        users_df, serving_sql.SERVING_LOAD_USERS, sample_dir, ["updated_at"]
    )


def test_serving_load_of_csv_gold_has_exact_decimals_and_churn_flag(
    spark, run, tmp_path
):
    lines = [f"{n},ann,food,east,1.005,click,2025-01-01T00:00:00\n" for n in range(4)]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text("".join(["header\n", *lines]))
    schema = f"serving_{uuid.uuid4().hex}"
    path_args = "--gold {tmp}/gold --set-aside {tmp}/aside"
    run("etl --raw {tmp}/raw --gold {tmp}/gold")
    run(f"load-serving {path_args} --as-of 2026-01-01 --schema {schema}")
    users_df = spark.table(f"{schema}.user_profiles")
    assert collect_sorted_rows(users_df, "lifetime_value", "is_churned") == [
        (Decimal("4.04"), True)
    ]
    assert collect_sorted_rows(
        spark.table(f"{schema}.daily_events"), "total_revenue"
    ) == [(Decimal("4.04"),)]


@pytest.mark.parametrize("command", ["upsert", "merge"])
def test_incremental_loads_populate_serving_tables(spark, run, tmp_path, command):
    events(spark, {}, {"amount": 5.0}).write.parquet(f"{tmp_path}/load")
    schema = f"serving_{uuid.uuid4().hex}"
    path_args = "--events {tmp}/load --root {tmp}/lake"
    assert "|15.00 " in run(f"{command} {path_args} --load-no 1 --schema {schema}")
    users_df = spark.table(f"{schema}.user_profiles")
    assert collect_sorted_rows(users_df, "user_id", "total_orders") == [("ann", 2)]


def test_connector_option_splits_backlog_into_micro_batches(spark, run, read, tmp_path):
    events(spark, {}).coalesce(1).write.parquet(f"{tmp_path}/input")
    for _ in range(2):
        run("publish-events --events {tmp}/input --broker {tmp}/broker")
    topic_args = "--source {tmp}/broker --starting-offsets earliest --option maxFilesPerTrigger=1"
    run(
        "ingest --table {tmp}/events --checkpoint {tmp}/c1 --format orc --once "
        + topic_args
    )
    assert collect_sorted_rows(spark.read.orc(f"{tmp_path}/events"), "batch_id") == [
        (0,),
        (1,),
    ]
    source_args = "--source {tmp}/events --format orc"
    run(
        "follow events-processed --table {tmp}/counts --checkpoint {tmp}/c2 --once "
        + source_args
    )
    assert collect_sorted_rows(read("counts"), "events_processed") == [(2,)]


def test_ingest_resumes_after_compaction(spark, run, read, tmp_path):
    events_df = events(spark, {}, {"amount": 11.0}, {"user_id": None, "amount": 99.0})
    events_df.write.parquet(f"{tmp_path}/input")
    events_df.filter("user_id IS NOT NULL").write.parquet(f"{tmp_path}/history")
    topic_args = (
        "--source {tmp}/broker --starting-offsets earliest --once --logs {tmp}/logs"
    )
    for batch_index in range(3):
        run("publish-events --events {tmp}/input --broker {tmp}/broker")
        run(
            "ingest --table {tmp}/events --gold {tmp}/gold --checkpoint {tmp}/c1 "
            + topic_args
        )
        if batch_index == 1:
            assert "|2026-01-01|2           |1          |" in run(
                "compact --table {tmp}/events"
            )
    assert read("events").count() == read("gold").count() == 9

    run("quarantine --table {tmp}/bad --checkpoint {tmp}/c2 " + topic_args)
    assert collect_sorted_rows(read("bad"), "reason") == [("missing_user",)] * 3
    run(
        "sigma-alerts --history {tmp}/history --table {tmp}/alerts --checkpoint {tmp}/c3 "
        + topic_args
    )
    assert collect_sorted_rows(read("alerts"), "amount") == [(99.0,)] * 3

    audit_df = monitoring.batch_replay_audit(spark, f"{tmp_path}/logs")
    assert ("cupel-ingest", 3, 0) in collect_sorted_rows(
        audit_df, "job_name", "batches", "missing_batches"
    )
    assert (
        read("logs/batch_log.parquet")
        .filter("input_rows >= 3 AND latency_s > 0")
        .count()
        == 5
    )
    log_args = "--batch-log {tmp}/logs/batch_log.parquet --offset-log {tmp}/logs/offset_log.parquet"
    run("health --events {tmp}/events --table {tmp}/metrics " + log_args)
    assert ("events_processed_total", 9) in collect_sorted_rows(
        read("metrics"), "metric", "value"
    )


def test_streaming_silver_to_gold_matches_reference_sql(run, read, sample_dir):
    source_args = "--source {data}/txn_events.parquet"
    run(
        "follow silver --table {tmp}/silver --checkpoint {tmp}/c1 --once " + source_args
    )
    run(
        "follow daily-gold --source {tmp}/silver --table {tmp}/daily --checkpoint {tmp}/c2 --once"
    )
    daily_df = read("daily").drop("last_load")
    reordered_df = daily_df.select("event_date", *daily_df.drop("event_date").columns)
    assert_matches_sql(reordered_df, streams_sql.STREAM_DAILY_GOLD, sample_dir)


def test_deduplication_keeps_first_record_by_file_position_and_broker_offset(
    spark, run, read, tmp_path
):
    events_df = events(
        spark, *[{"id": "a", "amount": amount} for amount in (20.0, 10.0, 30.0)]
    )
    events_df.select(*TRANSACTION_FIELDS).coalesce(1).write.parquet(f"{tmp_path}/input")
    run("medallion --events {tmp}/input --root {tmp}/lake")
    assert collect_sorted_rows(read("lake/silver"), "amount") == [(20.0,)]

    run("publish-events --events {tmp}/input --broker {tmp}/broker")
    topic_args = "--source {tmp}/broker --starting-offsets earliest"
    run("ingest --table {tmp}/events --checkpoint {tmp}/c1 --once " + topic_args)
    source_args = "--source {tmp}/events --logs {tmp}/logs"
    run(
        "follow silver --table {tmp}/silver --checkpoint {tmp}/c2 --once " + source_args
    )
    assert collect_sorted_rows(read("silver"), "amount") == [(20.0,)]
    assert collect_sorted_rows(read("logs/batch_log.parquet"), "input_rows") == [(3,)]


def test_batch_and_incremental_etl_produce_same_gold(run, read, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text(
        "header\r\n1,ann,food,east,5,click,2026-01-01T00:00:00\r\n"
    )
    run("etl --job-name nightly --raw {tmp}/raw --gold {tmp}/full")
    run("etl-incremental --raw {tmp}/raw --root {tmp}/lake")
    assert collect_sorted_rows(read("full/daily")) == collect_sorted_rows(
        read("lake/gold/daily")
    )
    assert collect_sorted_rows(
        read("full/daily"), F.col("event_date").cast("string")
    ) == [("2026-01-01",)]


def test_market_and_health_jobs_write_output_tables(spark, run, read, sample_dir):
    assert "top_gainer" in run(
        "market --responses {data}/market_responses.parquet --root {tmp}"
    )
    response_count = (
        read("rejected").count()
        + read("bronze").select("response_id").distinct().count()
    )
    assert response_count == inputs.read(spark, sample_dir, "market_responses").count()
    run(
        "health --events {data}/txn_events.parquet --batch-log {data}/batch_log.parquet "
        "--offset-log {data}/offset_log.parquet --table {tmp}/metrics"
    )
    assert read("metrics").select("metric").distinct().count() == 7


def test_query_writes_full_result_regardless_of_show_limit(run, read, sample_dir):
    run("query user_summary --data {data} --output {tmp}/users --show 1")
    assert_matches_sql(read("users"), transactions_sql.USER_SUMMARY, sample_dir)
