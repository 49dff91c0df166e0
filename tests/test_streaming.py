"""Tests for streaming jobs across batches, restarts and replays. Invalid messages are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupel.cli import main
from cupel.operators import sketches
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.messages import parse_events
from cupel.queries import inputs, streams_sql
from cupel.sources.broker import FolderBroker
from cupel.sources.tables import Table
from cupel.streaming import gold, ingest, metrics
from cupel.streaming.market import start_market_status
from cupel.streaming.progress import await_and_log_progress
from cupel.streaming.replay import QuarantiningIngest
from cupel.streaming.silver import read_silver_stream, start_silver
from cupel.streaming.sinks import StreamOutput
from tests.awkward_tables import write_tables
from tests.builders import (
    parse_utc,
    make_price_change_rows,
    events,
    make_quotes_df,
    collect_sorted_rows,
    silver,
)
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture
def output(tmp_path):
    return StreamOutput(
        str(tmp_path / "table"), str(tmp_path / "checkpoint"), interval=None
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return Table(spark, str(tmp_path / "inbox"))


@pytest.fixture
def broker(inbox):
    return FolderBroker(inbox.path)


@pytest.fixture
def send(spark, broker):
    def publish(*amounts, day="2026-01-05"):
        payloads = [
            json.dumps({"amount": amount, "timestamp": f"{day}T10:00:00"})
            for amount in amounts
        ]
        messages_df = spark.createDataFrame(
            [(payload.encode(),) for payload in payloads], "value binary"
        )
        broker.publish(messages_df.coalesce(1), "transactions")

    return publish


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("awkward"), seed=11)


def remove_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    commits_dir = Path(output.checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def table(name):
    return lambda spark, folder: inputs.read(spark, folder, name)


def topic(spark, folder):
    return inputs.broker(folder).read(spark, "transactions")


def topic_events(spark, folder):
    return parse_events(topic(spark, folder))


def clean_events(spark, folder):
    return flag_threshold_anomalies(inputs.read_clean_transactions(spark, folder)).drop(
        "seq"
    )


@pytest.mark.parametrize(
    "start, source, statement",
    [
        (start_silver, table("txn_events"), streams_sql.STREAM_SILVER),
        (gold.start_daily_gold, clean_events, streams_sql.STREAM_DAILY_GOLD),
        (gold.start_user_profiles, clean_events, streams_sql.STREAM_USER_PROFILES),
        (ingest.start_quarantine, topic, streams_sql.MESSAGE_QUARANTINE),
        (
            metrics.start_events_processed,
            topic_events,
            streams_sql.STREAM_EVENTS_PROCESSED,
        ),
        (
            metrics.start_anomalies_detected,
            topic_events,
            streams_sql.STREAM_ANOMALIES_DETECTED,
        ),
        (
            metrics.start_latency_histogram,
            table("batch_log"),
            streams_sql.STREAM_LATENCY_HISTOGRAM,
        ),
        (
            metrics.start_consumer_lag,
            table("offset_log"),
            streams_sql.STREAM_CONSUMER_LAG,
        ),
        (
            metrics.start_failure_alarm,
            table("task_reports"),
            streams_sql.STREAM_FAILURE_ALARM,
        ),
        (
            metrics.start_active_users,
            table("txn_events"),
            streams_sql.STREAM_ACTIVE_USERS,
        ),
        (start_market_status, table("coin_quotes"), streams_sql.STREAM_MARKET_STATUS),
    ],
    ids=lambda value: value.__name__ if callable(value) else "",
)
def test_stream_matches_reference_sql_after_restarts_and_replay(
    spark, awkward_dir, inbox, output, start, source, statement
):
    source_df = source(spark, awkward_dir)
    if "seq" in source_df.columns:
        batch_col = (
            F.when(F.col("seq") < 3000, 0).when(F.col("seq") < 6000, 1).otherwise(2)
        )
    else:
        batch_col = F.floor(F.rand(seed=1) * 3)
    batched_df = spark.createDataFrame(
        source_df.withColumn("delivery", batch_col).toArrow()
    ).coalesce(2)

    for batch_index in range(3):
        inbox.append(
            batched_df.filter(F.col("delivery") == batch_index).drop("delivery")
        )
        result_df = start(inbox.read_stream(), output).finish()
        if batch_index == 1:
            remove_last_commit(output)
    expected_columns = run_sql(statement, awkward_dir).column_names
    assert_matches_sql(result_df.select(expected_columns), statement, awkward_dir)


def test_late_events_split_then_remove_churn_periods(spark, inbox, output):
    def append_and_get_periods(*days):
        inbox.append(silver(spark, *[{"timestamp": parse_utc(day)} for day in days]))
        job = gold.start_churn_spells(
            inbox.read_stream(), output, as_of=parse_utc("2026-02-01")
        )
        periods = collect_sorted_rows(job.finish(), "last_seen", "returned_at")
        return {(start.day, end.day) for start, end in periods}

    assert append_and_get_periods("2025-12-01", "2026-01-20", "2026-03-01") == {(1, 20)}
    assert append_and_get_periods("2025-12-22") == {(1, 22), (22, 20)}
    remove_last_commit(output)
    assert append_and_get_periods("2025-12-10", "2026-01-05") == set()


def test_batch_writes_only_changed_users_and_view_deduplicates_them(
    spark, inbox, output
):
    inbox.append(silver(spark, {"user_id": "idle"}).coalesce(1))
    for _ in range(3):
        inbox.append(silver(spark, {}).coalesce(1))
    stream_df = inbox.read_stream(maxFilesPerTrigger="1")
    expected = [("ann", 3), ("idle", 1)]
    profiles_df = gold.start_user_profiles(
        stream_df, output, view="streamed_users"
    ).finish()
    assert collect_sorted_rows(profiles_df, "user_id", "total_orders") == expected
    assert (
        collect_sorted_rows(
            spark.sql("SELECT user_id, total_orders FROM streamed_users")
        )
        == expected
    )
    assert spark.read.parquet(f"{output.path}/changes").count() == 4
    main(["compact-log", "--table", output.path], spark)
    assert spark.read.parquet(f"{output.path}/changes").count() == 2
    assert (
        collect_sorted_rows(
            spark.sql("SELECT user_id, total_orders FROM streamed_users")
        )
        == expected
    )


def test_market_status_rescores_growing_snapshot_and_ignores_stale_or_unpriced_quotes(
    spark, inbox, output
):
    def append_and_get_flags(quotes_df):
        inbox.append(quotes_df)
        return collect_sorted_rows(
            start_market_status(inbox.read_stream(), output).finish(), "is_anomaly"
        )

    snapshot_df = make_quotes_df(spark, *make_price_change_rows(100, 0, 0, 0, 0, 0))
    assert append_and_get_flags(snapshot_df.filter("quote_id = 1")) == [(False,)]
    full_snapshot_flags = append_and_get_flags(snapshot_df.filter("quote_id > 1"))
    assert full_snapshot_flags == [(False,)] * 5 + [(True,)]
    stale_quote = {"quote_id": 8, "fetched_at": parse_utc("2025-12-01")}
    unpriced_quote = {
        "quote_id": 9,
        "fetched_at": parse_utc("2026-03-01"),
        "current_price": None,
    }
    assert (
        append_and_get_flags(make_quotes_df(spark, stale_quote, unpriced_quote))
        == full_snapshot_flags
    )
    assert not list(Path(output.checkpoint).rglob("*.parquet"))


def test_user_sketches_survive_restart_and_replay(spark, inbox, output):
    for users in (["ann", "bob"], ["bob", ""], ["ann"]):
        inbox.append(events(spark, *[{"user_id": user} for user in users]))
        minute_sketches_df = metrics.start_user_sketches(
            inbox.read_stream(), output
        ).finish()
        remove_last_commit(output)
    assert (
        collect_sorted_rows(
            sketches.estimate_sliding_window_users(minute_sketches_df),
            "events",
            "approx_users",
        )
        == [(5, 3)] * 5
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_ingest_recovers_batch_after_gold_write_failure(
    spark, broker, send, output, tmp_path, table_format
):
    gold_path = str(tmp_path / "gold")
    reports = []
    original_append = Table.append

    def run_ingest():
        options = {
            "gold": gold_path,
            "starting_offsets": "earliest",
            "table_format": table_format,
        }
        options["report"] = lambda batch_id, row_count: reports.append(
            (batch_id, row_count)
        )
        return ingest.start_ingest(spark, broker, output, **options).finish()

    def fail_gold_append(self, *args):
        if self.path == gold_path:
            raise OSError("Gold is out of reach")
        original_append(self, *args)

    send(1, 3001)
    with mock.patch.object(Table, "append", fail_gold_append), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    send(2, day="2025-06-01")
    result_df = run_ingest()

    assert collect_sorted_rows(result_df, "amount", "is_anomaly") == [
        (1, False),
        (2, False),
        (3001, True),
    ]
    assert collect_sorted_rows(
        spark.read.load(gold_path, table_format), *result_df.columns
    ) == collect_sorted_rows(result_df)
    assert reports == [(0, 2), (1, 1)]
    partition_dirs = sorted(path.name for path in Path(output.path).glob("*=*"))
    assert partition_dirs == ["event_date=2025-06-01", "event_date=2026-01-05"]


def test_gold_is_backfilled_when_enabled_late_or_after_skipped_run(
    spark, broker, send, output
):
    for amount, gold_path in enumerate([None, f"{output.path}-gold"] * 2):
        send(amount)
        job = ingest.start_ingest(
            spark, broker, output, gold=gold_path, starting_offsets="earliest"
        )
        assert job.finish().count() == amount + 1
        if gold_path:
            assert collect_sorted_rows(
                spark.read.parquet(gold_path)
            ) == collect_sorted_rows(spark.read.parquet(output.path))


def test_backlog_is_ingested_in_bounded_batches(spark, broker, send, output):
    for amount in range(3):
        send(amount)
    with mock.patch("cupel.sources.tables.BATCH_BYTES", "1000"):
        job = ingest.start_ingest(spark, broker, output, starting_offsets="earliest")
    assert collect_sorted_rows(job.finish(), "amount") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(spark.read.parquet(output.path), "batch_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_progress_log_records_every_batch_of_fast_stream(spark, output, tmp_path):
    (tmp_path / "lines").mkdir()
    for file_index in range(125):
        (tmp_path / f"lines/{file_index}.txt").write_text("line")
    lines_df = spark.readStream.option("maxFilesPerTrigger", 1).text(
        f"{tmp_path}/lines"
    )
    query = output.writer(lines_df, "append").start(format="noop")
    await_and_log_progress(
        spark, query, "quick", f"{tmp_path}/logs", flush_seconds=3600
    )
    log_df = spark.read.parquet(f"{tmp_path}/logs/batch_log.parquet")
    assert sorted(collect_sorted_rows(log_df, "batch_id")) == [
        (batch_id,) for batch_id in range(125)
    ]


def test_repaired_message_is_ingested_exactly_once_across_replays(
    spark, broker, output
):
    valid_event = {
        "id": "a",
        "user_id": "ann",
        "amount": 1,
        "timestamp": "2026-01-05T10:00:00",
    }
    overrides = [
        {},
        {"user_id": None, "userId": "bob", "amount": "3.5e3"},
        {"amount": " 2"},
    ]
    messages = [
        (json.dumps(valid_event | override).encode(),) for override in overrides
    ]
    broker.publish(
        spark.createDataFrame(messages, "value binary").coalesce(1), "transactions"
    )
    job = QuarantiningIngest(broker, output, f"{output.path}-quarantine")
    assert job.start(spark).finish().count() == 1
    assert [job.replay(spark), job.replay(spark)] == [1, 1]
    job.start(spark).finish()
    remove_last_commit(output)
    assert job.replay(spark) == 0
    result_df = job.start(spark).finish()
    assert collect_sorted_rows(
        result_df, "msg_offset", "replayed", "user_id", "amount", "is_anomaly"
    ) == [
        (0, False, "ann", 1, False),
        (1, True, "bob", 3500, True),
    ]
    quarantined_df = spark.read.parquet(job.quarantine)
    assert collect_sorted_rows(quarantined_df, "msg_offset", "reason") == [
        (1, "missing_user"),
        (2, "bad_amount"),
    ]


def test_min_and_max_dates_survive_replay(spark, broker, send, output):
    send(1, day="0001-01-01")
    send(2, day="9999-12-31")
    for _ in range(2):
        result_df = ingest.start_ingest(
            spark, broker, output, starting_offsets="earliest"
        ).finish()
        remove_last_commit(output)
    assert collect_sorted_rows(result_df, "amount", "event_date") == [
        (1, date.min),
        (2, date.max),
    ]


@pytest.mark.parametrize(
    "start", [start_silver, gold.start_daily_gold, gold.start_user_profiles]
)
def test_sink_rejects_mismatched_checkpoint(spark, inbox, output, tmp_path, start):
    inbox.append(silver(spark, {}))
    start(inbox.read_stream(), output).finish()
    with pytest.raises(ValueError, match="another checkpoint"):
        start(inbox.read_stream(), replace(output, checkpoint=str(tmp_path / "other")))


def test_new_checkpoint_on_existing_event_table_requires_latest_offsets(
    spark, broker, send, output
):
    send(1)
    ingest.start_ingest(spark, broker, output, starting_offsets="earliest").finish()
    new_output = replace(output, checkpoint=f"{output.checkpoint}-2")
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.start_ingest(spark, broker, new_output, starting_offsets="earliest")
    ingest.start_ingest(spark, broker, new_output).finish()
    send(2)
    assert collect_sorted_rows(
        ingest.start_ingest(spark, broker, new_output).finish(), "amount"
    ) == [(1,), (2,)]


def test_unstarted_subscription_does_not_pin_starting_offsets(
    spark, broker, send, output
):
    send(1)
    broker.subscribe(spark, "transactions", "latest", output.checkpoint)
    job = ingest.start_ingest(spark, broker, output, starting_offsets="earliest")
    assert collect_sorted_rows(job.finish(), "amount") == [(1,)]


def test_gold_can_stream_from_initially_empty_silver(spark, inbox, output, tmp_path):
    silver_stream_df = read_silver_stream(spark, output.path)
    inbox.append(events(spark, {"amount": 3001.0}, {"timestamp": None}))
    start_silver(inbox.read_stream(), output).finish()
    daily_output = StreamOutput(
        str(tmp_path / "daily"), str(tmp_path / "other"), interval=None
    )
    result_df = gold.start_daily_gold(silver_stream_df, daily_output).finish()
    assert set(collect_sorted_rows(result_df, "event_date", "anomaly_count")) == {
        (date(2026, 1, 1), 1),
        (None, 0),
    }


def test_latest_starting_offsets_apply_only_on_first_start(spark, broker, send, output):
    send(1)
    assert ingest.start_ingest(spark, broker, output).finish().isEmpty()
    assert not Path(output.path).exists()
    send(2)
    job = ingest.start_ingest(spark, broker, output, starting_offsets="earliest")
    assert collect_sorted_rows(job.finish(), "amount") == [(2,)]
    send(3)
    assert collect_sorted_rows(
        ingest.start_ingest(spark, broker, output).finish(), "amount"
    ) == [(2,), (3,)]


def test_default_trigger_runs_every_30_seconds_until_stopped(
    spark, broker, send, output
):
    send(1)
    default_output = StreamOutput(output.path, output.checkpoint)
    original_trigger = DataStreamWriter.trigger
    with mock.patch.object(
        DataStreamWriter, "trigger", autospec=True, side_effect=original_trigger
    ) as trigger_spy:
        job = ingest.start_ingest(
            spark, broker, default_output, starting_offsets="earliest"
        )
    try:
        while job.query.lastProgress is None:
            assert not job.query.awaitTermination(0.2)
    finally:
        job.query.stop()
    assert trigger_spy.call_args.kwargs == {"processingTime": "30 seconds"}
    assert job.finish().count() == 1


def test_alerts_keep_initial_baseline_after_restart(spark, inbox, send, output):
    def run_alerts(*historical_amounts):
        history_df = events(
            spark, *[{"amount": amount} for amount in historical_amounts]
        )
        job = ingest.start_sigma_alerts(inbox.read_stream(), history_df, output)
        return collect_sorted_rows(job.finish(), "amount", "z_score")

    send(13, 14)
    assert run_alerts(9.0, 10.0, 11.0) == [(14, 4)]
    remove_last_commit(output)
    send(5)
    assert run_alerts(1.0, 1000.0) == [(14, 4), (5, -5)]


def test_zero_variance_baseline_produces_no_alerts(spark, inbox, send, output):
    send(1e9)
    job = ingest.start_sigma_alerts(inbox.read_stream(), events(spark, {}, {}), output)
    assert job.finish().isEmpty()


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, inbox, output
):
    inbox.append(events(spark, {}))
    original_conf = spark.conf.getAll
    job = start_silver(inbox.read_stream(), output)
    job.finish()
    assert "rocksdbPutCount" in job.query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
