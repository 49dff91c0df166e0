"""Test message encoding, decoding and publishing. Corrupt messages are synthetic."""

import json
import math
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from cupel.operators.messages import encode_events, get_invalid_messages, parse_events
from cupel.plans.publishing import publish_events
from cupel.schemas import BROKER_MESSAGE_SCHEMA, MESSAGE_KEY, TRANSACTION_FIELDS
from cupel.sources.broker import FolderBroker, KafkaBroker, open_broker
from tests.builders import NOON, parse_utc, column, events, collect_sorted_rows


def messages(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "value binary")


def test_type_mismatch_in_one_field_does_not_affect_other_fields(spark):
    payloads = [
        b'{"id": 7, "amount": "12.5", "user_id": "ann"}',
        b'{"ID": "a", "amount": 3, "client": {"user_id": "ann"}}',
        b'{"id": "a", "amount": 3, "user_id": "cut of',
        b'{"id": "a", "amount": 3} trailing',
    ]
    parsed_rows = (
        parse_events(messages(spark, payloads))
        .select("id", "amount", "user_id")
        .collect()
    )
    assert parsed_rows == [
        ("7", None, "ann"),
        (None, 3.0, None),
        (None,) * 3,
        (None,) * 3,
    ]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    literals = ["1.10", "1.1", "12345e678", "-1E2", "0.00001", "7", '{"id":1.5}']
    payloads = [
        f'{{"x": {{"id": 9.90}}, "id" : {literal}, "region": "2.50"}}'
        for literal in literals
    ]
    parsed_df = parse_events(
        messages(spark, [payload.encode() for payload in payloads])
    )
    assert column(parsed_df, "id") == literals and set(column(parsed_df, "region")) == {
        "2.50"
    }


def test_invalid_messages_keep_raw_bytes_and_report_first_failure_reason(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b" ": "malformed",
        b'{"id": "\xff"}': "malformed",
        b'{"user_id": "ann", "id": "a\n}': "malformed",
        b"null": "not_object",
        b'[{"id": "a"}]': "not_object",
        b"{}": "missing_id",
        b'{"id": "a", "user_id": null}': "missing_user",
        b'{"id": "a", "user_id": "", "amount": "1"}': "bad_amount",
        b'{"id": "a", "user_id": "", "amount": 1, "timestamp": "2026-01-01"}': "bad_timestamp",
    }
    valid_payload = (
        b'{"id": "a", "user_id": "", "amount": -1, "timestamp": "2026-01-01 00:00:00"}'
    )
    invalid_df = get_invalid_messages(
        messages(spark, [*expected_reasons, valid_payload])
    )
    assert dict(collect_sorted_rows(invalid_df, "value", "reason")) == expected_reasons


def test_encodes_all_keys_in_order_and_omits_zero_fractional_seconds(spark):
    events_df = events(
        spark,
        {"timestamp": parse_utc("2026-01-01 09:30:00.12"), "region": None},
        {"timestamp": parse_utc("2026-03-08 02:30"), "amount": math.inf},
    )
    first, second = map(json.loads, column(encode_events(events_df), "value"))
    assert tuple(first) == TRANSACTION_FIELDS
    assert (first["timestamp"], first["region"]) == ("2026-01-01T09:30:00.120000", None)
    assert (second["timestamp"], second["amount"]) == ("2026-03-08T02:30:00", None)


def test_published_events_round_trip_and_republishing_appends(spark, tmp_path):
    events_df = events(
        spark,
        {"id": "007", "user_id": ' "雲"\n\\', "amount": 0.1 + 0.2, "category": ""},
        {"amount": 2.5e16, "timestamp": parse_utc("1969-12-31 23:59:59.000001")},
        dict.fromkeys(TRANSACTION_FIELDS),
    )
    broker = FolderBroker(str(tmp_path / "broker"))
    assert publish_events(events_df, broker) == 3
    received_df = parse_events(broker.read(spark, "transactions"))
    assert collect_sorted_rows(received_df, *TRANSACTION_FIELDS) == collect_sorted_rows(
        events_df, *TRANSACTION_FIELDS
    )

    publish_events(events_df, broker)
    assert (
        len(set(collect_sorted_rows(broker.read(spark, "transactions"), *MESSAGE_KEY)))
        == 6
    )


def test_open_broker_selects_broker_type_by_uri_scheme():
    assert open_broker("kafka://one:9092,two:9092") == KafkaBroker("one:9092,two:9092")
    assert open_broker("hdfs:///topics") == FolderBroker("hdfs:///topics")


def test_kafka_publish_sets_acks_all_and_retries(spark):
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        KafkaBroker("host:9092").publish(messages(spark, [b"{}"]), "transactions")
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "host:9092",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "topic": "transactions",
    }


def test_kafka_subscribe_maps_records_to_broker_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "transactions", 2, 40, NOON)], schema
    )
    broker = KafkaBroker("host:9092", options={"maxOffsetsPerTrigger": "9"})
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        stream_df = broker.subscribe(spark, "transactions", "latest", "unused")
    assert stream_df.schema == BROKER_MESSAGE_SCHEMA
    assert collect_sorted_rows(stream_df) == [("transactions", 2, 40, NOON, b"{}")]
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "9",
    }
