"""Parse, validate, repair and serialize JSON transaction messages, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.json_text import (
    JSON_NUMBER,
    KEEP_NULLS,
    get_raw_field,
    is_json,
    parse_json,
)
from cupel.functions.numbers import finite_or_null
from cupel.functions.times import MICROS_PER_SECOND, parse_timestamp
from cupel.schemas import MESSAGE_KEY, TRANSACTION_FIELDS, TRANSACTION_MESSAGE_SCHEMA

_ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_TEXT_FIELDS = ("id", "user_id", "category", "region", "event_type")
# A repaired message starts with the partition and offset of the original message.
_REPLAY_PREFIX = '{"_replay_of":['


def _message_text() -> Column:
    return F.try_validate_utf8(F.col("value").cast("string"))


def _with_parsed_event(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "_event", parse_json(_message_text(), TRANSACTION_MESSAGE_SCHEMA)
    )


def _fields() -> dict[str, Column]:
    """Extract the seven transaction fields from ``_event`` and the raw message."""
    fields = {name: F.col("_event")[name] for name in TRANSACTION_FIELDS}
    text_fields = {
        name: get_raw_field(fields[name], _message_text(), name)
        for name in _TEXT_FIELDS
    }
    return fields | text_fields | {"timestamp": parse_timestamp(fields["timestamp"])}


def parse_events(messages: DataFrame) -> DataFrame:
    """Replace the binary ``value`` with the seven parsed transaction fields, one row per message.

    Missing or unparseable fields are null, and all seven are null if the payload is not a JSON
    object. A number in a string field keeps its exact source text.
    """
    return _with_parsed_event(messages).withColumns(_fields()).drop("_event", "value")


def _message_size() -> Column:
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the seven transaction fields and a ``reason`` for the first schema violation, if any.

    Only the structure is validated. Duplicate ids and negative amounts are handled during cleaning.
    """
    parse_error = F.when(is_json(_message_text()), "not_object").otherwise("malformed")
    reason = (
        F.when(_message_size() == 0, "empty")
        .when(F.isnull("_event"), parse_error)
        .when(F.isnull("_event.id"), "missing_id")
        .when(F.isnull("_event.user_id"), "missing_user")
        .when(F.isnull("amount"), "bad_amount")
        .when(F.isnull("timestamp"), "bad_timestamp")
    )
    return (
        _with_parsed_event(messages)
        .withColumns(_fields())
        .withColumn("reason", reason)
        .drop("_event")
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail schema validation, intact, with their size and ``reason``."""
    invalid_df = validate_messages(messages).filter(F.col("reason").isNotNull())
    return invalid_df.select(
        *messages.columns, _message_size().alias("value_bytes"), "reason"
    )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that are valid after repair, with a new ``value`` referencing the original.

    A missing ``user_id`` falls back to ``userId``, and a quoted numeric ``amount`` is unquoted.
    """
    field_names = [*TRANSACTION_FIELDS, "userId"]
    schema = StructType([StructField(name, StringType()) for name in field_names])
    raw_fields = {
        name: get_raw_field(F.col("_texts")[name], _message_text(), name)
        for name in field_names
    }
    raw_fields["user_id"] = F.coalesce(raw_fields["user_id"], raw_fields.pop("userId"))
    amount = raw_fields.pop("amount")
    other_fields_json = F.to_json(
        F.struct(*(field.alias(name) for name, field in raw_fields.items())), KEEP_NULLS
    )
    payload = F.concat(
        F.lit(_REPLAY_PREFIX),
        F.concat_ws(",", *MESSAGE_KEY),
        F.lit('],"amount":'),
        F.when(amount.rlike(rf"^{JSON_NUMBER}\z"), amount),
        F.overlay(other_fields_json, F.lit(","), 1),
    )
    parsed_df = messages.withColumn("_texts", parse_json(_message_text(), schema))
    validated_df = validate_messages(
        parsed_df.withColumn("value", payload.cast("binary"))
    )
    return validated_df.filter(F.col("reason").isNull()).select(messages.columns)


def mark_replayed_messages(messages: DataFrame) -> DataFrame:
    """Flag ``repair_messages`` output as ``replayed`` and restore its original partition and offset."""
    replay_payload = F.when(
        F.startswith("value", F.lit(_REPLAY_PREFIX.encode())), F.col("value")
    )
    key_text = F.regexp_extract(
        replay_payload.cast("string"), r"^[^\[]*\[(-?\d+,-?\d+)\]", 1
    )
    key_parts = F.split(key_text, ",").try_cast("array<long>")
    original_key = {
        name: F.coalesce(F.get(key_parts, index), name)
        for index, name in enumerate(MESSAGE_KEY)
    }
    return messages.withColumns(
        {**original_key, "replayed": F.get(key_parts, 1).isNotNull()}
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each row's seven transaction fields into a JSON message ``value``.

    JSON does not support NaN or infinity, so those amounts become null. Timestamps are formatted in
    UTC without a zone suffix, and include microseconds only when they are non-zero.
    """
    event_struct = F.struct(*TRANSACTION_FIELDS).withField(
        "amount", finite_or_null(F.col("amount"))
    )

    def serialize(timestamp_format: str) -> Column:
        options = {**KEEP_NULLS, "timeZone": "UTC", "timestampFormat": timestamp_format}
        return F.to_json(event_struct, options)

    is_whole_second = F.unix_micros("timestamp") % MICROS_PER_SECOND == 0
    payload = F.when(is_whole_second, serialize(_ISO_SECONDS_FORMAT)).otherwise(
        serialize(f"{_ISO_SECONDS_FORMAT}.SSSSSS")
    )
    return events.select(payload.cast("binary").alias("value"))
