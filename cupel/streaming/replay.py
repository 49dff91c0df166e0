"""Ingest valid messages, and quarantine invalid ones for repair and replay."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import utc_date
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.cleaning import with_event_date
from cupel.operators.messages import (
    validate_messages,
    repair_messages,
    mark_replayed_messages,
)
from cupel.schemas import BROKER_MESSAGE_SCHEMA, MESSAGE_KEY, TRANSACTION_FIELDS
from cupel.sources.broker import DEFAULT_TOPIC, Broker, FolderBroker, StartingOffsets
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.streaming.ingest import decode_events
from cupel.streaming.sinks import (
    IdempotentAppender,
    StreamJob,
    StreamOutput,
    make_caching_writer,
    infer_output_schema,
)
from cupel.workspace import staged


def _get_valid_events(validated: DataFrame) -> DataFrame:
    events = validated.filter(F.col("reason").isNull()).drop("value", "reason")
    return flag_threshold_anomalies(with_event_date(events))


def _exclude_replayed_events(events: DataFrame, table: Table) -> DataFrame:
    """Drop events already replayed into the table, reading only the matching date partitions."""
    existing = table.read_partitions_of(
        events.select(*MESSAGE_KEY, "replayed", *DATE_PARTITIONING)
    )
    return events.join(existing.filter("replayed"), list(MESSAGE_KEY), "anti")


@dataclass(frozen=True)
class QuarantiningIngest:
    """Ingests a topic into an event table, routing invalid messages to a quarantine.

    Repaired messages are republished to the topic. If the source is read-only, such as an archive,
    they go to the ``stand_in`` folder instead, which is streamed along with the topic.
    """

    broker: Broker
    output: StreamOutput
    quarantine: str
    topic: str = DEFAULT_TOPIC
    stand_in: FolderBroker | None = None

    def start(
        self, spark: SparkSession, starting_offsets: StartingOffsets = "earliest"
    ) -> StreamJob:
        """Append valid messages to the event table, and invalid ones, unmodified, to the quarantine.

        A repaired message keeps its original partition and offset and is marked as ``replayed``.
        It is written only once, even if it was published several times.
        """
        messages = self.broker.subscribe(
            spark, self.topic, starting_offsets, self.output.checkpoint
        )
        if self.stand_in:
            replay_table = Table(spark, self.stand_in.path)
            replay_table.create_folder()
            messages = messages.unionByName(
                replay_table.read_stream(BROKER_MESSAGE_SCHEMA)
            )
        validated = validate_messages(mark_replayed_messages(messages))
        table = Table(spark, self.output.path, DATE_PARTITIONING)
        append_events = IdempotentAppender(table, MESSAGE_KEY)
        append_to_quarantine = IdempotentAppender(
            Table(spark, self.quarantine, ("broker_date",)), MESSAGE_KEY
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            invalid_messages = batch.filter(F.col("reason").isNotNull()).drop(
                *TRANSACTION_FIELDS
            )
            append_to_quarantine(
                invalid_messages.withColumn("broker_date", utc_date("broker_ts")),
                batch_id,
            )
            events = _get_valid_events(batch)
            repaired = _exclude_replayed_events(events.filter("replayed"), table)
            deduplicated = repaired.dropDuplicates(list(MESSAGE_KEY))
            append_events(
                events.filter("NOT replayed").unionByName(deduplicated), batch_id
            )

        query = (
            self.output.writer(validated, "append")
            .foreachBatch(make_caching_writer(write_batch))
            .start()
        )
        return StreamJob(
            query, table, infer_output_schema(validated, _get_valid_events)
        )

    def replay(self, spark: SparkSession) -> int:
        """Publish the quarantined messages that can be repaired and are not in the table yet.

        Returns the number published. The quarantine retains every message and its failure reason.
        """
        repaired = repair_messages(
            Table(spark, self.quarantine).read(BROKER_MESSAGE_SCHEMA)
        )
        events = decode_events(
            mark_replayed_messages(repaired.withColumn("message", F.col("value")))
        )
        with staged(events.drop(*TRANSACTION_FIELDS)) as staged_events:
            pending = _exclude_replayed_events(
                staged_events, Table(spark, self.output.path, DATE_PARTITIONING)
            )
            if count := pending.count():
                messages = pending.select(F.col("message").alias("value"))
                (self.stand_in or self.broker).publish(messages, self.topic)
        return count
