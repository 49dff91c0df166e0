"""Publish and subscribe to unkeyed messages using Kafka or a file-based broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.schemas import BROKER_MESSAGE_SCHEMA
from cupel.sources.tables import Table
from cupel.workspace import is_new_checkpoint

DEFAULT_TOPIC = "transactions"
# Caps the micro-batch size, which also limits how much is reprocessed after a failure.
MAX_MESSAGES_PER_BATCH = 50_000_000

StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires the Spark Kafka connector.

    ``options`` are passed through to the connector, e.g. credentials or a batch size limit.
    """

    servers: str
    acks: str = "all"
    retries: int = 3
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self,
        spark: SparkSession,
        topic: str,
        starting_offsets: StartingOffsets,
        checkpoint: str,
    ) -> DataFrame:
        """Read a topic as a stream. The connector stores the starting offsets in the checkpoint.

        Each batch is split into offset ranges so multiple tasks can read a hot partition.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
            **self.options,
        }
        return spark.readStream.load(format="kafka", **options).select(
            "topic",
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"),
            "value",
        )

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Publish each row's ``value`` from the executors. Task retries may produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": self.acks,
            "kafka.retries": str(self.retries),
            "topic": topic,
            **self.options,
        }
        messages_df.select("value").write.save(format="kafka", **options)


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores messages in Parquet with their topic, partition, offset and timestamp.

    Use it to replay an archived topic or run without Kafka. It supports one publisher at a time.
    ``options`` are passed to the file stream source, e.g. ``maxFilesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in a topic as a batch."""
        return (
            Table(spark, self.path)
            .read(BROKER_MESSAGE_SCHEMA)
            .filter(F.col("topic") == topic)
        )

    def subscribe(
        self,
        spark: SparkSession,
        topic: str,
        starting_offsets: StartingOffsets,
        checkpoint: str,
    ) -> DataFrame:
        """Read a topic as a stream. Starting offsets are fixed on a checkpoint's first run."""
        end_offsets_df = (
            self.read(spark, topic)
            .groupBy("partition_id")
            .agg(F.max("msg_offset").alias("end"))
        )
        offsets_table = Table(spark, f"{checkpoint}/skipped")
        skip_existing = starting_offsets == "latest"
        if (skip_existing or offsets_table.exists()) and is_new_checkpoint(
            spark, checkpoint
        ):
            offsets_table.replace(end_offsets_df.filter(F.lit(skip_existing)))
        stream_df = Table(spark, self.path).read_stream(
            BROKER_MESSAGE_SCHEMA, **self.options
        )
        messages_df = stream_df.filter(F.col("topic") == topic)
        if not offsets_table.exists():
            return messages_df
        # Small enough to broadcast: one row per topic partition.
        offsets_df = F.broadcast(offsets_table.read(end_offsets_df.schema))
        is_skipped = (messages_df.partition_id == offsets_df.partition_id) & (
            messages_df.msg_offset <= offsets_df.end
        )
        return messages_df.join(offsets_df, is_skipped, "anti")

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Append each row's ``value`` to a topic.

        Each task writes one topic partition. Offsets are increasing but not consecutive.
        """
        spark = messages_df.sparkSession
        next_offset = (
            self.read(spark, topic).agg(F.max("msg_offset") + 1).first()[0] or 0
        )
        Table(spark, self.path).append(
            messages_df.select(
                F.lit(topic).alias("topic"),
                F.spark_partition_id().cast("long").alias("partition_id"),
                (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
                timestamp_literal().alias("broker_ts"),
                "value",
            )
        )


Broker = KafkaBroker | FolderBroker


def open_broker(location: str, options: Mapping[str, str] | None = None) -> Broker:
    """Return a KafkaBroker for ``kafka://host:port[,host:port]``, otherwise a FolderBroker."""
    if location.startswith("kafka://"):
        return KafkaBroker(location.removeprefix("kafka://"), options=options or {})
    return FolderBroker(location, options or {})
