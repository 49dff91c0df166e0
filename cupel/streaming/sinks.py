"""Idempotent streaming sinks that keep a table correct when a batch is replayed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cupel.operators.batches import BATCH_SECONDS
from cupel.sources.change_log import ChangeLog
from cupel.sources.tables import (
    SNAPSHOT_PARTITIONING,
    DATE_PARTITIONING,
    Table,
    create_empty_df,
)
from cupel.workspace import is_new_checkpoint

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]

# There is no watermark, so state is never evicted and must be able to grow beyond the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ADAPTIVE_CACHE_CONFIG_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class StreamOutput:
    """A job's output table path, the checkpoint tied to that table, and the trigger interval.

    With ``interval=None`` the job processes all available data and then stops.
    """

    path: str
    checkpoint: str
    interval: str | None = f"{BATCH_SECONDS} seconds"

    def writer(
        self, stream: DataFrame, output_mode: str, adopt_table: bool = False
    ) -> DataStreamWriter:
        """Create a stream writer with this checkpoint and trigger.

        A new checkpoint reprocesses its input and restarts batch ids at 0, so it may write to a
        non-empty table only if ``adopt_table`` is set.
        """
        spark = stream.sparkSession
        needs_empty_table = not adopt_table and is_new_checkpoint(
            spark, self.checkpoint
        )
        if needs_empty_table and Table(spark, self.path).has_files():
            raise ValueError(f"{self.path} was filled under another checkpoint")
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


@dataclass(frozen=True)
class StreamJob:
    """A started query, its output table, and the schema and view used to read the result."""

    query: StreamingQuery
    table: Table
    schema: StructType
    view: Transform = _identity

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return its result."""
        self.query.awaitTermination()
        return self.view(self.table.read(self.schema))

    def follow(self, bounded: bool = True) -> DataFrame:
        """Read an append-only job's output table as a stream for a downstream job."""
        self.table.create_folder()
        return self.table.read_stream(self.schema, bounded)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this block, without overriding session settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def make_caching_writer(
    write_batch: BatchWriter, prepare: Transform = _identity
) -> BatchWriter:
    """Wrap ``write_batch`` to cache each prepared batch during the write, so it is computed only once."""

    def write_cached(batch: DataFrame, batch_id: int) -> None:
        # This is the stream's own session. Without the setting, a cached rebalance cannot split partitions.
        batch.sparkSession.conf.set(_ADAPTIVE_CACHE_CONFIG_KEY, "true")
        cached_batch = prepare(batch).persist()
        try:
            write_batch(cached_batch, batch_id)
        finally:
            cached_batch.unpersist()

    return write_cached


def infer_output_schema(stream: DataFrame, transform: Transform) -> StructType:
    """Return the schema produced by applying ``transform`` to the stream's batches."""
    return transform(create_empty_df(stream.sparkSession, stream.schema)).schema


def start_update_stream(
    stream: DataFrame,
    output: StreamOutput,
    write_batch: BatchWriter,
    prepare: Transform = _identity,
) -> StreamingQuery:
    """Start a stateful stream in update mode, calling ``write_batch`` on each non-empty prepared batch.

    Each batch is first staged in the checkpoint directory. This updates the state only once, however
    often ``write_batch`` reads the rows, and lets adaptive query execution, which Spark disables
    within a stateful batch, split skewed partitions.
    """
    staging_table = Table(stream.sparkSession, f"{output.checkpoint}/batch")

    def stage_and_write(batch: DataFrame, batch_id: int) -> None:
        staged_batch = staging_table.overwrite(prepare(batch))
        if not staged_batch.isEmpty():
            write_batch(staged_batch, batch_id)

    with _use_rocksdb_state_store(stream.sparkSession):
        return output.writer(stream, "update").foreachBatch(stage_and_write).start()


class IdempotentAppender:
    """Appends batches to a table, with their ``batch_id``, without duplicating rows on replay.

    Only the first batch after a start can be a replay. It is anti-joined on the unique ``keys``
    against the rows already written for that batch, which also completes a partial write.
    Batches that are already ``balanced`` for the table are written without a shuffle.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], balanced: bool = False
    ) -> None:
        self._table = table
        self._keys = list(keys)
        self._balanced = balanced
        self._may_be_replay = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = _with_batch_id(batch, batch_id)
        if self._may_be_replay and self._table.exists():
            existing = self._table.read_partitions_of(rows).filter(
                F.col("batch_id") == batch_id
            )
            self._table.append(
                rows.join(existing, self._keys, "anti").select(rows.columns)
            )
        else:
            self._table.append(rows, self._balanced)
        self._may_be_replay = False


def append_stream(stream: DataFrame, output: StreamOutput) -> StreamJob:
    """Append a stateless stream through Spark's file sink, which commits a batch exactly once."""
    query = output.writer(stream, "append").start(output.path, format="parquet")
    return StreamJob(query, Table(stream.sparkSession, output.path), stream.schema)


def replace_each_batch(
    aggregate: DataFrame, output: StreamOutput, finish: Transform = _identity
) -> StreamJob:
    """Overwrite the table with the complete aggregate after each batch. Intended for low-cardinality keys."""
    table = Table(aggregate.sparkSession, output.path, SNAPSHOT_PARTITIONING)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        table.replace_snapshot(finish(batch))

    query = output.writer(aggregate, "complete").foreachBatch(write_batch).start()
    return StreamJob(query, table, infer_output_schema(aggregate, finish))


def upsert_each_batch(
    aggregate: DataFrame, output: StreamOutput, keys: Sequence[str]
) -> StreamJob:
    """Upsert each batch's changed aggregate rows into a table partitioned by ``event_date``."""
    table = Table(aggregate.sparkSession, output.path, DATE_PARTITIONING)
    query = start_update_stream(
        aggregate, output, lambda updates, _: table.upsert(updates, keys)
    )
    return StreamJob(query, table, aggregate.schema)


def log_each_batch(
    aggregate: DataFrame,
    output: StreamOutput,
    keys: Sequence[str],
    view_name: str,
    finish: Transform,
) -> StreamJob:
    """Append each batch's changed aggregate rows to a ``ChangeLog``.

    The catalog view ``view_name`` exposes one row per key once the first batch is written.
    """
    log = ChangeLog(aggregate.sparkSession, output.path, tuple(keys))
    create_view = cache(lambda: log.create_view(view_name, aggregate.schema))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        log.append(updates, batch_id)
        create_view()

    if log.table.has_files():
        create_view()
    query = start_update_stream(aggregate, output, write_batch)
    schema = log.stored_schema(aggregate.schema)
    return StreamJob(
        query, log.table, schema, lambda versions: finish(log.current(versions))
    )


def accumulate_each_batch(
    stream: DataFrame,
    output: StreamOutput,
    aggregate_batch: Transform,
    keys: Sequence[str],
    merge_aggs: Sequence[Column],
) -> StreamJob:
    """Aggregate each batch by key, and merge it exactly once into running totals partitioned by date."""
    table = Table(stream.sparkSession, output.path, DATE_PARTITIONING)

    def write_batch(deltas: DataFrame, batch_id: int) -> None:
        table.accumulate(deltas, keys, merge_aggs, batch_id)

    query = start_update_stream(stream, output, write_batch, aggregate_batch)
    return StreamJob(query, table, infer_output_schema(stream, aggregate_batch))
