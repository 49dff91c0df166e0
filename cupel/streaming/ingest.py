"""Ingest a topic of JSON transactions into the event table, the quarantine and three-sigma alerts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.anomalies import (
    SIGMAS,
    compute_global_stats,
    flag_threshold_anomalies,
)
from cupel.operators.cleaning import with_event_date
from cupel.operators.messages import get_invalid_messages, parse_events
from cupel.schemas import MESSAGE_KEY
from cupel.sources.broker import DEFAULT_TOPIC, Broker, StartingOffsets
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.streaming.sinks import (
    IdempotentAppender,
    StreamJob,
    StreamOutput,
    append_stream,
    make_caching_writer,
)

logger = logging.getLogger(__name__)


def log_batch(batch_id: int, rows: int) -> None:
    """Log the id and row count of a written batch."""
    logger.info("Batch %d: %d rows written", batch_id, rows)


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages and add the event date and anomaly flag, without cleaning."""
    return flag_threshold_anomalies(with_event_date(parse_events(messages)))


def _backfill_gold(gold: Table, table: Table, schema: StructType) -> None:
    """Append the table's rows that are missing from gold. Only dates whose row counts differ are compared."""
    source_df, gold_df = table.read(schema), gold.read(schema)
    count_diff = (
        source_df.groupBy(*DATE_PARTITIONING)
        .count()
        .exceptAll(gold_df.groupBy(*DATE_PARTITIONING).count())
    )
    if dates := table.partitions_of(count_diff):
        source_df, gold_df = (
            df.filter(table.in_partitions(dates)) for df in (source_df, gold_df)
        )
        gold.append(
            source_df.join(gold_df, list(MESSAGE_KEY), "anti").select(schema.names)
        )


def start_ingest(
    spark: SparkSession,
    source: Broker,
    output: StreamOutput,
    *,
    topic: str = DEFAULT_TOPIC,
    gold: str | None = None,
    starting_offsets: StartingOffsets = "latest",
    table_format: str = "parquet",
    report: Callable[[int, int], None] = log_batch,
) -> StreamJob:
    """Append each message exactly once to an event table partitioned by ``event_date``.

    Each batch is also appended to ``gold``, if given, and ``report`` is then called with the batch
    id and row count. Empty batches are skipped. A gold location that is new or has missed some
    runs is backfilled first.
    ``starting_offsets`` applies only to a new checkpoint. When starting from the latest offsets, a
    new checkpoint may reuse an existing table, since no message is reprocessed.
    """
    events = decode_events(
        source.subscribe(spark, topic, starting_offsets, output.checkpoint)
    )
    tables = [
        Table(spark, path, DATE_PARTITIONING, table_format)
        for path in (output.path, gold)
        if path
    ]
    table = tables[0]
    appenders = [
        IdempotentAppender(target, MESSAGE_KEY, balanced=True) for target in tables
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if row_count := batch.count():
            for append in appenders:
                append(batch, batch_id)
            report(batch_id, row_count)

    writer = output.writer(events, "append", adopt_table=starting_offsets == "latest")
    if gold and table.has_files():
        _backfill_gold(
            tables[1], table, StructType([*events.schema]).add("batch_id", "long")
        )
    query = writer.foreachBatch(make_caching_writer(write_batch, table.balance)).start()
    return StreamJob(query, table, events.schema)


def start_quarantine(messages: DataFrame, output: StreamOutput) -> StreamJob:
    """Quarantine messages that fail schema validation, with their original bytes and the reason."""
    return append_stream(get_invalid_messages(messages), output)


def start_sigma_alerts(
    messages: DataFrame,
    history: DataFrame,
    output: StreamOutput,
    sigmas: float = SIGMAS,
) -> StreamJob:
    """Append an alert for each message whose amount is over ``sigmas`` standard deviations from the mean.

    The baseline is computed from the cleaned ``history`` on the first start, stored in the checkpoint
    directory and never updated, so that z-scores are stable across restarts. A baseline with a zero
    or null standard deviation raises no alerts.
    """
    history_stats = compute_global_stats(history)
    baseline_table = Table(history.sparkSession, f"{output.checkpoint}/baseline")
    baseline = (
        baseline_table.read(history_stats.schema).first()
        or baseline_table.replace(history_stats).first()
    )
    mean = F.lit(baseline.amount_mean).cast("double")
    stddev = F.lit(baseline.amount_stddev or float("inf"))
    deviation = F.col("amount") - mean
    alerts = parse_events(messages).filter(F.abs(deviation) > sigmas * stddev)
    z_score = (deviation / stddev).alias("z_score")
    return append_stream(
        alerts.select(*MESSAGE_KEY, "id", "user_id", "amount", z_score), output
    )
