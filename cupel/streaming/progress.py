"""Record streaming query progress in the batch and offset logs that the health metrics read."""

from collections import deque
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cupel.sources.tables import Table

# Kafka reports offsets by topic and partition. Other sources' offsets do not match, and parse as null.
_OFFSETS_SCHEMA = "map<string, map<string, long>>"
_PROGRESS_SCHEMA = f"""
    id string, runId string, batchId long, timestamp timestamp, numInputRows long,
    durationMs struct<triggerExecution: long>, observedMetrics struct<input: struct<rows: long>>,
    sources array<struct<endOffset: {_OFFSETS_SCHEMA}, latestOffset: {_OFFSETS_SCHEMA}>>
"""


def parse_progress(spark: SparkSession, reports: list[str]) -> DataFrame:
    """Parse Spark's JSON progress reports into one row per completed batch."""
    json_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(reports)).alias("report")
    )
    return json_df.select(F.inline(F.array(F.from_json("report", _PROGRESS_SCHEMA))))


def batch_log(progress: DataFrame) -> DataFrame:
    """Return each batch's row count and latency. A query's id is stable for the life of its checkpoint."""
    return progress.select(
        F.xxhash64("runId", "batchId").alias("log_id"),
        F.xxhash64("id").alias("checkpoint_id"),
        F.col("batchId").alias("batch_id"),
        F.col("timestamp").alias("started_at"),
        F.coalesce("observedMetrics.input.rows", "numInputRows").alias("input_rows"),
        (F.col("durationMs.triggerExecution") / 1000).alias("latency_s"),
    )


def offset_log(progress: DataFrame) -> DataFrame:
    """Return the committed and latest offsets for each batch and Kafka partition."""
    partition_offsets = (
        progress.select("*", F.inline("sources"))
        .select("*", F.explode("endOffset").alias("topic", "offsets"))
        .select("*", F.explode("offsets").alias("partition", "committed_offset"))
    )
    return partition_offsets.select(
        F.xxhash64("runId", "batchId", "topic", "partition").alias("reading_id"),
        F.col("timestamp").alias("observed_at"),
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        "committed_offset",
        F.col("latestOffset")[F.col("topic")][F.col("partition")].alias(
            "latest_offset"
        ),
    )


class _ProgressQueue(StreamingQueryListener):
    """Buffers a query's progress reports until they are consumed. Spark retains only the last 100."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query, self._run_id = query, query.runId
        self._reports, self._taken = deque(), set()

    def onQueryStarted(self, event) -> None:
        """Ignore query start events."""

    def onQueryTerminated(self, event) -> None:
        """Ignore query termination events."""

    def onQueryProgress(self, event) -> None:
        """Buffer the progress report if it belongs to this query run."""
        if str(event.progress.runId) == self._run_id:
            self._reports.append(event.progress)

    def take(self) -> list[str]:
        """Drain the queue and return the JSON reports of batches not returned before.

        ``recentProgress`` supplies reports that predate the listener or have not been delivered yet.
        """
        buffered = [self._reports.popleft() for _ in range(len(self._reports))]
        new_reports = {
            report.batchId: report.json
            for report in [*buffered, *self._query.recentProgress]
            if report.batchId not in self._taken and "addBatch" in report.durationMs
        }
        self._taken.update(new_reports)
        return list(new_reports.values())


def await_and_log_progress(
    spark: SparkSession,
    query: StreamingQuery,
    job_name: str,
    log_dir: str,
    flush_seconds: int = 60,
) -> None:
    """Wait for a newly started query to terminate, appending every batch to the logs in ``log_dir``.

    Each job writes to its own partition, so multiple jobs can share the directory.
    """
    queue = _ProgressQueue(query)
    partition = f"job_name={quote(job_name, safe='')}"

    def flush_progress() -> None:
        if reports := queue.take():
            progress = parse_progress(spark, reports)
            Table(spark, f"{log_dir}/batch_log.parquet/{partition}").append(
                batch_log(progress)
            )
            Table(spark, f"{log_dir}/offset_log.parquet/{partition}").append(
                offset_log(progress)
            )

    spark.streams.addListener(queue)
    try:
        flush_progress()
        while not query.awaitTermination(flush_seconds):
            flush_progress()
    finally:
        spark.streams.removeListener(queue)
        flush_progress()
