"""Readers for the query input tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.anomalies import flag_sigma_anomalies
from cupel.operators.cleaning import clean_transactions
from cupel.sources.broker import FolderBroker
from cupel.sources.tables import Table
from cupel.streaming.sinks import StreamOutput
from cupel.workspace import make_unique_path, materialize, staged

# Default reporting period. Churn is measured at its end.
PERIOD_START = datetime(2025, 12, 1, tzinfo=UTC)
PERIOD_END = datetime(2026, 2, 1, tzinfo=UTC)
# Default load boundaries for backfills.
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
MID_JANUARY = datetime(2026, 1, 16, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return Table(spark, f"{data_dir}/{name}.parquet").read()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read an input table as a stream."""
    return Table(spark, f"{data_dir}/{name}.parquet").read_stream(bounded=bounded)


def broker(data_dir: str) -> FolderBroker:
    """Return a broker backed by the archived topic messages."""
    return FolderBroker(f"{data_dir}/topic_messages.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions."""
    return read(spark, data_dir, "txn_events")


def read_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the transactions."""
    return clean_transactions(events(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return cleaned amounts and ``columns`` with the three-sigma anomaly flag.

    The cleaned rows are materialized so that deduplication runs only once.
    """
    return flag_sigma_anomalies(
        materialize(read_clean_transactions(spark, data_dir).select("amount", *columns))
    )


@contextmanager
def staged_silver(
    spark: SparkSession, data_dir: str, *columns: str
) -> Iterator[DataFrame]:
    """Like ``silver``, but delete the staged copy on exit. Write any results inside the block."""
    with staged(
        read_clean_transactions(spark, data_dir).select("amount", *columns)
    ) as df:
        yield flag_sigma_anomalies(df)


def create_available_now_output(spark: SparkSession, name: str) -> StreamOutput:
    """Create a stream output with new table and checkpoint paths and an available-now trigger."""
    root = make_unique_path(spark, name)
    return StreamOutput(f"{root}/table", f"{root}/checkpoint", interval=None)
