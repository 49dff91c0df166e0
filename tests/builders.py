"""Test DataFrame builders with defaults, so that a test specifies only the relevant fields."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import with_event_date
from cupel.schemas import FEED_NUMERIC_COLUMNS

EVENTS_SCHEMA = (
    "seq long, id string, user_id string, category string, region string, amount double, "
    "event_type string, timestamp timestamp, arrived_at timestamp"
)
QUOTES_SCHEMA = (
    "quote_id long, fetched_at timestamp, id string, symbol string, name string, "
    + ", ".join(f"{name} double" for name in FEED_NUMERIC_COLUMNS)
)
MESSAGES_SCHEMA = "msg_offset long, topic string, partition_id long, broker_ts timestamp, value binary"
RESPONSES_SCHEMA = (
    "response_id long, fetched_at timestamp, http_status int, body string"
)
CSV_LINES_SCHEMA = "file_id long, line_no long, landed_at timestamp, line_text string"
BATCH_LOG_SCHEMA = (
    "log_id long, job_name string, checkpoint_id long, batch_id long, started_at timestamp, "
    "input_rows long, latency_s double"
)
OFFSET_READINGS_SCHEMA = (
    "reading_id long, observed_at timestamp, topic string, partition_id long, "
    "committed_offset long, latest_offset long"
)
TASK_REPORTS_SCHEMA = "report_id long, job_name string, reported_at timestamp, completed_tasks int, failed_tasks int"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = parse_utc("2026-01-01 12:00")


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build raw transactions that default to valid purchases with unique ids."""
    defaults = {"user_id": "ann", "category": "food", "region": "east", "amount": 10.0}
    defaults |= {"event_type": "purchase", "timestamp": NOON, "arrived_at": NOON}
    records = [
        {"seq": n, "id": f"t{n}", **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(records, EVENTS_SCHEMA)


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build the same rows as ``events``, with ``event_date`` added and ``is_anomaly`` set to false."""
    return with_event_date(events(spark, *rows)).withColumn("is_anomaly", F.lit(False))


def make_quotes_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build quotes that default to one snapshot of priced mid-cap coins with no price change."""
    defaults = {
        "fetched_at": NOON,
        "current_price": 1.0,
        "market_cap": 2e9,
        "total_volume": 1.0,
    }
    records = [
        {
            "quote_id": n,
            "id": f"coin{n}",
            "symbol": f"c{n}",
            "name": f"Coin {n}",
            **defaults,
            **row,
        }
        for n, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(records, QUOTES_SCHEMA)


def make_price_change_rows(*percents: float) -> list[dict]:
    """Build quote rows with the given 24-hour percentage price changes."""
    return [{"price_change_percentage_24h": float(percent)} for percent in percents]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts in row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, col: Column | str) -> list:
    """Collect one column's values in row order."""
    return df.select(col).toArrow().column(0).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as deterministically sorted tuples."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in collect_dicts(selected)), key=repr)


def evaluate_column_function(
    spark: SparkSession, function, sql_type: str, values: list
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return column(df, function(F.col("value")))
