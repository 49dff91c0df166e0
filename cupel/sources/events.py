"""Reader for typed transactions stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.schemas import ARRIVAL_ORDER_KEYS


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions, adding file path and row index if they have no arrival order key."""
    events_df = spark.read.parquet(path)
    if any(
        set(order_key) <= set(events_df.columns) for order_key in ARRIVAL_ORDER_KEYS
    ):
        return events_df
    return events_df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "source_row": F.col("_metadata.row_index"),
        }
    )
