"""Gold layer table definitions and publishing to a secondary location."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.numbers import sum_or_zero
from cupel.operators.revenue import daily_aggs, exact_amounts_agg
from cupel.operators.users import user_aggs
from cupel.schemas import DAILY_KEY
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.workspace import run_concurrently

_PARTITION_COLUMNS = {"daily": DATE_PARTITIONING, "users": (), "all_events": ()}

# The event count column and amount column of each gold table.
_METRIC_COLUMNS = {
    "daily": ("total_events", "total_revenue"),
    "users": ("total_orders", "lifetime_value"),
}


def get_gold_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the gold tables by name: ``daily`` (date-partitioned), ``users`` and ``all_events``.

    When ``daily`` covers only purchases, ``all_events`` holds its metrics for all event types.
    """
    return {
        name: Table(spark, f"{folder}/{name}", partition_cols)
        for name, partition_cols in _PARTITION_COLUMNS.items()
    }


def _get_existing_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    tables = {
        name: table
        for name, table in get_gold_tables(spark, folder).items()
        if table.exists()
    }
    if not tables:
        raise ValueError(f"There is no gold table in {folder}")
    return tables


def build_all_events_gold(silver_df: DataFrame) -> DataFrame:
    """Aggregate daily metrics over all event types, including the ``exact`` struct for serving."""
    return silver_df.groupBy(*DAILY_KEY).agg(
        *daily_aggs(), exact_amounts_agg("total_revenue")
    )


def build_user_gold(clean_df: DataFrame) -> DataFrame:
    """Aggregate per-user metrics, including the ``exact`` struct for serving."""
    return clean_df.groupBy("user_id").agg(
        *user_aggs(), exact_amounts_agg("lifetime_value")
    )


def read_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each gold table that exists in ``folder``."""
    return {
        name: table.read()
        for name, table in _get_existing_tables(spark, folder).items()
    }


def write_gold(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named gold tables and read them back. Empty tables keep their schema."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        table = get_gold_tables(spark, folder)[name]
        written_df = table.replace(tables[name])
        if table.partition_by and written_df.isEmpty():
            table.write_empty_partition(None, written_df.schema)
        return written_df

    return run_concurrently(
        spark, **{name: partial(write_table, name) for name in tables}
    )


def list_gold_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the data files in a gold folder with their ``table_name``, ``path`` and ``bytes``."""
    listing_dfs = [
        table.files().select(F.lit(name).alias("table_name"), "path", "bytes")
        for name, table in _get_existing_tables(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, listing_dfs)


def publish_gold(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Overwrite ``gold/`` at the destination with the source's rows and return per-table metrics.

    The copy runs on the executors, so the destination can be any storage that Spark can write to.
    A sibling ``gold_files/`` manifest lists every published file with its size.
    """
    folder = f"{destination}/gold"
    published_dfs = write_gold(folder, **read_gold(spark, source))
    stats_df = Table(spark, f"{destination}/gold_files").replace(
        list_gold_files(spark, folder)
    )
    for name, (count_col, amount_col) in _METRIC_COLUMNS.items():
        totals_df = published_dfs[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(count_col).alias("total_events"),
            F.sum(amount_col).alias("total_amount"),
        )
        stats_df = stats_df.unionByName(totals_df, allowMissingColumns=True)
    return stats_df.groupBy("table_name").agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("row_count", "total_events", "total_amount")
        ],
        F.count("path").alias("file_count"),
        sum_or_zero("bytes").alias("total_bytes"),
    )
