"""Full and incremental batch ETL from raw CSV files to the gold tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.numbers import sum_or_zero
from cupel.operators.anomalies import flag_sigma_anomalies
from cupel.operators.cleaning import clean_records
from cupel.plans.gold import (
    build_all_events_gold,
    get_gold_tables,
    build_user_gold,
    write_gold,
)
from cupel.sources.csv_files import read_csv_records, stream_csv_records
from cupel.sources.tables import DATE_PARTITIONING, Table, check_no_input_overwrite
from cupel.streaming.sinks import StreamOutput, append_stream
from cupel.workspace import staged

logger = logging.getLogger(__name__)

_RUN_LOG = (
    "run_no int, records_added long, bronze_rows long, "
    "silver_rows long, gold_users long, gold_revenue double"
)


def _build_gold(clean_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    gold_dfs = write_gold(
        folder,
        daily=build_all_events_gold(flag_sigma_anomalies(clean_df)),
        users=build_user_gold(clean_df),
    )
    return {name: df.drop("exact") for name, df in gold_dfs.items()}


def run_batch_etl(
    spark: SparkSession, job_name: str, raw: str, gold: str
) -> dict[str, DataFrame]:
    """Rebuild ``daily/`` and ``users/`` in the gold folder from all CSV files under ``raw``.

    The files are parsed and deduplicated once, and both tables are built from the staged result.
    """
    raw_df = read_csv_records(spark, raw)
    check_no_input_overwrite(
        raw_df, *(table.path for table in get_gold_tables(spark, gold).values())
    )
    with staged(clean_records(raw_df).drop("id", "event_type")) as clean_df:
        gold_dfs = _build_gold(clean_df, gold)
    for name, df in gold_dfs.items():
        logger.info("%s wrote %d rows to %s/%s", job_name, df.count(), gold, name)
    return gold_dfs


def run_incremental_etl(spark: SparkSession, raw: str, root: str) -> DataFrame:
    """Append new files under ``raw`` to bronze, rebuild silver and gold, and log the run.

    The bookmark is a streaming checkpoint, so each file is ingested into bronze exactly once even
    if a run fails. The rebuild is skipped when the last completed run already covered all of
    bronze. Returns the full run log.
    """
    output = StreamOutput(f"{root}/bronze", f"{root}/bookmark", interval=None)
    bronze_df = append_stream(stream_csv_records(spark, raw), output).finish()
    bronze_count = bronze_df.count()

    log_table = Table(spark, f"{root}/runs")
    log_schema = StructType.fromDDL(_RUN_LOG)
    metrics_df = log_table.read(log_schema).orderBy(F.desc("run_no")).limit(1)
    last_run = metrics_df.first()
    if last_run is None or last_run.bronze_rows != bronze_count:
        silver_df = Table(spark, f"{root}/silver", DATE_PARTITIONING).replace(
            clean_records(bronze_df)
        )
        metrics_df = _build_gold(silver_df, f"{root}/gold")["users"].agg(
            sum_or_zero("total_orders").alias("silver_rows"),
            F.count("*").alias("gold_users"),
            sum_or_zero("lifetime_value").alias("gold_revenue"),
        )
    progress_cols = {
        "run_no": F.lit(last_run.run_no + 1 if last_run else 1),
        "records_added": F.lit(
            bronze_count - (last_run.bronze_rows if last_run else 0)
        ),
        "bronze_rows": F.lit(bronze_count),
    }
    log_table.append(metrics_df.withColumns(progress_cols).to(log_schema))
    return log_table.read(log_schema)
