"""Data quality queries that audit the input and the effects of cleaning and anomaly flagging."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import anomalies, audits, cleaning
from cupel.queries import inputs
from cupel.sources.csv_files import parse_csv_lines
from cupel.sources.tables import Table
from cupel.workspace import make_unique_path, materialize


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows excluded from silver and return them with their rejection reasons."""
    rejected_df = cleaning.get_rejected_transactions(inputs.events(spark, data_dir))
    quarantine_df = Table(spark, make_unique_path(spark, "rejected")).replace(
        rejected_df
    )
    return quarantine_df.select("seq", "id", "user_id", "reason", "first_seq")


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and flag those for which deduplication drops every valid record."""
    return audits.find_duplicate_ids(inputs.events(spark, data_dir))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts and revenue across the stream, silver and the purchases table."""
    return audits.reconcile_paths(inputs.events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by event date to show how long each date receives late data."""
    return audits.summarize_late_arrivals(inputs.events(spark, data_dir))


def anomaly_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streaming fixed-threshold rule with the batch three-sigma rule."""
    return anomalies.compare_rules(inputs.silver(spark, data_dir, "region", "category"))


def anomaly_flag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three-sigma flags from each nightly run that change once later data is included."""
    clean_df = inputs.read_clean_transactions(spark, data_dir).select(
        "arrived_at", "amount"
    )
    return anomalies.measure_flag_drift(materialize(clean_df))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    records = parse_csv_lines(inputs.read(spark, data_dir, "csv_lines"))
    return audits.infer_column_types(records, "file_id")
