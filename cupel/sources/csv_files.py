"""Readers for transaction CSV files with a header row and one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import cast_records
from cupel.schemas import TRANSACTION_RECORD_SCHEMA
from cupel.sources.tables import BATCH_BYTES, MAX_FILE_AGE_OPTIONS

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_DIALECT_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Disable column pruning, which can misalign the parser after an empty quoted field.
_READER_OPTIONS = {
    **_DIALECT_OPTIONS,
    "header": "true",
    "recursiveFileLookup": "true",
    "columnPruning": "false",
}


def read_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read CSV files into seven string columns plus ``source_file``.

    Empty and missing fields are null, extra fields are ignored, and only blank lines are skipped.
    """
    records_df = (
        spark.read.schema(TRANSACTION_RECORD_SCHEMA)
        .options(**_READER_OPTIONS)
        .csv(input_dir)
    )
    return records_df.withColumn("source_file", F.col("_metadata.file_path"))


def stream_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the same records as ``read_csv_records``, processing each file once."""
    reader = spark.readStream.schema(TRANSACTION_RECORD_SCHEMA).options(
        **_READER_OPTIONS, **MAX_FILE_AGE_OPTIONS
    )
    records_df = reader.option("maxBytesPerTrigger", BATCH_BYTES).csv(input_dir)
    return records_df.withColumn("source_file", F.col("_metadata.file_path"))


def read_csv_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read CSV files as typed transactions. Unparseable values become null."""
    return cast_records(read_csv_records(spark, input_dir))


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of numbered CSV lines into string columns plus ``file_id``."""
    data_lines_df = lines_df.filter(
        (F.col("line_no") != 1) & F.col("line_text").rlike(r"[^\x00-\x20]")
    )
    record = F.from_csv(
        "line_text", TRANSACTION_RECORD_SCHEMA.simpleString(), _DIALECT_OPTIONS
    )
    return data_lines_df.select("file_id", F.inline(F.array(record)))
