"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every
stage except the last preserves the document columns, including extra columns of any name.

The first stage drops null, empty and blank texts, and the second drops duplicate rows. Later stages
pass such rows through, and null or empty texts produce no tokens. Nulls in other columns are
preserved, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.decontamination import decontaminate
from cupel.llm.jaccard_join import drop_near_duplicates
from cupel.llm.quality_classifier import filter_by_grade
from cupel.llm.queries import (
    CLEAN,
    DOCUMENT_SCAN,
    encode_with_digests,
    fit_model_from_labels,
)
from cupel.llm.secrets import redact_secrets
from cupel.queries.inputs import read
from cupel.workspace import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using a classifier trained on the ``labels`` table."""
    return filter_by_grade(docs, fit_model_from_labels(spark, docs, data_dir), CLEAN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the ``benchmark`` table."""
    return decontaminate(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials, except widely copied example values, and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, DOCUMENT_SCAN)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and compute digests of its token IDs and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("jaccard_join", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
