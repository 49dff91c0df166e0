"""Predefined corpus reports. Each takes a Spark session and a directory of input tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.bpe import round_trip
from cupel.llm.decontamination import find_leaks
from cupel.llm.html_extraction import extract_main_text
from cupel.llm.jaccard_join import cluster_near_duplicates
from cupel.llm.lattice_model import (
    adapt_piece_model,
    load_piece_model,
    log10_likelihood,
)
from cupel.llm.quality_classifier import GradeModel, fit_grade_model, grade_documents
from cupel.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    Measures,
    build_rule_report,
)
from cupel.llm.secrets import SecretScanConfig, find_secrets
from cupel.llm.token_counts import count_tokens
from cupel.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from cupel.llm.word_model import count_words, score_by_words
from cupel.queries.inputs import read

JUNK, TOXIC, CLEAN = GRADES = range(3)
# Documents have no repository column, so treat each as its own repository, owned by its source.
DOCUMENT_SCAN = SecretScanConfig(owner="source", repository="doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    report = build_rule_report(read(spark, data_dir, "documents"))
    measures = Measures.stored()
    flag_columns = {
        "base_failed": TOO_SHORT.rejects(measures) | REPEATED_PHRASES.rejects(measures),
        "kept": F.col("rejected_by").isNull(),
    }
    return report.withColumns(flag_columns).drop("rejected_by")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count and ids, with SHA-256 digests of ids and decoded text."""
    vocabulary = load_vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return round_trip(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE tokens and decoded text, for auditing a tokenizer."""
    return encode_with_digests(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (5-word shingle Jaccard >= 0.8)."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def lm_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under word (``base_score``) and lattice models.

    Both models are trained on 80% of the documents. The rest, selected by a checksum of their
    ids, are ``held_out``. Documents with a null id are never held out.
    """
    docs = read(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    word_counts = count_words(docs.filter(~held_out))
    piece_model = load_piece_model(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    score = log10_likelihood(spark, adapt_piece_model(piece_model, word_counts)).alias(
        "score"
    )
    return score_by_words(
        docs, word_counts, "doc_id", held_out.alias("held_out"), score
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        "score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 2,048-token context window."""
    vocabulary = load_vocabulary(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return count_tokens(read(spark, data_dir, "documents"), vocabulary)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, spans, and live and example counts.

    Spans are formatted as ``kind:start:end`` and sorted by start, then pattern order.
    ``base_sha256`` is a digest of the spans of the ``certain`` patterns, which are reported
    regardless of ownership. Those spans cover the full match, so an assignment starts at its
    keyword. All other spans cover only the value.
    """
    kinds = F.lit([pattern.kind for pattern in DOCUMENT_SCAN.patterns])
    certain_kinds = [
        pattern.kind for pattern in DOCUMENT_SCAN.patterns if pattern.certain
    ]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = F.when(kind.isin(certain_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        rank = F.array_position(kinds, kind).alias("rank")
        return F.struct(
            start.alias("start"), rank, kind.alias("kind"), secret["end"].alias("end")
        )

    def format_spans(secrets: Column) -> Column:
        ordered = F.sort_array(F.transform(secrets, to_span))
        spans = F.transform(
            ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read(spark, data_dir, "documents"), DOCUMENT_SCAN).select(
        "doc_id",
        *(
            F.size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_by("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_by("verdict", v)).cast("long").alias(f"n_{v}")
            for v in ("live", "example")
        ),
    )


def fit_model_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> GradeModel:
    """Fit a three-class model on the labelled documents: junk, good quality but toxic, or clean."""
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    labels = read(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return fit_grade_model(docs, labels, len(GRADES))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    return grade_documents(docs, fit_model_from_labels(spark, docs, data_dir), CLEAN)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    leaks = find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("min_distance"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using the content location common to its host's pages."""
    return extract_main_text(read(spark, data_dir, "pages"))
