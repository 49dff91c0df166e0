"""Corpus-wide word counts and the smoothed unigram model built from them.

Text is split on ASCII whitespace, with A to Z lowercased. Each text ends with one end-of-text
token, represented by the empty string.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    MEGABYTE,
    apply_to_texts,
    as_lists,
    as_struct,
    lengths_to_offsets,
    iter_slices,
)
from cupel.llm.frames import find_frequency_cutoff, sanitize_text
from cupel.llm.shipping import ship_package
from cupel.workspace import materialize

_SLICE_BYTES = 8 * MEGABYTE
_MAX_HEAD_TOKEN_LENGTH = 32


def tokenise(texts: pa.Array) -> pa.ListArray:
    """Split each text in a batch into tokens."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the documents and its ``count``, materialized for reuse.

    Counts are pre-aggregated within each task, so a frequent word adds no more shuffle data than a
    rare one.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch.column(0), _SLICE_BYTES):
                token_counts = tokenise(texts).flatten().value_counts()
                yield pa.record_batch(token_counts.flatten(), ["token", "count"])

    ship_package(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_tokens, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def score_by_words(
    docs: DataFrame,
    counts: DataFrame,
    *passthrough_cols: Column | str,
    smoothing: float = 0.5,
    head_tokens: int = 1 << 18,
) -> DataFrame:
    """Return each document's ``passthrough_cols`` and its log-likelihood under the unigram model.

    ``word_score`` sums log10((c + s) / (N + s (V + 1))) over the text's ``n_tokens`` tokens, where
    c is the token's count, s the smoothing, N (``train_tokens``) the total token count and V the
    vocabulary size. ``n_known`` is the number of in-vocabulary tokens. A null or empty text has
    only its end-of-text token. Rows with null or duplicate ids are kept, other columns are
    ignored, and empty input produces empty output.

    The most frequent tokens (up to ``head_tokens``, each at most 32 bytes) are broadcast and looked
    up map-side. Only the remaining tokens are joined with the counts, so every token is scored and
    common words cannot skew the join.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    short_tokens = counts.filter(F.octet_length("token") <= _MAX_HEAD_TOKEN_LENGTH)
    head_counts = short_tokens.filter(
        F.col("count") > find_frequency_cutoff(short_tokens, "count", head_tokens)
    )
    head_bc = docs.sparkSession.sparkContext.broadcast(
        head_counts.toArrow().combine_chunks()
    )

    def score_head_tokens(texts: pa.Array) -> pa.Array:
        token_lists = tokenise(texts)
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        head_idx = (
            pc.index_in(tokens, head_bc.value["token"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        log_counts = np.append(
            np.log10(head_bc.value["count"].to_numpy() + smoothing), 0.0
        )
        return as_struct(
            n_tokens=np.diff(offsets).astype(np.int64),
            head_sum=np.add.reduceat(log_counts[head_idx], offsets[:-1]),
            rare=as_lists(
                tokens.filter(head_idx < 0), lengths_to_offsets(head_idx < 0)[offsets]
            ),
        )

    head_schema = "struct<n_tokens: long, head_sum: double, rare: array<string>>"
    head_scores = docs.select(
        F.struct(*(passthrough_cols or ["doc_id"])).alias("carried"),
        apply_to_texts(score_head_tokens, "text", head_schema, _SLICE_BYTES).alias(
            "head"
        ),
    )
    indexed_docs = materialize(
        head_scores.select(
            "carried", "head.*", F.monotonically_increasing_id().alias("row")
        )
    )
    tail_scores = (
        indexed_docs.select("row", F.explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_tail"),
            F.sum(F.log10(F.col("count") + smoothing)).alias("sum"),
        )
    )
    n_unknown = F.col("n_rare") - F.coalesce("n_tail", F.lit(0))
    log_numerator_sum = (
        F.col("head_sum")
        + F.coalesce("sum", F.lit(0))
        + n_unknown * np.log10(smoothing)
    )
    log_denominator = np.log10(total_tokens + smoothing * (vocab_size + 1))
    return (
        indexed_docs.withColumn("n_rare", F.size("rare"))
        .join(tail_scores, "row", "left")
        .select(
            "carried.*",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (log_numerator_sum - F.col("n_tokens") * log_denominator).alias(
                "word_score"
            ),
        )
    )
