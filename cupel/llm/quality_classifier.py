"""A quality classifier for graded ratings: ordinal regression on hashed text features.

All grades share one weight per feature, giving each text a single score. Ordered thresholds map
that score to an expected grade and to the probability of reaching each grade, so a corpus can be
filtered at any cutoff without refitting.

Features are binary and identified by 64-bit hashes. They cover words, word prefixes (stems), and
thresholded text statistics (uppercase letters, digits, punctuation, repetition).
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    Words,
    apply_to_texts,
    as_lists,
    chain,
    enumerate_segments,
    from_bytes,
    mix64,
    lengths_to_offsets,
    apply_to_texts_iter,
    to_bytes,
)
from cupel.llm.frames import sanitize_text
from cupel.llm.ordinal import fit_cumulative_logit, compute_grade_log_ratios
from cupel.workspace import staged

_STEM_BYTES = range(4, 9)
_CHARACTER_CLASSES = (ascii_uppercase, digits, punctuation, "#*$%&|<>", "!?", "|", "\n")
_IS_IN_CLASS = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)]
)
_CHARACTER_LEVELS = 2.0 ** (np.arange(-24, 0) / 4)
_REPEAT_LEVELS = np.arange(1, 32) / 32


def _extract_stems(
    words: Words, text_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and prefix hash of each word longer than ``length`` bytes.

    A word does not count as its own stem, so a benign word is not penalised for being a prefix of
    an offensive one.
    """
    indices = np.flatnonzero(words.lengths > length)
    long_words = words._replace(
        starts=words.starts[indices], lengths=words.lengths[indices]
    )
    return text_ids[indices], long_words.hashes(length) + np.uint64(length)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature hash) pairs for a batch. Pairs are not deduplicated."""
    words = Words.alphanumeric(texts)
    n_words = np.diff(words.offsets)
    (text_ids, positions), hashes = enumerate_segments(n_words), words.hashes()
    stems = [_extract_stems(words, text_ids, length) for length in _STEM_BYTES]

    data, offsets = to_bytes(texts)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    char_ratios = (
        np.array(byte_counts) @ _IS_IN_CLASS / np.maximum(np.diff(offsets), 1)[:, None]
    )
    indicators = [
        (char_ratios[:, :, None] >= _CHARACTER_LEVELS).reshape(len(texts), -1)
    ]
    ngrams = mix64(text_ids.astype(np.uint64))
    n_following = n_words[text_ids] - positions - 1
    for shift in range(3):
        ngrams = chain(ngrams, np.roll(hashes, -shift))
        is_repeated = pd.Index(ngrams).duplicated() & (n_following >= shift)
        repeat_counts = np.bincount(text_ids[is_repeated], minlength=len(texts))
        indicators.append(
            (repeat_counts / np.maximum(n_words, 1))[:, None] >= _REPEAT_LEVELS
        )
    indicator_text_ids, indicator_ids = np.hstack(indicators).nonzero()

    groups = (
        (text_ids, hashes),
        *stems,
        (indicator_text_ids, indicator_ids.astype(np.uint64)),
    )
    text_ids, features = map(np.concatenate, zip(*groups, strict=True))
    return text_ids, features.view(np.int64)


def _extract_known_features(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, vocabulary index) pairs."""
    text_ids, features = _extract_features(texts)
    feature_ids = vocabulary.get_indexer(features)
    pairs = np.sort(pd.unique((text_ids << 32 | feature_ids)[feature_ids >= 0]))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_ids, features = _extract_features(texts)
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    return as_lists(features[np.argsort(text_ids, kind="stable")], offsets)


@dataclass(frozen=True)
class GradeModel:
    """A fitted ordinal model with one weight per feature hash and one threshold per grade above 0."""

    features: pd.Index
    weights: np.ndarray
    thresholds: list[float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the text's linear score, or ``-inf`` if it is null, empty or only whitespace."""

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids = _extract_known_features(texts, self.features)
            scores = np.bincount(text_ids, self.weights[feature_ids], len(texts))
            is_blank = pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy() == 0
            return pa.array(np.where(is_blank, -np.inf, scores))

        return apply_to_texts(score_batch, text, "double")

    def reaches(self, score: Column, grade: int) -> Column:
        """Return the probability that a text with this score has at least the given grade."""
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(f"The grade must be from 1 to {len(self.thresholds)}")
        return 1 / (1 + F.exp(self.thresholds[grade - 1] - score))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    min_chi2: float = 12.0,
    ridge: float = 4.0,
) -> GradeModel:
    """Fit the model to ``ratings``, with columns ``doc_id`` and ``grade`` (0 to ``n_grades - 1``).

    Up to ``max_examples`` rated documents are sampled by hash. Feature selection runs in Spark and
    keeps every feature with a chi-squared statistic of at least ``min_chi2``. The model is then
    fitted on a sparse binary design matrix. Features whose frequency varies more between grades are
    regularised less (following Wang and Manning, 2012), so a single offensive word can outweigh
    hundreds of weakly positive words in a long text.

    Ratings with a null, an out-of-range grade or no matching document are ignored. Ratings are
    deduplicated by id and by text, keeping the lowest grade. With no training examples, the model
    predicts the top grade.
    """
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("long"))
        .where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_ratings), "doc_id")
        .where(F.col("text") != "")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("grade").alias("grade"))
    )
    with staged(examples) as examples:
        features = _select_features(examples, min_chi2)
        rows, columns, grades = _build_design_matrix(examples, features)
    if not len(grades):
        return GradeModel(features, np.zeros(0), [-1e300] * (n_grades - 1))
    design = rows, columns, grades, len(features)
    scales = compute_grade_log_ratios(*design) ** 2
    weights, thresholds = fit_cumulative_logit(*design, n_grades, ridge, scales)
    return GradeModel(features, weights, thresholds.tolist())


def _select_features(examples: DataFrame, min_chi2: float) -> pd.Index:
    """Select features associated with the grade by Pearson's chi-squared test, sorted by hash."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    total = sum(grade_counts.values())
    doc_freq = F.count("*")
    chi2_terms = [
        (F.count_if(F.col("grade") == grade) - doc_freq * grade_count / total) ** 2
        / grade_count
        for grade, grade_count in sorted(grade_counts.items())
    ]
    chi2 = F.try_divide(
        sum(chi2_terms, F.lit(0.0)) * total**2, doc_freq * (total - doc_freq)
    )
    features = F.array_distinct(
        apply_to_texts_iter(_extract_feature_lists, "text", "array<long>")
    )
    selected_features = (
        examples.select("grade", F.explode(features).alias("feature"))
        .groupBy("feature")
        .agg(chi2.alias("evidence"))
        .where(F.col("evidence") >= min_chi2)
        .select("feature")
    )
    return pd.Index(np.sort(selected_features.toArrow()["feature"].to_numpy()))


def _build_design_matrix(
    examples: DataFrame, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix as (example index, feature index) pairs, plus each example's grade.

    There are millions of pairs, so they are collected and stored in the smallest integer dtype that
    fits. Examples are ordered by text hash, making the result independent of partitioning.
    """
    dtype = np.min_scalar_type(len(features)).newbyteorder("<")

    def pack_feature_ids(texts: pa.Array) -> pa.Array:
        text_ids, feature_ids = _extract_known_features(texts, features)
        offsets = (
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
            * dtype.itemsize
        )
        return from_bytes(feature_ids.astype(dtype).view(np.uint8), offsets).cast(
            pa.binary()
        )

    packed_features = apply_to_texts(pack_feature_ids, "text", "binary").alias(
        "present"
    )
    rows = sorted(
        examples.select(F.xxhash64("text"), "grade", packed_features).collect()
    )
    row_ids = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
    lengths = np.array([len(row.present) for row in rows], int) // dtype.itemsize
    columns = np.frombuffer(b"".join(row.present for row in rows), dtype)
    return row_ids.repeat(lengths), columns, np.array([row.grade for row in rows], int)


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each document.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Null, empty and blank texts get grade 0 with probability 1. Rows with null
    or duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    score = F.col("score")
    tail_probabilities = [
        model.reaches(score, grade + 1) for grade in range(len(model.thresholds))
    ]
    return docs.select("doc_id", model.score().alias("score")).select(
        "doc_id",
        sum(tail_probabilities).alias("expected_grade"),
        model.reaches(score, min_grade).alias("tail_probability"),
        (model.reaches(score, min_grade) >= min_probability).alias("kept"),
    )


def filter_by_grade(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that ``grade_documents`` marks as kept. Requires no shuffle."""
    return docs.where(model.reaches(model.score(), min_grade) >= min_probability)
