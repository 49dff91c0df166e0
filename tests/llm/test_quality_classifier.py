"""Test the ordinal quality classifier. The texts, insults and ratings are synthetic."""

import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import quality_classifier, queries
from cupel.llm.arrays import Words
from cupel.llm.ordinal import fit_cumulative_logit, compute_grade_log_ratios
from cupel.llm.quality_classifier import (
    filter_by_grade,
    fit_grade_model,
    grade_documents,
)
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_documents_df, make_input_df


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(16)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((20_000, 4)) < 0.5
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_logit(*features.nonzero(), grades, 4, 4, ridge=0.01)
    assert fitted[0] == pytest.approx(weights, abs=0.1)
    assert fitted[1] == pytest.approx(thresholds, abs=0.1)


def test_thresholds_are_monotonic_with_unobserved_grades():
    rows = np.arange(10)
    grades = np.repeat([0, 2], 10)
    _, thresholds = fit_cumulative_logit(
        rows, np.zeros(10, int), grades, 1, 4, ridge=0.1
    )
    assert np.isfinite(thresholds).all() and (np.diff(thresholds) >= 0).all()


def test_log_ratios_reflect_feature_frequency_differences_between_grades():
    grades = np.repeat([0, 2], 8)
    in_all_rows = np.arange(16)
    in_one_grade = np.arange(8)
    in_one_row = np.arange(1)
    rows = np.concatenate([in_all_rows, in_one_grade, in_one_row])
    log_ratios = compute_grade_log_ratios(
        rows, np.repeat([0, 1, 2], [16, 8, 1]), grades, 4
    )
    assert log_ratios == pytest.approx(np.log([1, 9, 2, 1]))


def test_identical_features_are_weighted_by_squared_scale():
    rows = np.tile(np.arange(10), 3)
    features = np.repeat([0, 1, 2], 10)
    grades = np.repeat([1, 0], 10)
    scales = np.array([2.0, 1.0, 0.0])
    weights, _ = fit_cumulative_logit(rows, features, grades, 3, 2, 1.0, scales)
    assert weights / weights[1] == pytest.approx([4, 1, 0], abs=0.01)


def test_fit_converges_with_widely_varying_feature_scales():
    rng = np.random.default_rng(18)
    features = rng.random((3000, 30)) < 0.5
    weights = rng.normal(size=30)
    grades = (features @ weights + rng.logistic(size=3000) > weights.sum() / 2).astype(
        int
    )
    uniform_scale_weights, _ = fit_cumulative_logit(
        *features.nonzero(), grades, 30, 2, 1.0, 100.0
    )
    varied_scale_weights, _ = fit_cumulative_logit(
        *features.nonzero(), grades, 30, 2, 1.0, np.logspace(1, 5, 30)
    )
    assert varied_scale_weights == pytest.approx(uniform_scale_weights, abs=0.01)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a", "b a b", "", "a"]
    batch_features = quality_classifier._extract_feature_lists(
        pa.array(texts)
    ).to_pylist()
    assert batch_features == [
        quality_classifier._extract_feature_lists(pa.array([t]))[0].as_py()
        for t in texts
    ]


def test_stem_feature_is_shared_by_longer_words_but_not_bare_stem():
    texts = pa.array(["dumbwit", "dumbhead", "dumb", ""])
    first, second, bare_stem, _ = map(
        set, quality_classifier._extract_feature_lists(texts).to_pylist()
    )
    assert len(first & second) == 1 and not bare_stem & (first | second)


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(17)

    def make_text(grade: int) -> str:
        words = corpora.words(rng, rng.randint(30, 300))
        return (
            "!! ".join(words).upper(),
            " ".join([*words, "nitwit"]),
            " ".join(words),
        )[grade]

    texts = [make_text(i % 3) for i in range(450)] + [
        corpora.prose(rng, 200_000),
        None,
        "",
        " \n",
    ]
    docs_df = corpora.with_conflicting_columns(make_documents_df(spark, texts))
    ratings = [(i, i % 3) for i in range(300)] + [
        (0, 2),
        (None, 1),
        (5, None),
        (8, 9),
        (-1, 0),
    ]
    model = fit_grade_model(
        docs_df, make_input_df(spark, "ratings", ratings), 3, max_examples=250
    )
    predictions = sorted(grade_documents(docs_df, model, min_grade=2).collect())
    held_out = predictions[300:450]
    assert sum(round(row.expected_grade) == row.doc_id % 3 for row in held_out) >= 145
    assert sum(row.kept == (row.doc_id % 3 == 2) for row in held_out) >= 147
    assert [row[1:] for row in predictions[-3:]] == [(0.0, 0.0, False)] * 3
    expected_df = docs_df.filter(
        docs_df.doc_id.isin([row.doc_id for row in predictions if row.kept])
    )
    assert sort_rows(filter_by_grade(docs_df, model, min_grade=2)) == sort_rows(
        expected_df
    )


def test_rare_toxic_word_gets_negative_weight_among_many_stronger_features(spark):
    noise = " ".join(f"{number:04}" for number in range(3000))
    texts = [f"{noise} x{i}" for i in range(20)] + [
        f"you nitwit x{i}" for i in range(20, 30)
    ]
    texts += [
        f"you {word} x{i}" for i, word in enumerate(["friend", "helper"] * 30, 30)
    ]
    ratings_df = make_input_df(
        spark, "ratings", [(i, int(i >= 30)) for i in range(len(texts))]
    )
    model = fit_grade_model(make_documents_df(spark, texts), ratings_df, 2)
    word_hashes = (
        Words.alphanumeric(pa.array([f"{noise} nitwit"])).hashes().view(np.int64)
    )
    feature_indices = model.features.get_indexer(word_hashes)
    assert (feature_indices >= 0).all() and (model.weights[feature_indices] < 0).all()


@pytest.mark.parametrize(
    ("n_words", "n_texts", "bytes_per_entry"),
    [(100, 20, 2), (300, 300, 4), (70_000, 20, 5)],
)
def test_fit_receives_all_sparse_entries_in_compact_dtypes(
    spark, n_words, n_texts, bytes_per_entry
):
    noise = " ".join(f"{number:05}" for number in range(n_words))
    texts = [f"{'fine' if i % 2 else noise} x{i}" for i in range(n_texts)]
    ratings_df = make_input_df(spark, "ratings", [(i, i % 2) for i in range(n_texts)])
    spy = mock.Mock(wraps=fit_cumulative_logit)
    with mock.patch.object(quality_classifier, "fit_cumulative_logit", spy):
        model = fit_grade_model(make_documents_df(spark, texts), ratings_df, 2)
    rows, columns, grades = spy.call_args.args[:3]
    doc_indices, feature_indices = quality_classifier._extract_known_features(
        pa.array(texts), model.features
    )
    expected = [
        (i % 2, feature_indices[doc_indices == i].tolist()) for i in range(n_texts)
    ]
    actual = [(grade, columns[rows == i].tolist()) for i, grade in enumerate(grades)]
    assert len(model.features) > n_words and sorted(actual) == sorted(expected)
    assert rows.nbytes + columns.nbytes == bytes_per_entry * len(feature_indices)


@pytest.mark.parametrize(
    ("ratings", "kept"), [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_model_is_constant_with_fewer_than_two_distinct_grades(spark, ratings, kept):
    docs_df = make_input_df(
        spark,
        "documents",
        [(0, "some words"), (0, "more"), (None, "..."), (None, "...")],
    )
    model = fit_grade_model(docs_df, make_input_df(spark, "ratings", ratings), 2)
    assert [row.kept for row in grade_documents(docs_df, model, 1).collect()] == [
        kept
    ] * 4


def predict_held_out(spark, data_dir, tmp_path):
    """Hold out a third of the labels and return (kept, quality, toxic) for those documents."""
    labels = corpora.read_sample_rows(data_dir, "labels")
    training_dir = corpora.write_tables(
        tmp_path,
        documents=corpora.read_sample_rows(data_dir, "documents"),
        labels=[label for label in labels if label[0] % 3],
    )
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_grades(spark, training_dir).collect()
    }
    return [(kept_by_id[doc_id], *label) for doc_id, *label in labels if not doc_id % 3]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, tmp_path):
    held_out = predict_held_out(spark, sample_dir, tmp_path)
    assert (
        np.mean(
            [is_kept for is_kept, quality, toxic in held_out if quality and not toxic]
        )
        >= 0.97
    )
    assert np.mean([is_kept for is_kept, quality, _ in held_out if not quality]) <= 0.1


def test_larger_training_set_rejects_most_held_out_toxic_texts(
    spark, sample_dir, tmp_path
):
    held_out = predict_held_out(
        spark, str(Path(sample_dir).with_name("sf0.1")), tmp_path
    )
    assert (
        np.mean(
            [is_kept for is_kept, quality, toxic in held_out if quality and not toxic]
        )
        >= 0.99
    )
    assert (
        np.mean([is_kept for is_kept, quality, toxic in held_out if quality and toxic])
        <= 0.15
    )
