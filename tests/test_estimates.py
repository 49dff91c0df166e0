"""Test sketches and models against brute-force references on sample and edge-case data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cupel.models import amounts, churn
from cupel.models.forecast import forecast_revenue
from cupel.models.segments import segment_users
from cupel.operators import sketches
from cupel.operators.users import summarize_users, with_churn
from cupel.queries import estimates
from cupel.queries.common_sql import CLEAN_CTE
from cupel.workspace import materialize
from tests.awkward_tables import write_tables
from tests.builders import (
    NOON,
    parse_utc,
    column,
    events,
    collect_dicts,
    collect_sorted_rows,
    silver,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(spark, tmp_path_factory.mktemp("awkward"))


def load_clean_rows(data_dir) -> pd.DataFrame:
    return run_sql(f"WITH {CLEAN_CTE} SELECT * FROM clean", data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def is_close(estimate, true):
    return abs(estimate - true) <= max(0.05 * true, 2)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_approx_weekly_users_are_close_to_exact_counts(spark, data_dir):
    clean_pdf = load_clean_rows(data_dir).dropna(
        subset=["event_date", "region", "category"]
    )
    clean_pdf["week"] = [
        day - timedelta(days=day.weekday()) for day in clean_pdf.event_date
    ]
    groups = dict(list(clean_pdf.groupby(["week", "region"])))
    groups |= {(week, None): group for week, group in clean_pdf.groupby("week")}
    result = collect_sorted_rows(estimates.approx_unique_users(spark, data_dir))
    assert len(result) == len(groups)
    for week, region, event_count, approx_users in result:
        assert event_count == len(groups[week, region])
        assert is_close(approx_users, groups[week, region].user_id.nunique())


def test_user_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(300_000).select(
        F.col("id").alias("user_id"), F.lit(NOON).alias("timestamp")
    )
    sketches_df = sketches.build_minute_user_sketches(events_df)
    assert column(sketches_df, F.length("users"))[0] < 17_000
    approx_counts = column(
        sketches.estimate_sliding_window_users(sketches_df), "approx_users"
    )
    assert all(is_close(count, 300_000) for count in approx_counts)


def test_streaming_active_users_are_within_tolerance_in_every_window(spark, data_dir):
    events_pdf = (
        run_sql("SELECT user_id, timestamp FROM txn_events", data_dir)
        .to_pandas()
        .dropna()
    )
    minute = events_pdf.timestamp.dt.floor("min")
    windows = pd.concat(
        events_pdf.assign(end=minute + timedelta(minutes=n)) for n in range(1, 6)
    )
    expected = windows.groupby("end").user_id.agg(["size", "nunique"])
    result = to_pandas(estimates.approx_active_users(spark, data_dir)).sort_values(
        "window_end"
    )
    assert list(result.window_end) == list(expected.index)
    assert list(result.events) == list(expected["size"])
    assert all(map(is_close, result.approx_users, expected["nunique"]))


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = {}
    for row in load_clean_rows(data_dir).itertuples():
        groups.setdefault((row.region, row.category), []).append(row.amount)
    result = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(result) == 4 * len(groups)
    for region, category, percentile, n, amount in result:
        values = np.array(groups[region, category])
        assert n == len(values) and amount in values
        assert (values <= amount).sum() >= (percentile / 100 - 0.002) * n - 1
        assert (values < amount).sum() <= (percentile / 100 + 0.002) * n + 1


def test_quantiles_stay_within_rank_error_when_merged_across_partitions(spark):
    group_cols = [F.lit("x").alias(name) for name in ("region", "category")]
    ranks = (F.col("id") * 7919 % 500_000).cast("double").alias("amount")
    quantiles_df = sketches.estimate_amount_quantiles(
        spark.range(0, 500_000, 1, 64).select(*group_cols, ranks)
    )
    for percentile, rank in collect_sorted_rows(quantiles_df, "percentile", "amount"):
        assert rank / 500_000 == pytest.approx(percentile / 100, abs=0.002)


def assert_heavy_hitters(result_df, exact_counts: pd.Series):
    total = exact_counts.sum()
    approx_counts = dict(collect_sorted_rows(result_df, "user_id", "approx_events"))
    assert set(column(result_df, "total_events")) == {total}
    assert set(exact_counts[exact_counts >= 0.005 * total].index) <= set(approx_counts)
    for user, estimate in approx_counts.items():
        assert (
            exact_counts[user] >= 0.004 * total
            and abs(estimate - exact_counts[user]) <= 0.001 * total
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    user_ids = run_sql("SELECT user_id FROM txn_events", data_dir).to_pandas().user_id
    assert_heavy_hitters(
        estimates.approx_heavy_users(spark, data_dir), user_ids.value_counts()
    )


def test_finds_heavy_hitters_when_users_outnumber_counters(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 200 == 0, "on the limit")
        .when(row_id % 251 == 1, "just too light")
        .otherwise(row_id.cast("string"))
    )
    no_aqe_session = (
        spark.newSession()
    )  # Disable AQE so empty shuffle partitions are not coalesced
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = no_aqe_session.range(0, 400_000, 1, 4).select(user_id.alias("user_id"))
    assert_heavy_hitters(
        sketches.find_heavy_hitters(events_df),
        to_pandas(events_df).user_id.value_counts(),
    )


@pytest.mark.parametrize("rows", [[], [{"user_id": None}]])
def test_no_heavy_hitters_for_empty_input_or_null_users(spark, rows):
    assert sketches.find_heavy_hitters(events(spark, *rows)).collect() == []


def test_sigma_clipping_matches_numpy_reference(spark, data_dir):
    values = load_clean_rows(data_dir).amount.to_numpy()
    passes = collect_dicts(
        estimates.sigma_clipping(spark, data_dir).orderBy("round_no")
    )
    for round_no, stats in enumerate(passes, start=1):
        inliers = values[abs(values - values.mean()) <= 3 * values.std(ddof=1)]
        expected = (
            round_no,
            len(values),
            values.mean(),
            values.std(ddof=1),
            len(values) - len(inliers),
        )
        assert tuple(stats.values()) == pytest.approx(expected, rel=1e-9)
        assert (stats["removed"] == 0) == (round_no == len(passes))
        values = inliers


@pytest.mark.parametrize(
    "values, max_passes, expected",
    [
        ([], 50, []),
        ([5.0], 50, [(1, 1, 0)]),
        ([0.1] * 30 + [1e15], 50, [(1, 31, 1), (2, 30, 0)]),
        ([0.1] * 30 + [1e6, 1e15], 1, [(1, 32, 1)]),
    ],
)
def test_sigma_clipping_stops_at_convergence_or_max_passes(
    spark, values, max_passes, expected
):
    events_df = events(spark, *[{"amount": value} for value in values])
    passes_df = amounts.sigma_clipping(events_df, max_passes=max_passes)
    assert collect_sorted_rows(passes_df, "round_no", "rows_in", "removed") == expected


def fit_reference_mixture(values: np.ndarray) -> np.ndarray:
    responsibilities = np.array([values <= 3000, values > 3000], dtype=float)
    prev_log_likelihood = -math.inf
    for _ in range(201):
        soft_counts = responsibilities.sum(axis=1, keepdims=True)
        means = (responsibilities * values).sum(axis=1, keepdims=True) / soft_counts
        variances = (responsibilities * (values - means) ** 2).sum(
            axis=1, keepdims=True
        ) / soft_counts
        weights = soft_counts / len(values)
        stddevs = np.maximum(np.sqrt(variances), 0.01)
        log_probs = np.log(weights / stddevs) - ((values - means) / stddevs) ** 2 / 2
        log_likelihoods = np.logaddexp(*log_probs)
        if log_likelihoods.mean() - prev_log_likelihood < 1e-10:
            break
        responsibilities = np.exp(log_probs - log_likelihoods)
        prev_log_likelihood = log_likelihoods.mean()
    return np.hstack([weights, means, stddevs])


def collect_mixture_params(mixture_df) -> np.ndarray:
    return np.array([row[1:] for row in collect_sorted_rows(mixture_df)])


def test_mixture_matches_reference_expectation_maximisation(spark, data_dir):
    expected = fit_reference_mixture(load_clean_rows(data_dir).amount.to_numpy())
    assert collect_mixture_params(
        estimates.amount_mixture(spark, data_dir)
    ) == pytest.approx(expected, rel=1e-8)


def test_mixture_requires_both_components_and_enforces_min_stddev(spark):
    small_rows = [{"amount": 10.0}] * 3
    large_row = {"amount": 1e15}
    assert amounts.fit_amount_mixture(events(spark, *small_rows)).isEmpty()
    expected = np.array([[0.75, 10.0, 0.01], [0.25, 1e15, 0.01]])
    assert collect_mixture_params(
        amounts.fit_amount_mixture(events(spark, *small_rows, large_row))
    ) == pytest.approx(expected)


def test_segmentation_and_mixture_handle_sums_that_overflow_double(spark):
    events_df = events(
        spark, {"user_id": "bob"}, {"amount": 1e308}, {"amount": 1.5e308}
    )
    assert segment_users(with_churn(summarize_users(events_df), NOON)).count() == 2
    expected = np.array([[1 / 3, 10.0, 0.01], [2 / 3, 1.25e308, 0.25e308]])
    assert collect_mixture_params(
        amounts.fit_amount_mixture(events_df)
    ) == pytest.approx(expected)


def test_churn_scores_stay_accurate_when_all_users_start_within_one_hour(spark):
    rng = np.random.default_rng(1)
    launch_time = NOON - timedelta(days=40)
    rows = []
    for user in range(900):
        idle_days = rng.uniform(0, 39)
        timestamps = [
            launch_time + timedelta(hours=rng.random()),
            NOON - timedelta(days=idle_days),
        ]
        timestamps += [NOON + timedelta(days=5)] * int(
            idle_days + rng.normal(0, 5) < 22
        )
        rows += [{"user_id": f"u{user}", "timestamp": ts} for ts in timestamps]
    features_df = materialize(churn.build_churn_features(events(spark, *rows), NOON))
    scores_pdf = to_pandas(
        churn.score_churn(features_df, churn.fit_churn_model(features_df))
    )
    baseline_auc = compute_roc_auc(scores_pdf.idle_days, scores_pdf.is_churned)
    assert (
        compute_roc_auc(scores_pdf.churn_probability, scores_pdf.is_churned)
        >= baseline_auc - 0.05
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.is_churned.mean(), abs=0.05
    )


def test_churn_labels_and_idle_days_are_relative_to_cutoff(spark, data_dir):
    clean_pdf = load_clean_rows(data_dir)
    cutoff = parse_utc("2026-01-11")
    last_seen = (
        clean_pdf[clean_pdf.timestamp <= cutoff].groupby("user_id").timestamp.max()
    )
    retained_users = set(clean_pdf[clean_pdf.timestamp > cutoff].user_id)
    result = (
        to_pandas(estimates.churn_model(spark, data_dir))
        .set_index("user_id")
        .sort_index()
    )
    assert list(result.index) == list(last_seen.index)
    assert list(result.idle_days) == pytest.approx(
        list((cutoff - last_seen) / timedelta(days=1))
    )
    assert list(result.is_churned) == [
        user not in retained_users for user in last_seen.index
    ]
    assert result.churn_probability.between(0, 1).all()


def test_held_out_churn_scores_meet_baseline_auc_and_are_deterministic(
    spark, sample_dir
):
    scores_df = estimates.churn_model(spark, sample_dir)
    scores_pdf = to_pandas(scores_df)
    baseline_auc = compute_roc_auc(scores_pdf.idle_days, scores_pdf.is_churned)
    assert (
        compute_roc_auc(scores_pdf.churn_probability, scores_pdf.is_churned)
        >= baseline_auc - 0.05
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.is_churned.mean(), abs=0.05
    )
    assert collect_sorted_rows(
        estimates.churn_model(spark, sample_dir)
    ) == collect_sorted_rows(scores_df)


def test_post_cutoff_events_do_not_leak_into_own_churn_score(spark):
    past_rows = [
        {"user_id": f"u{n}", "timestamp": NOON - timedelta(days=n)} for n in range(30)
    ]
    future_rows = [
        {"user_id": f"u{n}", "timestamp": parse_utc("2026-01-20")} for n in range(1, 12)
    ]

    def compute_scores(*extra_rows):
        features_df = materialize(
            churn.build_churn_features(
                events(spark, *past_rows, *future_rows, *extra_rows), NOON
            )
        )
        scores_df = churn.score_churn(features_df, churn.fit_churn_model(features_df))
        return dict(collect_sorted_rows(scores_df, "user_id", "churn_probability"))

    scores_if_churned = compute_scores()
    scores_if_retained = compute_scores(
        {"user_id": "u0", "timestamp": parse_utc("2026-01-20"), "amount": 9e9}
    )
    assert (
        scores_if_churned["u0"] == scores_if_retained["u0"]
        and scores_if_churned != scores_if_retained
    )


@pytest.mark.parametrize("users", [0, 1, 9])
def test_churn_scoring_handles_too_few_users_or_single_class(spark, users):
    events_df = events(spark, *[{"user_id": f"u{n}"} for n in range(users)])
    features_df = churn.build_churn_features(events_df, NOON)
    model = churn.fit_churn_model(features_df)
    scores = column(churn.score_churn(features_df, model), "churn_probability")
    assert len(scores) == users and all(0.5 <= score <= 1 for score in scores)


def test_segments_are_converged_ordered_by_size_and_tighter_than_recency_quartiles(
    spark, data_dir
):
    segments_df = estimates.user_segments(spark, data_dir)
    users_pdf = to_pandas(segments_df).sort_values(["days_since_last", "user_id"])
    timestamped_pdf = load_clean_rows(data_dir).dropna(subset="timestamp")
    assert sorted(users_pdf.user_id) == sorted(set(timestamped_pdf.user_id))
    features = np.column_stack(
        [np.log(users_pdf[["total_orders", "avg_order"]]), users_pdf.days_since_last]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = users_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    quartile_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )

    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() < quartile_inertia
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert collect_sorted_rows(
        estimates.user_segments(spark, data_dir)
    ) == collect_sorted_rows(segments_df)


@pytest.mark.parametrize(
    "idle_days, sizes",
    [
        ([], []),
        ([None, 3], [1]),
        ([3, 3, 9], [2, 1]),
        ([0] * 500 + [1, 2, 9000], [500, 1, 1, 1]),
    ],
)
def test_up_to_k_distinct_points_each_get_their_own_segment(spark, idle_days, sizes):
    users_df = spark.createDataFrame(
        [(f"u{n}", 1, 10.0, days) for n, days in enumerate(idle_days)],
        "user_id string, total_orders long, avg_order double, days_since_last long",
    )
    counts_df = segment_users(users_df).groupBy("segment").count()
    assert collect_sorted_rows(counts_df) == list(enumerate(sizes, start=1))


def test_segmentation_ignores_floating_point_noise_in_averages(spark):
    averages = [0.1, math.nextafter(0.1, 1), math.nextafter(0.1, 0)]
    events_df = events(
        spark, *[{"user_id": str(amount), "amount": amount} for amount in averages]
    )
    assert column(
        segment_users(with_churn(summarize_users(events_df), NOON)), "segment"
    ) == [1, 1, 1]


def least_squares_forecast(revenue: np.ndarray) -> list[tuple]:
    days = np.arange(len(revenue) + 7)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    coefficients = np.linalg.lstsq(design_matrix[:-7], revenue)[0]
    rmse = np.sqrt(((design_matrix[:-7] @ coefficients - revenue) ** 2).mean())
    return [
        (prediction, coefficients[-1], rmse)
        for prediction in design_matrix[-7:] @ coefficients
    ]


def test_forecast_matches_least_squares_reference(spark, sample_dir):
    days = [date(2025, 12, 1) + timedelta(days=n) for n in range(62)]
    purchases_pdf = load_clean_rows(sample_dir).query(
        "event_type == 'purchase' and amount <= 3000"
    )
    daily_revenue = purchases_pdf.groupby(
        ["region", "category", "event_date"]
    ).amount.sum()
    series = daily_revenue.unstack().reindex(columns=days).dropna(thresh=14).fillna(0)
    result = to_pandas(estimates.revenue_forecast(spark, sample_dir)).sort_values(
        "forecast_date"
    )
    assert len(result) == 7 * len(series) > 0
    for key, forecast_pdf in result.groupby(["region", "category"]):
        assert list(forecast_pdf.forecast_date) == [
            date(2026, 2, day) for day in range(1, 8)
        ]
        expected = least_squares_forecast(series.loc[key].to_numpy())
        assert forecast_pdf.iloc[:, 3:].to_numpy() == pytest.approx(np.array(expected))


def test_forecast_zero_fills_missing_days_and_skips_sparse_series(spark):
    def make_sales_rows(region, num_days):
        return [
            {"region": region, "timestamp": NOON + timedelta(days=day)}
            for day in range(num_days)
        ]

    excluded_rows = [
        {"amount": 3000.01},
        {"event_type": "refund"},
        {"timestamp": parse_utc("2025-12-31")},
    ]
    silver_df = silver(
        spark,
        *make_sales_rows("east", 14),
        *make_sales_rows("thin", 13),
        *make_sales_rows(None, 20),
        *excluded_rows,
    )
    forecast_df = forecast_revenue(silver_df, date(2026, 1, 1), date(2026, 1, 30))
    forecast_pdf = to_pandas(forecast_df.orderBy("forecast_date"))
    expected = least_squares_forecast(np.array([10.0] * 14 + [0.0] * 16))
    assert set(forecast_pdf.region) == {"east"}
    assert forecast_pdf.iloc[:, 3:].to_numpy() == pytest.approx(np.array(expected))
