"""Sketch-based approximations and statistical models of the transactions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.models import amounts, churn, forecast
from cupel.models.segments import segment_users
from cupel.operators import sketches
from cupel.operators.users import CHURN_DAYS, summarize_users, with_churn
from cupel.queries import inputs
from cupel.queries.inputs import PERIOD_END, PERIOD_START
from cupel.sources.tables import Table
from cupel.streaming.metrics import start_user_sketches
from cupel.workspace import make_unique_path, materialize


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per daily key and estimate weekly distinct users from the sketches."""
    daily_sketches = sketches.build_daily_user_sketches(
        inputs.read_clean_transactions(spark, data_dir)
    )
    return sketches.estimate_weekly_users(
        Table(spark, make_unique_path(spark, "sketches")).replace(daily_sketches)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active users for every minute, from a stream with bounded state per window."""
    events = inputs.read_stream(spark, data_dir, "txn_events")
    minute_sketches = start_user_sketches(
        events, inputs.create_available_now_output(spark, "sketches")
    ).finish()
    return sketches.estimate_sliding_window_users(minute_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per region and category to help choose a threshold."""
    return sketches.estimate_amount_quantiles(
        inputs.read_clean_transactions(spark, data_dir)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as guest and bot accounts, that send at least 0.5% of events."""
    return sketches.find_heavy_hitters(inputs.events(spark, data_dir))


def sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-sigma clipping to the amounts iteratively until it converges."""
    return amounts.sigma_clipping(inputs.read_clean_transactions(spark, data_dir))


def amount_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of the amounts with a regular and an outlier component."""
    return amounts.fit_amount_mixture(inputs.read_clean_transactions(spark, data_dir))


def churn_model(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Fit, store and apply a model of churn at ``as_of``, with features from three weeks before."""
    cutoff = as_of - timedelta(days=CHURN_DAYS)
    features = materialize(
        churn.build_churn_features(
            inputs.read_clean_transactions(spark, data_dir), cutoff
        )
    )
    model = Table(spark, make_unique_path(spark, "churn-model")).replace(
        churn.fit_churn_model(features)
    )
    return churn.score_churn(features, model)


def user_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Group users into four segments by order count, order size and recency."""
    return segment_users(
        with_churn(
            summarize_users(inputs.read_clean_transactions(spark, data_dir)), as_of
        )
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Forecast purchase revenue per region and category for the week after the given period."""
    last_day = end.date() - timedelta(days=1)
    return forecast.forecast_revenue(
        inputs.read_clean_transactions(spark, data_dir), start.date(), last_day
    )
