"""Churn prediction: whether a user will be inactive after a cutoff, given their history up to it.

Users are assigned to folds by a hash of their id, and each fold has a logistic regression fitted on
the other folds. Predictions are always out-of-fold: no user is scored by a model that was trained
on their own label, either during training or later.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)

FOLDS = 3
FEATURES = (
    "idle",
    "log_idle",
    "log_orders",
    "log_recent",
    "tenure",
    "log_overdue",
    "log_order",
)

_MODEL_SCHEMA = "fold int, intercept double, weights array<double>"
_RECENT_DAYS = 7

# Round coefficients well above the floating-point noise from summation order, so reruns match.
_DIGITS = 4


def _days_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / (DAY * MICROS_PER_SECOND)


def build_churn_features(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one feature row per user with events up to the cutoff, in a single aggregation.

    ``features`` and ``idle_days`` use only those events. The label ``is_churned`` is true if the
    user has no later event, so training data should extend three weeks past the cutoff.
    """
    event_ts = F.col("timestamp")
    cutoff_ts = timestamp_literal(cutoff)
    in_history = event_ts <= cutoff_ts
    user_stats = clean.groupBy("user_id").agg(
        F.count_if(in_history).alias("orders"),
        F.count_if(
            in_history & (_days_between(event_ts, cutoff_ts) < _RECENT_DAYS)
        ).alias("recent"),
        F.avg(F.when(in_history, F.log("amount"))).alias("log_order"),
        _days_between(F.min(event_ts), cutoff_ts).alias("tenure"),
        _days_between(F.max(F.when(in_history, event_ts)), cutoff_ts).alias(
            "idle_days"
        ),
        (F.max(event_ts) <= cutoff_ts).alias("is_churned"),
    )
    idle_days = F.col("idle_days")
    features = {
        "idle": idle_days,
        "log_idle": F.log1p(idle_days),
        "log_orders": F.log("orders"),
        "log_recent": F.log1p("recent"),
        "tenure": F.col("tenure"),
        "log_overdue": F.log1p(idle_days * F.col("orders") / (F.col("tenure") + 1)),
        "log_order": F.col("log_order"),
    }
    return user_stats.filter(F.col("orders") > 0).select(
        "user_id",
        "idle_days",
        "is_churned",
        F.pmod(F.hash("user_id"), F.lit(FOLDS)).alias("fold"),
        F.array(*[features[name] for name in FEATURES]).alias("features"),
    )


def _fit(examples: DataFrame) -> tuple[float, list[float]]:
    """Fit the intercept and weights. Empty input predicts 0.5; a single class predicts 0 or 1."""
    n_examples, n_churned = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_churned in (0, n_examples):
        log_odds = math.inf if n_churned else -math.inf
        return log_odds if n_examples else 0.0, [0.0] * len(FEATURES)
    model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(examples)
    return (
        round(model.intercept, _DIGITS),
        model.coefficients.toArray().round(_DIGITS).tolist(),
    )


def fit_churn_model(user_features: DataFrame) -> DataFrame:
    """Fit the model on materialized ``build_churn_features`` output. Returns one row per fold."""
    examples = user_features.select(
        "fold",
        array_to_vector(F.col("features")).alias("features"),
        F.col("is_churned").cast("double").alias("label"),
    )
    fold_models = [
        (fold, *_fit(examples.filter(F.col("fold") != fold))) for fold in range(FOLDS)
    ]
    return user_features.sparkSession.createDataFrame(fold_models, _MODEL_SCHEMA)


def score_churn(user_features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each user's ``churn_probability`` from ``build_churn_features`` at any cutoff."""
    terms = [F.col("features")[i] * F.col("weights")[i] for i in range(len(FEATURES))]
    probability = F.round(1 / (1 + F.exp(-sum(terms, F.col("intercept")))), 6)
    # Safe to broadcast: the model has one row per fold.
    return user_features.join(F.broadcast(model), "fold").select(
        "user_id", "idle_days", "is_churned", probability.alias("churn_probability")
    )
