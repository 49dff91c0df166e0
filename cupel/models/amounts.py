"""Models of the amount distribution, used to estimate anomaly thresholds.

Both fits are iterative. They first stage a much smaller table of row counts per distinct amount;
each iteration is then one aggregation over that table that returns a few numbers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cupel.functions.numbers import sum_or_zero
from cupel.operators.anomalies import AMOUNT_LIMIT, SIGMAS
from cupel.workspace import staged

_MIN_DEVIATION = 0.01
# Larger than any row count, and a power of two so that dividing by it loses no precision.
_HEADROOM = 2.0**64


def _count_by_amount(clean: DataFrame) -> DataFrame:
    return clean.groupBy("amount").agg(F.count("*").alias("rows"))


def _describe(counts: DataFrame) -> Row:
    """Return the count, range, mean and population standard ``deviation`` of the amounts.

    Values are scaled by a power of two near the largest amount so that the sums cannot overflow.
    """
    amount, row_count = F.col("amount"), F.col("rows")
    scale = F.pow(2, F.greatest(F.floor(F.log2(F.max(amount))) - 1, F.lit(0)))
    weighted_mean = F.sum(amount / _HEADROOM * row_count) / F.sum(row_count) * _HEADROOM
    mean = F.when(F.count("*") == 1, F.min(amount)).otherwise(weighted_mean)
    scaling = counts.agg(F.struct(mean.alias("mean"), scale.alias("unit"))).scalar()
    centred = counts.withColumn(
        "distance", (amount - scaling["mean"]) / scaling["unit"]
    )
    return centred.agg(
        sum_or_zero(row_count).alias("rows"),
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
        mean.alias("mean"),
        (
            scale * F.sqrt(F.sum(row_count * F.col("distance") ** 2) / F.sum(row_count))
        ).alias("deviation"),
    ).first()


def _iter_clipping_passes(counts: DataFrame, sigmas: float) -> Iterator[tuple]:
    """Yield (row count, mean, stddev, rows removed) for each pass until one removes no rows."""
    amount, stats = F.col("amount"), _describe(counts)
    while stats.rows:
        is_single_row = stats.rows == 1
        stddev = (
            None
            if is_single_row
            else stats.deviation * math.sqrt(stats.rows / (stats.rows - 1))
        )
        max_distance = sigmas * (stddev or 0.0)
        next_stats = stats
        if max(stats.greatest - stats.mean, stats.mean - stats.least) > max_distance:
            remaining = counts.filter(amount.between(stats.least, stats.greatest))
            next_stats = _describe(
                remaining.filter(F.abs(amount - stats.mean) <= max_distance)
            )
        yield stats.rows, stats.mean, stddev, stats.rows - next_stats.rows
        if next_stats.rows == stats.rows:
            return
        stats = next_stats


def sigma_clipping(
    clean: DataFrame, sigmas: float = SIGMAS, max_passes: int = 50
) -> DataFrame:
    """Iteratively remove outliers with the three-sigma rule until a pass removes no rows.

    Extreme outliers inflate the standard deviation and mask smaller ones. Returns one row per pass.
    """
    with staged(_count_by_amount(clean)) as counts:
        passes = islice(_iter_clipping_passes(counts, sigmas), max_passes)
        rows = [(round_no, *stats) for round_no, stats in enumerate(passes, start=1)]
    schema = "round_no int, rows_in long, amount_mean double, amount_stddev double, removed long"
    return clean.sparkSession.createDataFrame(rows, schema)


@dataclass(frozen=True)
class _Normal:
    """One weighted component of a Gaussian mixture."""

    weight: float
    mean: float
    deviation: float

    def log_density(self, value: Column) -> Column:
        """Return the log of the weighted density, which does not underflow far from the mean."""
        log_peak = math.log(self.weight / math.sqrt(2 * math.pi)) - math.log(
            self.deviation
        )
        return log_peak - ((value - self.mean) / self.deviation) ** 2 / 2

    def moments(self, value: Column, sample_weight: Column) -> Column:
        """Aggregate the weighted moments, using z-scores under this component to keep them small."""
        z_score = F.when(
            sample_weight > 0, (value - self.mean) / self.deviation
        ).otherwise(0.0)
        return F.array(*[F.sum(sample_weight * z_score**power) for power in range(3)])

    def refit(self, moments: list[float], total_rows: int) -> "_Normal":
        """Return the maximum-likelihood component for these moments (the M-step)."""
        weight_sum, first_moment, second_moment = moments
        z_mean = first_moment / weight_sum
        z_stddev = math.sqrt(max(second_moment / weight_sum - z_mean**2, 0.0))
        return self.of(
            weight_sum / total_rows,
            self.mean + z_mean * self.deviation,
            z_stddev * self.deviation,
        )

    @classmethod
    def of(cls, weight: float, mean: float, deviation: float) -> "_Normal":
        """Create a component with a minimum deviation, so it cannot collapse onto one amount."""
        return cls(weight, mean, max(deviation, _MIN_DEVIATION))


def _expectation_step(counts: DataFrame, ordinary: _Normal, outlier: _Normal) -> Row:
    """Compute the mean log-likelihood and each component's moments under the current fit."""
    amount, row_count = F.col("amount"), F.col("rows")
    log_ordinary = F.col("low")
    log_outlier = F.col("high")
    log_mixture = F.col("both")
    scored = counts.withColumns(
        {"low": ordinary.log_density(amount), "high": outlier.log_density(amount)}
    ).withColumn(
        "both",
        F.greatest(log_ordinary, log_outlier)
        + F.log1p(F.exp(-F.abs(log_ordinary - log_outlier))),
    )
    return scored.agg(
        (F.sum(row_count * log_mixture) / F.sum(row_count)).alias("likelihood"),
        ordinary.moments(amount, row_count * F.exp(log_ordinary - log_mixture)).alias(
            "ordinary"
        ),
        outlier.moments(amount, row_count * F.exp(log_outlier - log_mixture)).alias(
            "outlier"
        ),
    ).first()


def _fit_mixture(
    counts: DataFrame, split: float, tolerance: float, max_iterations: int
) -> dict[str, _Normal]:
    in_lower_split = F.col("amount") <= split
    split_stats = [
        _describe(counts.filter(condition))
        for condition in (in_lower_split, ~in_lower_split)
    ]
    if not all(stats.rows for stats in split_stats):
        return {}
    total_rows = sum(stats.rows for stats in split_stats)
    ordinary, outlier = (
        _Normal.of(stats.rows / total_rows, stats.mean, stats.deviation)
        for stats in split_stats
    )
    log_likelihood = -math.inf
    for _ in range(max_iterations):
        e_step = _expectation_step(counts, ordinary, outlier)
        if e_step.likelihood - log_likelihood < tolerance:
            break
        log_likelihood = e_step.likelihood
        ordinary = ordinary.refit(e_step.ordinary, total_rows)
        outlier = outlier.refit(e_step.outlier, total_rows)
    return {"ordinary": ordinary, "outlier": outlier}


def fit_amount_mixture(
    clean: DataFrame,
    split: float = AMOUNT_LIMIT,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit a mixture of an ``ordinary`` and an ``outlier`` Gaussian by expectation-maximisation.

    The fit starts from the amounts on each side of ``split``. Returns no rows if a side is empty.
    """
    with staged(_count_by_amount(clean)) as counts:
        components = _fit_mixture(counts, split, tolerance, max_iterations)
    rows = [
        (name, comp.weight, comp.mean, comp.deviation)
        for name, comp in components.items()
    ]
    schema = "component string, weight double, amount_mean double, amount_stddev double"
    return clean.sparkSession.createDataFrame(rows, schema)
