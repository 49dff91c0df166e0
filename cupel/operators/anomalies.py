"""Anomaly detection rules for amounts. Rows are flagged, never removed.

The fixed threshold is stateless and suits streaming. The three-sigma rule needs statistics over
the whole table, so new data can change the flags of existing rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import mean_and_deviation, sum_or_zero
from cupel.functions.times import utc_date

AMOUNT_LIMIT = 3000.0
SIGMAS = 3.0


def is_sigma_outlier(value: Column, stats: Column, sigmas: float = SIGMAS) -> Column:
    """Check if a value is more than ``sigmas`` stddevs from the mean; false if stddev is null."""
    distance = F.abs(value - stats["mean"])
    return F.coalesce(distance > sigmas * stats["deviation"], F.lit(False))


def flag_threshold_anomalies(
    events: DataFrame, threshold: float = AMOUNT_LIMIT
) -> DataFrame:
    """Add ``is_anomaly`` for amounts strictly above ``threshold``. It is null for a null amount."""
    return events.withColumn("is_anomaly", F.col("amount") > threshold)


def compute_global_stats(events: DataFrame) -> DataFrame:
    """Return one row with the count of ``amounts``, their mean and sample standard deviation."""
    stats = mean_and_deviation(F.col("amount"))
    return events.agg(
        F.count("amount").alias("amounts"),
        stats["mean"].alias("amount_mean"),
        stats["deviation"].alias("amount_stddev"),
    )


def flag_sigma_anomalies(events: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Add ``is_anomaly`` for amounts more than ``sigmas`` stddevs above or below the global mean.

    The statistics come from a scalar subquery, which avoids a join. That subquery evaluates the
    amounts of ``events`` a second time.
    """
    amount = F.col("amount")
    stats = events.agg(mean_and_deviation(amount)).scalar()
    return events.withColumn("is_anomaly", is_sigma_outlier(amount, stats, sigmas))


def compare_rules(silver: DataFrame, threshold: float = AMOUNT_LIMIT) -> DataFrame:
    """Compare the fixed threshold with silver's three-sigma flag, per region and category."""
    threshold_flag = F.col("amount") > threshold
    sigma_flag = F.col("is_anomaly")
    return silver.groupBy("region", "category").agg(
        F.count("*").alias("events"),
        F.count_if(threshold_flag & sigma_flag).alias("flagged_both"),
        F.count_if(threshold_flag & ~sigma_flag).alias("threshold_only"),
        F.count_if(~threshold_flag & sigma_flag).alias("sigma_only"),
        sum_or_zero(F.when(threshold_flag != sigma_flag, F.col("amount"))).alias(
            "disputed_amount"
        ),
    )


def _compute_cumulative_stats(arrivals: DataFrame) -> DataFrame:
    """Compute cumulative amount ``statistics`` for each ``run_date`` from one summary row per day.

    Each day adds its own squared deviations plus a correction for the shift in mean. Unlike a plain
    sum of squares, this is numerically stable for large amounts (Chan, Golub and LeVeque, 1979).
    """
    daily_stats = arrivals.groupBy("run_date").agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("total"),
        F.var_pop("amount").alias("variance"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )
    running_window = Window.orderBy("run_date")
    prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = F.col("rows")
    running_count = F.col("seen_rows")
    prior_count = F.sum("rows").over(prior_window)
    mean_delta = (
        F.col("total") / row_count - F.sum("total").over(prior_window) / prior_count
    )
    daily_stats = daily_stats.withColumn(
        "seen_rows", F.sum(row_count).over(running_window)
    ).withColumn(
        "squares",
        row_count
        * (
            F.col("variance")
            + F.coalesce(
                mean_delta * mean_delta * prior_count / running_count, F.lit(0)
            )
        ),
    )
    is_constant = F.min("least").over(running_window) == F.max("greatest").over(
        running_window
    )
    mean = F.when(is_constant, F.col("least")).otherwise(
        F.sum("total").over(running_window) / running_count
    )
    sum_sq_deviations = F.when(is_constant, 0.0).otherwise(
        F.sum("squares").over(running_window)
    )
    stddev = F.sqrt(F.try_divide(sum_sq_deviations, running_count - 1))
    stats = F.struct(mean.alias("mean"), stddev.alias("deviation"))
    return daily_stats.select("run_date", "seen_rows", stats.alias("statistics"))


def measure_flag_drift(clean: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Compare the flags each nightly run gave new rows with their current flags, per arrival date.

    Uses two scans instead of one run per night: the first computes each run's statistics, and the
    second flags each row against both its own run's statistics and the latest ones.
    """
    arrivals = clean.select(utc_date("arrived_at").alias("run_date"), "amount")
    latest_stats = F.first("statistics").over(Window.orderBy(F.desc("run_date")))
    run_stats = _compute_cumulative_stats(arrivals).withColumn("latest", latest_stats)
    original_flag = is_sigma_outlier(F.col("amount"), F.col("statistics"), sigmas)
    current_flag = is_sigma_outlier(F.col("amount"), F.col("latest"), sigmas)
    # Safe to broadcast: the statistics have one row per calendar day.
    return (
        arrivals.join(F.broadcast(run_stats), "run_date")
        .groupBy("run_date")
        .agg(
            F.max("seen_rows").alias("seen_rows"),
            F.max("statistics.mean").alias("amount_mean"),
            F.max("statistics.deviation").alias("amount_stddev"),
            F.count("*").alias("new_rows"),
            F.count_if(original_flag).alias("flagged_then"),
            F.count_if(current_flag).alias("flagged_now"),
            F.count_if(original_flag != current_flag).alias("flags_changed"),
        )
    )
