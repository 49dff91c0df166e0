"""Gold daily aggregates and revenue reports built from cleaned, anomaly-flagged transactions."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import exact_money_average, exact_money_sum
from cupel.operators.groups import add_row_numbers
from cupel.schemas import DAILY_KEY


def has_daily_key() -> Column:
    """Return a predicate for rows with a non-null date, region and category."""
    date, region, category = map(F.col, DAILY_KEY)
    return date.isNotNull() & region.isNotNull() & category.isNotNull()


def is_reported_purchase() -> Column:
    """Return a predicate for rows included in the daily purchases table."""
    return (F.col("event_type") == "purchase") & has_daily_key()


def sum_and_avg_aggs(total_alias: str, exact: bool) -> list[Column]:
    """Return the sum and average (``avg_order``) of ``amount``, as doubles or exactly from cents.

    If the exact sum overflows the decimal type, it is null and ``overflow_total`` holds the sum as
    a double.
    """
    if not exact:
        return [F.sum("amount").alias(total_alias), F.avg("amount").alias("avg_order")]
    total = exact_money_sum(F.col("amount"))
    return [
        total.alias(total_alias),
        exact_money_average(total, F.count("amount")).alias("avg_order"),
        F.when(total.isNull(), F.sum("amount")).alias("overflow_total"),
    ]


def exact_amounts_agg(total_alias: str) -> Column:
    """Return the ``exact`` struct of cent-precise aggregates, stored alongside the doubles."""
    return F.struct(*sum_and_avg_aggs(total_alias, exact=True)).alias("exact")


def daily_aggs(exact: bool = False) -> list[Column]:
    """Return aggregates for events, revenue, average order value, distinct users and anomalies."""
    return [
        F.count("*").alias("total_events"),
        *sum_and_avg_aggs("total_revenue", exact),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    ]


def aggregate_daily(silver_df: DataFrame, exact: bool = False) -> DataFrame:
    """Aggregate the daily metrics by date, region and category.

    Every event type counts as revenue, including refunds, and null keys form their own groups.
    ``exact`` sums whole cents, as required by the serving tables.
    """
    return silver_df.groupBy(*DAILY_KEY).agg(*daily_aggs(exact))


def aggregate_daily_purchases(silver_df: DataFrame) -> DataFrame:
    """Aggregate the daily metrics for purchases only, excluding rows with a null key column."""
    daily_df = aggregate_daily(silver_df.filter(is_reported_purchase()))
    return daily_df.withColumnRenamed("anomaly_count", "anomalies")


def rank_regions_by_revenue(daily_df: DataFrame) -> DataFrame:
    """Sum revenue and events per region and rank by revenue rounded to cents, then by name."""
    regions_df = daily_df.groupBy("region").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_events").alias("total_events"),
    )
    return add_row_numbers(regions_df, [F.round("total_revenue", 2).desc(), "region"])


def _rollup_keys() -> Column:
    """Return an array of the row's daily key per grouping set, with rolled-up columns as null."""

    def build_grouping_key(mask: tuple[bool, ...]) -> Column:
        key_flags = zip(DAILY_KEY, mask, strict=True)
        return F.struct(
            *[F.when(F.lit(keep), F.col(name)).alias(name) for name, keep in key_flags]
        )

    return F.array(
        *map(build_grouping_key, product((True, False), repeat=len(DAILY_KEY)))
    )


def compute_revenue_rollup(silver_df: DataFrame) -> DataFrame:
    """Compute the daily metrics for all eight grouping sets of date, region and category.

    A null key means "all", so input rows with a null key column are excluded. A plain cube would
    shuffle each event eight times to count distinct users. Instead, events are pre-aggregated to
    one row per user and daily key, which bounds skew from high-volume users, and each user's rows
    are then aggregated for all grouping sets in one task.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("events", "revenue", "anomalies")]
    user_rollup_df = (
        silver_df.filter(has_daily_key())
        .groupBy(*DAILY_KEY, "user_id")
        .agg(
            F.count("*").alias("events"),
            F.sum("amount").alias("revenue"),
            F.count_if("is_anomaly").alias("anomalies"),
        )
        .repartition("user_id")
        .select(F.inline(_rollup_keys()), "user_id", "events", "revenue", "anomalies")
        .groupBy(*DAILY_KEY, "user_id")
        .agg(*sum_aggs)
    )
    return user_rollup_df.groupBy(*DAILY_KEY).agg(
        F.sum("events").alias("total_events"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") / F.sum("events")).alias("avg_order"),
        F.count("*").alias("unique_users"),
        F.sum("anomalies").alias("anomaly_count"),
    )


def compute_net_revenue(clean_df: DataFrame) -> DataFrame:
    """Compute exact totals by event type and purchases net of refunds for each daily key.

    Amounts are null on overflow.
    """
    event_type = F.coalesce("event_type", F.lit(""))

    def sum_amount_if(condition: Column) -> Column:
        return exact_money_sum(F.when(condition, F.col("amount"))).try_cast(
            "decimal(28,2)"
        )

    purchases = sum_amount_if(event_type == "purchase")
    refunds = sum_amount_if(event_type == "refund")
    return clean_df.groupBy(*DAILY_KEY).agg(
        purchases.alias("purchase_amount"),
        refunds.alias("refund_amount"),
        sum_amount_if(~event_type.isin("purchase", "refund")).alias("other_amount"),
        (purchases - refunds).cast("decimal(28,2)").alias("net_revenue"),
        F.try_divide(refunds.cast("double"), purchases.cast("double")).alias(
            "refund_ratio"
        ),
    )
