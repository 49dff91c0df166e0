"""Per-coin history across snapshots. Duplicates within a snapshot resolve to the first quote."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import DAY, period_index, add_seconds, utc_date
from cupel.operators.groups import dedupe_by_key
from cupel.operators.market import is_priced
from cupel.operators.sequences import compute_longest_streak, with_previous_row


def deduplicate_coin_snapshots(df: DataFrame) -> DataFrame:
    """Keep the first quote for each coin and snapshot."""
    return dedupe_by_key(df, ["id", "fetched_at"], ["quote_id"])


def summarize_flag_history(coin_snapshots: DataFrame) -> DataFrame:
    """Return the flag counts, last flagged time and longest flag streak for each coin in silver.

    A coin's absence from a snapshot does not break its streak.
    """
    is_flagged = F.col("is_anomaly") | F.col("volume_spike")
    counts_df = coin_snapshots.groupBy("id").agg(
        F.count("*").alias("appearances"),
        F.count_if("is_anomaly").alias("price_anomalies"),
        F.count_if("volume_spike").alias("volume_spikes"),
        F.max(F.when(is_flagged, F.col("fetched_at"))).alias("last_flagged_at"),
    )
    return counts_df.join(
        compute_longest_streak(coin_snapshots, "id", "fetched_at", is_flagged), "id"
    )


def find_tier_changes(bronze: DataFrame) -> DataFrame:
    """Return each coin's tier changes, ignoring quotes without a market cap."""
    valid_df = bronze.filter(is_priced() & (F.col("market_cap") > 0))
    quotes_df = deduplicate_coin_snapshots(valid_df).select(
        "id", "fetched_at", "category", "market_cap"
    )
    changes_df = with_previous_row(quotes_df, "id", "fetched_at", ["category"]).filter(
        F.col("category") != F.col("previous.category")
    )
    return changes_df.select(
        "id",
        "fetched_at",
        F.col("previous.fetched_at").alias("previous_at"),
        F.col("previous.category").alias("from_tier"),
        F.col("category").alias("to_tier"),
        "market_cap",
    )


def compute_daily_ohlc(bronze: DataFrame) -> DataFrame:
    """Compute open, high, low, close and day-over-day return for each coin and UTC day."""
    closing_columns = {
        "close_price": "price_usd",
        "market_cap": "market_cap",
        "volume_24h": "volume_24h",
    }
    daily_df = (
        deduplicate_coin_snapshots(bronze.filter(is_priced()))
        .groupBy("id", utc_date("fetched_at").alias("price_date"))
        .agg(
            F.count("*").alias("quotes"),
            F.min_by("price_usd", "fetched_at").alias("open_price"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            *(
                F.max_by(source, "fetched_at").alias(name)
                for name, source in closing_columns.items()
            ),
        )
    )
    previous_day_window = (
        Window.partitionBy("id").orderBy(F.unix_date("price_date")).rangeBetween(-1, -1)
    )
    previous_close = F.max("close_price").over(previous_day_window)
    return daily_df.withColumn(
        "return_pct", 100 * (F.col("close_price") - previous_close) / previous_close
    )


def with_forward_returns(
    signals: DataFrame, prices: DataFrame, horizon_seconds: int = DAY
) -> DataFrame:
    """Add each signal's forward price and return, from the first quote one to two horizons later.

    Time is bucketed into periods of ``horizon_seconds``. A signal matches the next quote in the
    period containing its target time, falling back to the first quote of the following period.
    This limits each window partition to one coin and period, and avoids a range join.
    """
    quotes_df = deduplicate_coin_snapshots(prices).select(
        "id",
        F.col("fetched_at").alias("time"),
        F.struct("fetched_at", "price_usd").alias("later"),
    )
    targets_df = signals.withColumn("time", add_seconds("fetched_at", horizon_seconds))
    period = period_index("time", horizon_seconds)
    next_period_open_df = quotes_df.groupBy("id", (period - 1).alias("period")).agg(
        F.min("time").alias("time"), F.min("later").alias("later")
    )
    descending_window = Window.partitionBy("id", "period").orderBy(
        F.desc("time"), F.isnull("later")
    )
    next_quote = F.last("later", True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_quote = F.when(
        F.col("later.fetched_at") <= add_seconds("time", horizon_seconds),
        F.col("later"),
    )
    price = F.col("price_usd")
    return (
        targets_df.unionByName(quotes_df, allowMissingColumns=True)
        .withColumn("period", period)
        .unionByName(next_period_open_df, allowMissingColumns=True)
        .withColumn("later", next_quote)
        .filter(F.col("fetched_at").isNotNull())
        .select(
            *signals.columns,
            matched_quote["fetched_at"].alias("later_at"),
            matched_quote["price_usd"].alias("later_price"),
            (100 * (matched_quote["price_usd"] - price) / price).alias("return_pct"),
        )
    )
