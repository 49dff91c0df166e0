"""Coin market queries over raw feed responses and snapshots of parsed quotes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.json_text import KEEP_NULLS
from cupel.functions.times import timestamp_literal
from cupel.operators import analyst, coin_history, market
from cupel.operators.cleaning import with_audit_timestamp
from cupel.plans.market_run import (
    run_new_responses,
    write_validated_responses,
    write_documents,
    write_headlines,
    write_layers,
)
from cupel.queries import inputs
from cupel.schemas import FEED_NUMERIC_COLUMNS
from cupel.sources.market_feed import RESPONSE_KEY, explode_quotes, validate_responses
from cupel.workspace import make_unique_path, materialize


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "market_responses")


def _build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.normalize_market(inputs.read(spark, data_dir, "coin_quotes"))


def _get_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_bronze(spark, data_dir).filter(market.is_priced())


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.score_market(_build_bronze(spark, data_dir))


def market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze and silver layers, and store the headline metrics of each response."""
    root = make_unique_path(spark, "market")
    return write_headlines(write_layers(_read_responses(spark, data_dir), root), root)


def market_run_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed responses through all layers, and store each full result as JSON."""
    root = make_unique_path(spark, "market")
    return write_documents(write_layers(_read_responses(spark, data_dir), root), root)


def incremental_market_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.NEW_YEAR
) -> DataFrame:
    """Run the incremental market job three times and return the status of each run.

    The runs see the responses fetched before ``cutoff``, then all responses, then no new ones.
    """
    responses = _read_responses(spark, data_dir)
    root = make_unique_path(spark, "market")
    for available_responses in (
        responses.filter(F.col("fetched_at") < timestamp_literal(cutoff)),
        responses,
        responses,
    ):
        runs = run_new_responses(available_responses, root)
    return runs


def market_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response whose body is an array of objects into one typed row per coin."""
    quotes = explode_quotes(validate_responses(_read_responses(spark, data_dir)))
    return quotes.select(
        "response_id",
        "position",
        "fetched_at",
        "id",
        "symbol",
        "name",
        *FEED_NUMERIC_COLUMNS
    )


def market_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each response and quarantine the invalid ones."""
    validated = write_validated_responses(
        _read_responses(spark, data_dir), make_unique_path(spark, "market")
    )
    return validated.select(*RESPONSE_KEY, "verdict", "coins", "bad_coins")


def market_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalized quotes with their tier, direction and ingestion time."""
    return with_audit_timestamp(
        _build_bronze(spark, data_dir).drop("fetched_at"), "_ingested_at"
    )


def market_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five coins of each bronze snapshot, joined with its counts and size."""
    bronze = _build_bronze(spark, data_dir)
    return market.sample_market(bronze).join(
        market.profile_bronze(bronze), "fetched_at"
    )


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 coins by market cap in each snapshot."""
    top_coins = market.top_market_cap(_build_bronze(spark, data_dir))
    return top_coins.select("fetched_at", "position", "quote_id", "id", "market_cap")


def market_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score priced quotes for price anomalies and volume spikes within their snapshot."""
    quote_columns = (
        "quote_id",
        "fetched_at",
        "id",
        "price_usd",
        "volume_24h",
        "price_change_24h",
    )
    return _build_silver(spark, data_dir).select(
        *quote_columns, "z_score", "is_anomaly", "volume_spike"
    )


def market_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropped and flagged row counts, average change and sentiment per snapshot."""
    bronze = _build_bronze(spark, data_dir)
    return market.compute_market_quality(bronze, market.score_market(bronze))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each snapshot by market-cap tier."""
    return market.aggregate_by_tier(_build_silver(spark, data_dir))


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total market cap, total volume, and bullish and bearish coin counts per snapshot."""
    return market.compute_market_totals(_build_bronze(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers in each snapshot."""
    return analyst.top_movers(_get_priced_quotes(spark, data_dir))


def invest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers among each snapshot's large and mid caps."""
    return analyst.invest_picks(_get_priced_quotes(spark, data_dir))


def trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three flagged coins in each snapshot, with the alert reason."""
    return analyst.trade_alerts(_build_silver(spark, data_dir))


def caution_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst performers in each snapshot, with the severity of their drop."""
    return analyst.caution_list(_get_priced_quotes(spark, data_dir))


def market_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market sentiment and high-volatility flag of each snapshot."""
    return analyst.assess_market(_build_silver(spark, data_dir))


def analyst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst summary of each snapshot, with picks, alerts and cautions as JSON."""
    summary = analyst.build_analyst_summary(materialize(_build_silver(spark, data_dir)))
    array_columns = ("invest_picks", "trade_alerts", "caution")
    return summary.withColumns(
        {name: F.to_json(name, KEEP_NULLS) for name in array_columns}
    )


def market_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each priced quote as display strings for the dashboard."""
    formatted = market.with_display_columns(_get_priced_quotes(spark, data_dir))
    return formatted.select(
        "quote_id", "price_text", "market_cap_text", "volume_text", "change_text"
    )


def coin_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's flag counts and longest streak of flagged snapshots."""
    deduplicated = coin_history.deduplicate_coin_snapshots(
        _build_silver(spark, data_dir)
    )
    flags = materialize(
        deduplicated.select("id", "fetched_at", "is_anomaly", "volume_spike")
    )
    return coin_history.summarize_flag_history(flags)


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's transitions between market-cap tiers."""
    return coin_history.find_tier_changes(_build_bronze(spark, data_dir))


def coin_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily open, high, low and close (OHLC) prices and daily return."""
    return coin_history.compute_daily_ohlc(_build_bronze(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day forward return of each pick, alert and caution signal."""
    signal_columns = (
        "price_usd",
        "price_change_24h",
        "category",
        "is_anomaly",
        "volume_spike",
    )
    silver = materialize(
        _build_silver(spark, data_dir).select(
            "fetched_at", "quote_id", "id", *signal_columns
        )
    )
    return coin_history.with_forward_returns(analyst.build_signals(silver), silver)
