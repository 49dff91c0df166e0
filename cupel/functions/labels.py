"""Market classification rules: market cap tiers, price direction, sentiment and warnings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.display import format_fixed_point, signed_percent

# Minimum market cap in dollars for each tier, in descending order.
TIER_THRESHOLDS = {"Large Cap": 1e10, "Mid Cap": 1e9, "Small Cap": 1e8}
SMALLEST_TIER = "Micro Cap"
TIERS = (*TIER_THRESHOLDS, SMALLEST_TIER)

# Minimum average 24-hour percent change for each sentiment level, in descending order.
SENTIMENT_THRESHOLDS = {
    "strongly bullish": 3.0,
    "mildly bullish": 0.5,
    "neutral / sideways": -0.5,
    "mildly bearish": -3.0,
}
LOWEST_SENTIMENT = "strongly bearish"


def _bucketize(
    value: Column, thresholds: Mapping[str, float], default_label: str
) -> Column:
    cases = [
        F.when(value >= threshold, label) for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(default_label))


def cap_tier(market_cap: Column) -> Column:
    """Return the market cap tier. A value equal to a threshold belongs to the higher tier."""
    return _bucketize(market_cap, TIER_THRESHOLDS, SMALLEST_TIER)


def tier_order(tier: Column) -> Column:
    """Return the tier's rank, starting at 1 for the largest, or null for an unknown label."""
    return F.coalesce(
        *[F.when(tier == label, rank) for rank, label in enumerate(TIERS, start=1)]
    )


def direction_label(change: Column) -> Column:
    """Label a coin ``bullish`` unless it fell. Market totals count only gains as bullish."""
    return F.when(change < 0, "bearish").otherwise("bullish")


def market_sentiment(avg_change: Column) -> Column:
    """Return ``Bullish`` for a positive average change, else ``Bearish``. Nulls stay null."""
    return F.when(avg_change > 0, "Bullish").when(avg_change <= 0, "Bearish")


def market_mood(avg_change: Column) -> Column:
    """Classify the reported average change into one of five sentiment levels."""
    return _bucketize(avg_change, SENTIMENT_THRESHOLDS, LOWEST_SENTIMENT)


def mood_detail(
    avg_change: Column, gainer_count: Column, non_gainer_count: Column
) -> Column:
    """Format a summary of the metrics behind the sentiment label."""
    return F.format_string(
        "Average 24h change %s: %s of %s coins rose, %s did not.",
        signed_percent(avg_change),
        gainer_count,
        gainer_count + non_gainer_count,
        non_gainer_count,
    )


def is_volatile(
    anomaly_rate_pct: Column,
    spike_count: Column,
    max_rate_pct: float = 15.0,
    min_spikes: int = 3,
) -> Column:
    """Check whether the market is volatile based on its anomaly rate or volume spike count."""
    return (anomaly_rate_pct > max_rate_pct) | (spike_count >= min_spikes)


def format_volatility_warning(
    volatile: Column, anomaly_rate_pct: Column, spike_count: Column
) -> Column:
    """Format a message with the volatility level, anomaly rate and volume spike count."""
    return F.format_string(
        "%s volatility: anomaly rate %s%%, volume spikes %s.",
        F.when(volatile, "High").otherwise("Normal"),
        format_fixed_point(anomaly_rate_pct, 2),
        spike_count,
    )


def alert_reason(is_volume_spike: Column) -> Column:
    """Return a flagged coin's alert reason. Volume spikes take precedence over price anomalies."""
    return F.when(is_volume_spike, "volume spike").otherwise("price anomaly")


def drop_severity(change: Column, severe_pct: float = -8.0) -> Column:
    """Grade one of the worst performers. In a rising market even a gain is a moderate decline."""
    return F.when(change < severe_pct, "significant drop").otherwise("moderate decline")
