"""Rule-based analysis of each market snapshot: movers, picks, alerts, cautions and sentiment.

Shortlists rank priced rows within each snapshot; ties are broken by feed order.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions import labels
from cupel.operators.market import SNAPSHOT_KEY, Shortlist, summarize_silver

ESTABLISHED_TIERS = ("Large Cap", "Mid Cap")

_COIN_COLUMNS = ("id", "symbol", "name")
_CHANGE_COLUMN = "price_change_24h"


def gainers(n: int = 5) -> Shortlist:
    """Shortlist the coins with the highest 24-hour change, even if they all fell."""
    return Shortlist(
        n, -F.col(_CHANGE_COLUMN), [*_COIN_COLUMNS, "price_usd", _CHANGE_COLUMN]
    )


def losers(n: int = 5) -> Shortlist:
    """Shortlist the coins with the lowest 24-hour change, even if they all rose."""
    return Shortlist(
        n, F.col(_CHANGE_COLUMN), [*_COIN_COLUMNS, "price_usd", _CHANGE_COLUMN]
    )


def picks(n: int = 3, tiers: Sequence[str] = ESTABLISHED_TIERS) -> Shortlist:
    """Shortlist the coins with the largest positive 24-hour change in the given ``tiers``."""
    is_eligible = F.col("category").isin(*tiers) & (F.col(_CHANGE_COLUMN) > 0)
    return Shortlist(
        n,
        -F.col(_CHANGE_COLUMN),
        [*_COIN_COLUMNS, _CHANGE_COLUMN, "category"],
        is_eligible,
    )


def alerts(n: int = 3) -> Shortlist:
    """Shortlist flagged coins with the reason. Ranking is by signed change, so a crash is last."""
    reason = labels.alert_reason(F.col("volume_spike")).alias("reason")
    columns = [
        *_COIN_COLUMNS,
        _CHANGE_COLUMN,
        "volume_24h",
        "is_anomaly",
        "volume_spike",
        reason,
    ]
    return Shortlist(
        n, -F.col(_CHANGE_COLUMN), columns, F.col("is_anomaly") | F.col("volume_spike")
    )


def cautions(n: int = 3) -> Shortlist:
    """Shortlist the worst performers, each with a note on the severity of its drop."""
    note = labels.drop_severity(F.col(_CHANGE_COLUMN)).alias("note")
    return Shortlist(n, F.col(_CHANGE_COLUMN), [*_COIN_COLUMNS, _CHANGE_COLUMN, note])


def signal_shortlists() -> dict[str, Shortlist]:
    """Return the three signal shortlists, keyed by summary column name."""
    return {"invest_picks": picks(), "trade_alerts": alerts(), "caution": cautions()}


def top_gainers(
    priced: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 5
) -> DataFrame:
    """Return the ``gainers`` for each snapshot."""
    return gainers(n).rows(priced, by)


def top_losers(
    priced: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 5
) -> DataFrame:
    """Return the ``losers`` for each snapshot."""
    return losers(n).rows(priced, by)


def invest_picks(
    priced: DataFrame,
    by: Sequence[str] = SNAPSHOT_KEY,
    n: int = 3,
    tiers: Sequence[str] = ESTABLISHED_TIERS,
) -> DataFrame:
    """Return the ``picks`` for each snapshot."""
    return picks(n, tiers).rows(priced, by)


def trade_alerts(
    silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 3
) -> DataFrame:
    """Return the ``alerts`` for each snapshot."""
    return alerts(n).rows(silver, by)


def caution_list(
    priced: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 3
) -> DataFrame:
    """Return the ``cautions`` for each snapshot."""
    return cautions(n).rows(priced, by)


def _stack_shortlists(
    coins: DataFrame, by: Sequence[str], label_col: str, **shortlists: Shortlist
) -> DataFrame:
    dfs = [
        shortlist.rows(coins, by).withColumn(label_col, F.lit(name))
        for name, shortlist in shortlists.items()
    ]
    combined = reduce(DataFrame.unionByName, dfs)
    return combined.select(*by, label_col, *combined.drop(*by, label_col).columns)


def top_movers(
    priced: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 5
) -> DataFrame:
    """Union gainers and losers into one table, labelled by ``side``."""
    return _stack_shortlists(priced, by, "side", gainer=gainers(n), loser=losers(n))


def build_signals(silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Return the coin id and price of every pick, alert and caution, labelled by ``signal``."""
    shortlists = {"pick": picks(), "alert": alerts(), "caution": cautions()}
    price_shortlists = {
        name: replace(shortlist, shown=["id", "price_usd"])
        for name, shortlist in shortlists.items()
    }
    return _stack_shortlists(silver, by, "signal", **price_shortlists)


def market_assessment_columns() -> dict[str, Column]:
    """Derive sentiment and volatility warning from the same rounded ``silver_aggs`` they report."""
    avg_change = F.col("avg_change_24h")
    anomaly_rate = F.col("anomaly_rate_pct")
    risers = F.col("risers")
    volume_spikes = F.col("volume_spikes")
    is_volatile = labels.is_volatile(anomaly_rate, volume_spikes)
    return {
        "avg_change_24h": avg_change,
        "mood": labels.market_mood(avg_change),
        "mood_detail": labels.mood_detail(
            avg_change, risers, F.col("rows_out") - risers
        ),
        "anomaly_rate_pct": anomaly_rate,
        "volume_spikes": volume_spikes,
        "high_volatility": is_volatile,
        "vol_warning": labels.format_volatility_warning(
            is_volatile, anomaly_rate, volume_spikes
        ),
    }


def assess_market(silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Return the sentiment and volatility warning for each snapshot."""
    return (
        summarize_silver(silver, by)
        .withColumns(market_assessment_columns())
        .select(*by, *market_assessment_columns())
    )


def build_analyst_summary(
    silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Build one nested row per snapshot with its sentiment, warning, picks, alerts and cautions."""
    summary = assess_market(silver, by).select(
        *by, "mood", "mood_detail", "vol_warning"
    )
    for name, shortlist in signal_shortlists().items():
        entries = shortlist.rows(silver, by)
        entry = F.struct(*entries.drop(*by).columns)
        nested = entries.groupBy(*by).agg(
            F.sort_array(F.collect_list(entry)).alias(name)
        )
        joined = summary.join(nested, list(by), "left")
        summary = joined.withColumn(name, F.coalesce(name, F.array()))
    return summary
