"""Bronze, silver and gold transformations for market snapshots.

Every operator processes any number of snapshots independently. ``by`` lists the snapshot key
columns. Within a snapshot, ``quote_id`` gives the feed order and is the tiebreaker.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.display import format_billions, price_text, signed_percent
from cupel.functions.labels import (
    TIERS,
    cap_tier,
    direction_label,
    market_sentiment,
    tier_order,
)
from cupel.functions.numbers import (
    BILLION,
    finite_or_null,
    finite_or_zero,
    mean_and_deviation,
    round_scaled,
    sum_or_zero,
)
from cupel.operators.groups import top_n_per_group, with_group_aggregates
from cupel.schemas import FEED_NUMERIC_COLUMNS

SNAPSHOT_KEY = ("fetched_at",)
UNIVERSE_SIZE = 100

_TEXT_COLUMNS = ("id", "symbol", "name", "category", "event_type")
MARKET_COLUMNS = (
    "id",
    "symbol",
    "name",
    "category",
    *FEED_NUMERIC_COLUMNS.values(),
    "event_type",
    "timestamp",
)

# Added to the standard deviation so that a zero-variance snapshot gets z-scores of 0.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Shortlist:
    """A top-``n`` list of ``eligible`` coins by ascending ``rank``, with ``shown`` as its columns."""

    n: int
    rank: Column
    shown: Sequence[Column | str]
    eligible: Column | bool = True

    def rows(self, coins: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each snapshot's top coins as rows with a ``position``, for any snapshot size."""
        eligible_df = coins.filter(F.lit(self.eligible))
        top_df = top_n_per_group(eligible_df, by, [self.rank, "quote_id"], self.n)
        return top_df.select(*by, "position", *self.shown)

    def nested(self, name: str) -> Column:
        """Return an aggregate that collects the top coins into an array, for bounded snapshots."""
        entry = F.struct(F.lit(0).alias("position"), *self.shown).alias("entry")
        ranked_entry = F.when(
            F.lit(self.eligible), F.struct(self.rank.alias("rank"), "quote_id", entry)
        )
        top_entries = F.slice(F.sort_array(F.collect_list(ranked_entry)), 1, self.n)[
            "entry"
        ]
        return F.transform(
            top_entries, lambda item, index: item.withField("position", index + 1)
        ).alias(name)


def normalize_market(quotes: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Build bronze: label every feed row, fill missing numbers with 0 and uppercase the symbol."""
    numeric_columns = {
        name: finite_or_zero(F.col(field))
        for field, name in FEED_NUMERIC_COLUMNS.items()
    }
    derived_columns = {
        "symbol": F.upper("symbol"),
        "category": cap_tier(F.col("market_cap")),
        "event_type": direction_label(F.col("price_change_24h")),
        "timestamp": F.col("fetched_at"),
    }
    return (
        quotes.withColumns(numeric_columns)
        .withColumns(derived_columns)
        .select(*by, "quote_id", *MARKET_COLUMNS)
    )


def top_market_cap(
    bronze: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int | None = UNIVERSE_SIZE
) -> DataFrame:
    """Return each snapshot's top ``n`` coins by market cap (all if None), before any cleaning."""
    return top_n_per_group(bronze, by, [F.desc("market_cap"), "quote_id"], n)


def first_coins_shortlist(n: int = 5) -> Shortlist:
    """Return a ``Shortlist`` of the first ``n`` coins in feed order."""
    output_columns = "symbol", "name", "price_usd", "price_change_24h", "category"
    return Shortlist(n, F.col("quote_id"), output_columns)


def sample_market(
    bronze: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, n: int = 5
) -> DataFrame:
    """Return the first ``n`` coins of each snapshot in feed order."""
    return first_coins_shortlist(n).rows(bronze, by)


def bronze_aggs() -> list[Column]:
    """Return aggregates for row count, bullish and bearish counts, and estimated size.

    Size is the byte length of the string columns plus 8 bytes for every other value.
    """
    fixed_bytes = 8 * (len(MARKET_COLUMNS) - len(_TEXT_COLUMNS))
    row_bytes = F.octet_length(F.concat_ws("", *_TEXT_COLUMNS)) + fixed_bytes
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col("event_type") == "bullish").alias("bullish"),
        F.count_if(F.col("event_type") == "bearish").alias("bearish"),
        round_scaled(F.sum(row_bytes), 1, unit=1024).alias("size_kb"),
    ]


def profile_bronze(bronze: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Compute the row count, bullish and bearish counts, and estimated size of each snapshot."""
    return bronze.groupBy(*by).agg(*bronze_aggs())


def is_priced() -> Column:
    """Return a predicate for rows that qualify for silver: a non-null id and a positive price."""
    return F.col("id").isNotNull() & (F.col("price_usd") > 0)


def _z_score(value: Column, stats: Column) -> Column:
    return finite_or_null((value - stats["mean"]) / (stats["deviation"] + _EPSILON))


def score_market(
    bronze: DataFrame,
    by: Sequence[str] = SNAPSHOT_KEY,
    change_z_threshold: float = 2.0,
    volume_z_threshold: float = 3.0,
    bounded: bool = False,
) -> DataFrame:
    """Build silver: keep the priced rows and flag outliers by z-score within each snapshot.

    ``is_anomaly`` flags an unusual 24-hour change in either direction, and ``volume_spike`` an
    unusually high volume. A single-coin snapshot gets a null ``z_score`` and neither flag. Snapshots
    of ``bounded`` size, such as single API responses, use a window; others use a salted join.
    """
    change = F.col("price_change_24h")
    volume = F.col("volume_24h")
    priced_df = bronze.filter(is_priced())
    stat_inputs = {"_changes": change, "_volumes": volume}
    window = Window.partitionBy(*by) if bounded else None
    stats = [
        mean_and_deviation(value, window).alias(name)
        for name, value in stat_inputs.items()
    ]
    if bounded:
        with_stats_df = priced_df.select("*", *stats)
    else:
        with_stats_df = with_group_aggregates(priced_df, by, "quote_id", *stats)
    change_z = _z_score(change, F.col("_changes"))
    volume_z = _z_score(volume, F.col("_volumes"))
    return with_stats_df.withColumns(
        {
            "z_score": round_scaled(change_z, 3),
            "is_anomaly": F.coalesce(
                F.abs(change_z) > change_z_threshold, F.lit(False)
            ),
            "volume_spike": F.coalesce(volume_z > volume_z_threshold, F.lit(False)),
        }
    ).drop("_changes", "_volumes")


def silver_aggs() -> list[Column]:
    """Return aggregates for coin and gainer counts, anomalies, average change and sentiment."""
    change = F.col("price_change_24h")
    anomaly_count = F.count_if("is_anomaly")
    return [
        F.count("*").alias("rows_out"),
        F.count_if(change > 0).alias("risers"),
        anomaly_count.alias("price_anomalies"),
        F.count_if("volume_spike").alias("volume_spikes"),
        round_scaled(100 * anomaly_count / F.count("*"), 2).alias("anomaly_rate_pct"),
        round_scaled(F.avg(change), 2).alias("avg_change_24h"),
        market_sentiment(F.avg(change)).alias("market_sentiment"),
    ]


def summarize_silver(silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Compute ``silver_aggs`` for each snapshot."""
    return silver.groupBy(*by).agg(*silver_aggs())


def quality_metric_columns() -> list[Column | str]:
    """Return the data quality metric columns, derived from ``rows_in`` and ``silver_aggs``."""
    dropped_count = (F.col("rows_in") - F.col("rows_out")).alias("dropped")
    anomaly_columns = "price_anomalies", "volume_spikes", "anomaly_rate_pct"
    return [
        "rows_in",
        "rows_out",
        dropped_count,
        *anomaly_columns,
        "avg_change_24h",
        "market_sentiment",
    ]


def compute_market_quality(
    bronze: DataFrame, silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Compute data quality metrics for each snapshot, including those with no silver rows."""
    input_counts_df = bronze.groupBy(*by).agg(F.count("*").alias("rows_in"))
    joined_df = input_counts_df.join(summarize_silver(silver, by), list(by), "left")
    filled_df = joined_df.fillna(0, ["rows_out", "price_anomalies", "volume_spikes"])
    return filled_df.select(*by, *quality_metric_columns())


def total_in_billions(value: Column | str) -> Column:
    """Return an aggregate that sums dollar values in billions, rounded to 2 decimal places."""
    return round_scaled(sum_or_zero(value), 2, unit=BILLION)


def _tier_aggs(in_tier: Column) -> list[Column]:
    return [
        total_in_billions(F.when(in_tier, F.col("market_cap"))).alias(
            "total_market_cap_b"
        ),
        total_in_billions(F.when(in_tier, F.col("volume_24h"))).alias("total_volume_b"),
        F.count_if(in_tier).alias("coin_count"),
        round_scaled(F.avg(F.when(in_tier, F.col("price_change_24h"))), 2).alias(
            "avg_change_24h"
        ),
        F.count_if(in_tier & F.col("is_anomaly")).alias("anomaly_count"),
    ]


def aggregate_by_tier(silver: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Aggregate market cap, volume, coins, unweighted mean change and anomalies per non-empty tier."""
    sort_order = tier_order(F.col("category")).alias("tier_order")
    return silver.groupBy(*by, "category").agg(sort_order, *_tier_aggs(F.lit(True)))


def tier_breakdown_agg() -> Column:
    """Return an aggregate with the ``aggregate_by_tier`` metrics as an array, largest tier first."""
    tier_structs = [
        F.struct(
            F.lit(sort_order).alias("tier_order"),
            F.lit(tier).alias("category"),
            *_tier_aggs(F.col("category") == tier),
        )
        for sort_order, tier in enumerate(TIERS, start=1)
    ]
    return F.filter(F.array(*tier_structs), lambda tier: tier["coin_count"] > 0)


def market_total_aggs() -> list[Column]:
    """Return aggregates for totals over the priced coins. An unchanged price counts as bearish."""
    has_price = is_priced()
    is_gainer = F.col("price_change_24h") > 0
    return [
        total_in_billions(F.when(has_price, F.col("market_cap"))).alias(
            "total_market_cap_b"
        ),
        total_in_billions(F.when(has_price, F.col("volume_24h"))).alias(
            "total_volume_b"
        ),
        F.count_if(has_price & is_gainer).alias("bullish_coins"),
        F.count_if(has_price & ~is_gainer).alias("bearish_coins"),
        F.count_if(has_price).alias("total_coins"),
    ]


def compute_market_totals(
    bronze: DataFrame, by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Compute ``market_total_aggs`` for each snapshot."""
    return bronze.groupBy(*by).agg(*market_total_aggs())


def with_display_columns(df: DataFrame) -> DataFrame:
    """Add formatted price, market cap, volume and price change strings for dashboards."""
    return df.withColumns(
        {
            "price_text": price_text(F.col("price_usd")),
            "market_cap_text": format_billions(F.col("market_cap"), 1),
            "volume_text": format_billions(F.col("volume_24h"), 2),
            "change_text": signed_percent(F.col("price_change_24h")),
        }
    )
