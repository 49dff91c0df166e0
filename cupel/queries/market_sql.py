"""DuckDB reference SQL for the market queries, excluding run times, sizes and free text."""

from cupel.queries.common_sql import NEW_YEAR, utc_date
from cupel.schemas import FEED_NUMERIC_COLUMNS


def _round_half_even(value: str, digits: int) -> str:
    """Return SQL for half-even rounding. Scale the shortest decimal string to keep ties exact."""
    scaled = f"try_cast(CAST({value} AS VARCHAR) || 'e{digits}' AS DOUBLE)"
    return f"round_even(coalesce({scaled}, ({value}) * 1e{digits}), 0) / 1e{digits}"


_ZEROED_NUMBERS = ", ".join(
    f"if(isfinite({field}), {field}, 0) AS {name}"
    for field, name in FEED_NUMERIC_COLUMNS.items()
)
_JSON_NUMBERS = ", ".join(
    f"""CASE WHEN json_type(coin, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN CAST(coin ->> '$.{field}' AS DOUBLE) END AS {field}"""
    for field in FEED_NUMERIC_COLUMNS
)

_NORMALISED = f"""
zeroed AS (
    SELECT snapshot, fetched_at, quote_id, id, upper(symbol) AS symbol, name, {_ZEROED_NUMBERS}
    FROM quotes
),
normalised AS (
    SELECT *, id IS NOT NULL AND price_usd > 0 AS priced,
        CASE WHEN market_cap >= 1e10 THEN 1 WHEN market_cap >= 1e9 THEN 2
            WHEN market_cap >= 1e8 THEN 3 ELSE 4 END AS tier_order,
        ['Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap'][tier_order] AS category,
        row_number() OVER (PARTITION BY snapshot ORDER BY market_cap DESC, quote_id) AS cap_rank
    FROM zeroed
)"""

_SCORED = f"""
scores AS (
    SELECT *,
        (price_change_24h - avg(price_change_24h) OVER s)
            / (stddev_samp(price_change_24h) OVER s + 1e-9) AS z,
        (volume_24h - avg(volume_24h) OVER s) / (stddev_samp(volume_24h) OVER s + 1e-9) AS volume_z
    FROM bronze WHERE priced WINDOW s AS (PARTITION BY snapshot)
),
silver AS (
    SELECT *, coalesce(abs(z) > 2, false) AS is_anomaly,
        coalesce(volume_z > 3, false) AS volume_spike
    FROM scores
),
summary AS (
    SELECT snapshot, fetched_at, count(*) AS rows_out,
        count(*) FILTER (is_anomaly) AS price_anomalies,
        count(*) FILTER (volume_spike) AS volume_spikes,
        {_round_half_even("100 * count(*) FILTER (is_anomaly) / count(*)", 2)} AS anomaly_rate_pct,
        {_round_half_even("avg(price_change_24h)", 2)} AS avg_change_24h,
        {_round_half_even("sum(market_cap) / 1e9", 2)} AS total_market_cap_b,
        if(avg(price_change_24h) > 0, 'Bullish', 'Bearish') AS market_sentiment,
        CASE WHEN avg_change_24h >= 3 THEN 'strongly bullish'
            WHEN avg_change_24h >= 0.5 THEN 'mildly bullish'
            WHEN avg_change_24h >= -0.5 THEN 'neutral / sideways'
            WHEN avg_change_24h >= -3 THEN 'mildly bearish' ELSE 'strongly bearish' END AS mood,
        first(symbol ORDER BY price_change_24h DESC, quote_id) AS top_gainer,
        first(symbol ORDER BY price_change_24h, quote_id) AS top_loser
    FROM silver GROUP BY snapshot, fetched_at
)"""

SNAPSHOTS = f"""
quotes AS (SELECT *, fetched_at AS snapshot FROM coin_quotes), {_NORMALISED},
bronze AS (SELECT * FROM normalised), {_SCORED}"""

_RESPONSES = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS text FROM market_responses
),
arrays AS (
    SELECT *, CASE WHEN http_status < 400 AND json_type(text) = 'ARRAY'
            AND len(list_filter(json_type(text, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(text, '$[*]') END AS elements
    FROM bodies
),
audit AS (
    SELECT response_id, fetched_at, len(elements) AS coins,
        len(list_filter(elements, lambda coin: NOT list_has_all(json_keys(coin), ['id', 'name'])
            OR (coin ->> '$.symbol') IS NULL)) AS bad_coins,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
            WHEN text IS NULL THEN 'malformed' WHEN elements IS NULL THEN 'not_array'
            WHEN coins = 0 THEN 'empty' WHEN bad_coins > 0 THEN 'bad_coin' ELSE 'ok' END AS verdict
    FROM arrays
),
scan AS (
    SELECT response_id, position::INT AS position, fetched_at, coin ->> '$.id' AS id,
        coin ->> '$.symbol' AS symbol, coin ->> '$.name' AS name, {_JSON_NUMBERS}
    FROM (
        SELECT response_id, fetched_at, unnest(elements) AS coin,
            generate_subscripts(elements, 1) AS position
        FROM arrays
    )
)"""


def _ranked_columns(direction: str) -> str:
    window_spec = (
        f"PARTITION BY fetched_at ORDER BY price_change_24h {direction}, quote_id"
    )
    return f"row_number() OVER ({window_spec})::INT AS position, id, symbol, name"


MARKET_RUN = f"""
WITH {_RESPONSES},
quotes AS (
    SELECT *, response_id AS snapshot, position AS quote_id FROM scan
    WHERE response_id IN (SELECT response_id FROM audit WHERE verdict = 'ok')
),
{_NORMALISED}, bronze AS (SELECT * FROM normalised WHERE cap_rank <= 100), {_SCORED}
SELECT snapshot AS response_id, fetched_at,
    (SELECT count(*) FROM bronze WHERE bronze.snapshot = summary.snapshot) AS rows_in, rows_out,
    price_anomalies, volume_spikes, avg_change_24h, total_market_cap_b, mood, top_gainer, top_loser
FROM summary
"""

MARKET_JSON_SCAN = f"WITH {_RESPONSES} SELECT * FROM scan"

MARKET_RESPONSE_AUDIT = f"""
WITH {_RESPONSES} SELECT response_id, fetched_at, verdict, coins, bad_coins FROM audit
"""

MARKET_BRONZE = f"""
WITH {SNAPSHOTS}
SELECT quote_id, id, symbol, name, category, {", ".join(FEED_NUMERIC_COLUMNS.values())},
    if(price_change_24h >= 0, 'bullish', 'bearish') AS event_type, fetched_at AS timestamp
FROM bronze
"""

MARKET_BRONZE_PROFILE = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, row_number() OVER (s ORDER BY quote_id)::INT AS position, symbol, name,
    price_usd, price_change_24h, category, count(*) OVER s AS row_count,
    count(*) FILTER (price_change_24h >= 0) OVER s AS bullish,
    count(*) FILTER (price_change_24h < 0) OVER s AS bearish
FROM bronze WINDOW s AS (PARTITION BY fetched_at) QUALIFY position <= 5
"""

TOP_MARKET_CAP = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, cap_rank::INT AS position, quote_id, id, market_cap
FROM bronze WHERE cap_rank <= 100
"""

MARKET_SILVER = f"""
WITH {SNAPSHOTS}
SELECT quote_id, fetched_at, id, price_usd, volume_24h, price_change_24h,
    {_round_half_even("z", 3)} AS z_score, is_anomaly, volume_spike
FROM silver
"""

MARKET_QUALITY = f"""
WITH {SNAPSHOTS}, received AS (SELECT fetched_at, count(*) AS rows_in FROM bronze GROUP BY ALL)
SELECT fetched_at, rows_in, coalesce(rows_out, 0) AS rows_out,
    rows_in - coalesce(rows_out, 0) AS dropped, coalesce(price_anomalies, 0) AS price_anomalies,
    coalesce(volume_spikes, 0) AS volume_spikes, anomaly_rate_pct, avg_change_24h, market_sentiment
FROM received LEFT JOIN summary USING (fetched_at)
"""

TIER_BREAKDOWN = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, category, tier_order,
    {_round_half_even("sum(market_cap) / 1e9", 2)} AS total_market_cap_b,
    {_round_half_even("sum(volume_24h) / 1e9", 2)} AS total_volume_b, count(*) AS coin_count,
    {_round_half_even("avg(price_change_24h)", 2)} AS avg_change_24h,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM silver GROUP BY fetched_at, category, tier_order
"""

MARKET_TOTALS = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, {_round_half_even("sum(if(priced, market_cap, 0)) / 1e9", 2)} AS total_market_cap_b,
    {_round_half_even("sum(if(priced, volume_24h, 0)) / 1e9", 2)} AS total_volume_b,
    count(*) FILTER (priced AND price_change_24h > 0) AS bullish_coins,
    count(*) FILTER (priced AND price_change_24h <= 0) AS bearish_coins,
    count(*) FILTER (priced) AS total_coins
FROM bronze GROUP BY fetched_at
"""

TOP_MOVERS = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, 'gainer' AS side, {_ranked_columns("DESC")}, price_usd, price_change_24h
FROM silver QUALIFY position <= 5
UNION ALL
SELECT fetched_at, 'loser', {_ranked_columns("ASC")}, price_usd, price_change_24h
FROM silver QUALIFY position <= 5
"""

INVEST_PICKS = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, {_ranked_columns("DESC")}, price_change_24h, category
FROM silver WHERE market_cap >= 1e9 AND price_change_24h > 0 QUALIFY position <= 3
"""

TRADE_ALERTS = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, {_ranked_columns("DESC")}, price_change_24h, volume_24h, is_anomaly, volume_spike,
    if(volume_spike, 'volume spike', 'price anomaly') AS reason
FROM silver WHERE is_anomaly OR volume_spike QUALIFY position <= 3
"""

CAUTION_LIST = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, {_ranked_columns("ASC")}, price_change_24h,
    if(price_change_24h < -8, 'significant drop', 'moderate decline') AS note
FROM silver QUALIFY position <= 3
"""

MARKET_MOOD = f"""
WITH {SNAPSHOTS}
SELECT fetched_at, avg_change_24h, mood, anomaly_rate_pct, volume_spikes,
    anomaly_rate_pct > 15 OR volume_spikes >= 3 AS high_volatility
FROM summary
"""

MARKET_DISPLAY = f"""
WITH {SNAPSHOTS}
SELECT quote_id,
    if(price_usd < 1, format('${{:.4f}}', price_usd), format('${{:,.2f}}', price_usd))
        AS price_text,
    format('${{:,.1f}}B', market_cap / 1e9) AS market_cap_text,
    format('${{:,.2f}}B', volume_24h / 1e9) AS volume_text,
    if(price_change_24h < 0, '-', '+') || format('{{:.2f}}%', abs(price_change_24h)) AS change_text
FROM silver
"""

COIN_FLAG_HISTORY = f"""
WITH {SNAPSHOTS},
appearances AS (
    SELECT *, is_anomaly OR volume_spike AS flagged FROM silver
    QUALIFY quote_id = min(quote_id) OVER (PARTITION BY id, fetched_at)
),
runs AS (
    SELECT *, count(*) FILTER (NOT flagged) OVER (PARTITION BY id ORDER BY fetched_at) AS run
    FROM appearances
),
streaks AS (SELECT *, count(*) FILTER (flagged) OVER (PARTITION BY id, run) AS streak FROM runs)
SELECT id, count(*) AS appearances, count(*) FILTER (is_anomaly) AS price_anomalies,
    count(*) FILTER (volume_spike) AS volume_spikes,
    max(fetched_at) FILTER (flagged) AS last_flagged_at, max(streak) AS longest_streak
FROM streaks GROUP BY id
"""

TIER_CHANGES = f"""
WITH {SNAPSHOTS},
appearances AS (
    SELECT * FROM bronze WHERE priced AND market_cap > 0
    QUALIFY quote_id = min(quote_id) OVER (PARTITION BY id, fetched_at)
)
SELECT id, fetched_at, lag(fetched_at) OVER coin AS previous_at,
    lag(category) OVER coin AS from_tier, category AS to_tier, market_cap
FROM appearances WINDOW coin AS (PARTITION BY id ORDER BY fetched_at) QUALIFY from_tier <> to_tier
"""

INCREMENTAL_MARKET_RUN = f"""
WITH results AS (SELECT *, if(fetched_at < {NEW_YEAR}, 1, 2) AS first_run FROM ({MARKET_RUN}))
SELECT run_no,
    (SELECT count(*) FROM market_responses WHERE if(fetched_at < {NEW_YEAR}, 1, 2) = run_no)
        AS responses_handled,
    count(CASE WHEN first_run = run_no THEN 1 END) OVER (PARTITION BY run_no) AS results_added,
    count(response_id) OVER (PARTITION BY run_no) AS results_stored,
    response_id, fetched_at, rows_out, top_gainer, top_loser
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN results ON first_run <= run_no
QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY fetched_at DESC, response_id DESC) = 1
"""

COIN_DAILY_PRICES = f"""
WITH {SNAPSHOTS},
days AS (
    SELECT id, {utc_date("fetched_at")} AS price_date, count(*) AS quotes,
        first(price_usd ORDER BY fetched_at) AS open_price, max(price_usd) AS high_price,
        min(price_usd) AS low_price, last(price_usd ORDER BY fetched_at) AS close_price,
        last(market_cap ORDER BY fetched_at) AS market_cap,
        last(volume_24h ORDER BY fetched_at) AS volume_24h
    FROM bronze
    WHERE quote_id IN (SELECT min(quote_id) FROM bronze WHERE priced GROUP BY id, fetched_at)
    GROUP BY id, price_date
)
SELECT d.*, 100 * (d.close_price - p.close_price) / p.close_price AS return_pct
FROM days d LEFT JOIN days p ON p.id = d.id AND p.price_date = d.price_date - 1
"""

SIGNAL_BACKTEST = f"""
WITH {SNAPSHOTS},
signals AS (
    SELECT fetched_at, 'pick' AS signal, {_ranked_columns("DESC")}, price_usd
    FROM silver WHERE market_cap >= 1e9 AND price_change_24h > 0
    UNION ALL
    SELECT fetched_at, 'alert', {_ranked_columns("DESC")}, price_usd
    FROM silver WHERE is_anomaly OR volume_spike
    UNION ALL
    SELECT fetched_at, 'caution', {_ranked_columns("ASC")}, price_usd FROM silver
)
SELECT s.fetched_at, signal, position, s.id, s.price_usd, q.fetched_at AS later_at,
    q.price_usd AS later_price, 100 * (q.price_usd - s.price_usd) / s.price_usd AS return_pct
FROM signals s LEFT JOIN silver q
    ON q.id = s.id AND epoch_us(q.fetched_at) - epoch_us(s.fetched_at) BETWEEN 864e8 AND 1728e8
WHERE position <= 3
QUALIFY row_number() OVER (
    PARTITION BY s.fetched_at, signal, position ORDER BY q.fetched_at, q.quote_id
) = 1
"""
