"""DuckDB reference SQL for the streaming queries' final tables, computed over the full input."""

from cupel.queries.common_sql import (
    CHURN_INTERVAL,
    CLEAN_CTE,
    CLEAN_MESSAGES_CTE,
    MESSAGES_CTE,
    PERIOD_END,
)
from cupel.queries.market_sql import SNAPSHOTS
from cupel.queries.monitoring_sql import (
    ACTIVE_USERS,
    CONSUMER_LAG,
    FAILURE_ALARM,
    LATENCY_HISTOGRAM,
)
from cupel.queries.transactions_sql import DAILY_MEASURES

PUBLISH_EVENTS = """
SELECT id, user_id, category, region, CASE WHEN isfinite(amount) THEN amount END AS amount,
    event_type,
    replace(strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        AS timestamp
FROM txn_events
"""

STREAM_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT * EXCLUDE (broker_ts, value, text), amount > 3000 AS is_anomaly FROM messages
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, broker_ts, coalesce(octet_length(value), 0) AS value_bytes,
    CASE WHEN value_bytes = 0 THEN 'empty' WHEN text IS NULL THEN 'malformed'
        WHEN json_type(text) <> 'OBJECT' THEN 'not_object' WHEN id IS NULL THEN 'missing_id'
        WHEN user_id IS NULL THEN 'missing_user' WHEN amount IS NULL THEN 'bad_amount'
        WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM messages WHERE reason IS NOT NULL
"""

STREAM_SIGMA_ALERTS = f"""
WITH {CLEAN_CTE}, {MESSAGES_CTE}
SELECT * FROM (
    SELECT partition_id, msg_offset, id, user_id, amount,
        (amount - (SELECT avg(amount) FROM clean))
            / (SELECT nullif(stddev_samp(amount), 0) FROM clean) AS z_score
    FROM messages
) WHERE abs(z_score) > 3
"""

STREAM_EVENTS_PROCESSED = f"""
WITH {MESSAGES_CTE}
SELECT region, category, count(*) AS events_processed FROM messages GROUP BY region, category
"""

STREAM_ANOMALIES_DETECTED = f"""
WITH {MESSAGES_CTE}
SELECT region, count(amount) AS scored_events, count(*) FILTER (amount > 3000) AS anomalies,
    100 * anomalies / nullif(scored_events, 0) AS anomaly_rate_pct
FROM messages GROUP BY region
"""

STREAM_LATENCY_HISTOGRAM = LATENCY_HISTOGRAM
STREAM_CONSUMER_LAG = CONSUMER_LAG
STREAM_FAILURE_ALARM = FAILURE_ALARM
STREAM_ACTIVE_USERS = ACTIVE_USERS

STREAM_SILVER = f"""
WITH {CLEAN_CTE}
SELECT id, seq, user_id, category, region, amount, event_type, timestamp, event_date,
    amount > 3000 AS is_anomaly
FROM clean
"""

_DAILY = f"""
SELECT event_date, region, category, {DAILY_MEASURES},
    count(*) FILTER (amount > 3000) AS anomaly_count
FROM clean GROUP BY event_date, region, category
"""

STREAM_DAILY_GOLD = f"WITH {CLEAN_CTE} {_DAILY}"

TOPIC_TO_LIVE_GOLD = f"WITH {CLEAN_MESSAGES_CTE} {_DAILY}"

STREAM_USER_PROFILES = f"""
WITH {CLEAN_CTE}
SELECT user_id, count(*) AS total_orders, sum(amount) AS lifetime_value, avg(amount) AS avg_order,
    count(*) FILTER (amount > 3000) AS anomaly_count, max(timestamp) AS last_seen
FROM clean GROUP BY user_id
"""

STREAM_CHURN_SPELLS = f"""
WITH {CLEAN_CTE}
SELECT user_id, timestamp AS last_seen, timestamp + {CHURN_INTERVAL} AS churned_at,
    lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS returned_at
FROM clean WHERE timestamp <= {PERIOD_END}
QUALIFY coalesce(returned_at, {PERIOD_END}) >= churned_at
"""

STREAM_MARKET_STATUS = f"""
WITH {SNAPSHOTS}
SELECT quote_id, fetched_at, id, price_usd, price_change_24h, is_anomaly, volume_spike
FROM silver QUALIFY fetched_at = max(fetched_at) OVER ()
"""

REPLAY_QUARANTINE = rf"""
WITH {MESSAGES_CTE},
repaired AS (
    SELECT partition_id, msg_offset, m.user_id IS NULL OR m.amount IS NULL AS replayed, id,
        coalesce(m.user_id, text ->> '$.userId') AS user_id, category, region,
        CASE WHEN regexp_full_match(text ->> '$.amount', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(text ->> '$.amount' AS DOUBLE) END AS amount,
        event_type, timestamp, event_date
    FROM messages m
)
SELECT *, amount > 3000 AS is_anomaly FROM repaired
WHERE id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
"""
