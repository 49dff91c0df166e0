"""DuckDB reference SQL for the serving queries. Load timestamps are excluded."""

from cupel.queries.common_sql import (
    DECIMAL_AMOUNT,
    CHURN_INTERVAL,
    CLEAN_CTE,
    CLEAN_MESSAGES_CTE,
    HAS_DAILY_KEY,
    IS_VALID,
    NEW_YEAR,
    PERIOD_END,
    SILVER_CTE,
    rounded_ratio,
    utc_date,
)

_TOTAL = f"try_cast(sum({DECIMAL_AMOUNT}) AS DECIMAL(18,2))"
_AVERAGE = f"try_cast({rounded_ratio(f'sum({DECIMAL_AMOUNT})', 'count(*)', 4)} AS DECIMAL(18,4))"

_DAILY = f"""
daily AS (
    SELECT event_date, region, category, count(*) AS total_events, {_TOTAL} AS total_revenue,
        {_AVERAGE} AS avg_order, count(DISTINCT user_id) AS unique_users,
        count(*) FILTER (is_anomaly) AS anomaly_count,
        CASE WHEN max(arrived_at) < {NEW_YEAR} THEN 'untouched'
            WHEN min(arrived_at) >= {NEW_YEAR} THEN 'inserted' ELSE 'updated' END AS last_action
    FROM silver WHERE {HAS_DAILY_KEY} AND length(region) <= 64 AND length(category) <= 64
    GROUP BY event_date, region, category
    HAVING total_revenue IS NOT NULL AND avg_order IS NOT NULL
)"""

_USERS = f"""{CLEAN_CTE},
users AS (
    SELECT user_id, count(*) AS total_orders, {_TOTAL} AS lifetime_value, {_AVERAGE} AS avg_order,
        max(timestamp) AS last_seen,
        coalesce(last_seen <= {PERIOD_END} - {CHURN_INTERVAL}, false) AS is_churned,
        CASE WHEN max(arrived_at) < {NEW_YEAR}
                AND is_churned = coalesce(last_seen <= {NEW_YEAR} - {CHURN_INTERVAL}, false)
            THEN {NEW_YEAR} ELSE {PERIOD_END} END AS updated_at
    FROM clean WHERE length(user_id) <= 64 GROUP BY user_id
    HAVING lifetime_value IS NOT NULL AND avg_order IS NOT NULL
)"""

_REGION_MEASURES = f"""
    sum(total_revenue)::DECIMAL(28,2) AS total_revenue, sum(total_events)::BIGINT AS total_events,
    ({rounded_ratio("sum(avg_order)", "count(*)", 8)})::DECIMAL(22,8) AS avg_order,
    sum(anomaly_count)::BIGINT AS total_anomalies"""

SERVING_LOAD_DAILY = (
    f"WITH {SILVER_CTE}, {_DAILY} SELECT * EXCLUDE (last_action) FROM daily"
)

SERVING_LOAD_USERS = f"WITH {_USERS} SELECT * EXCLUDE (updated_at) FROM users"

REVENUE_SUMMARY = f"""
WITH {SILVER_CTE}, {_DAILY}
SELECT region, row_number() OVER (ORDER BY sum(total_revenue) DESC, region)::INT AS position,
    {_REGION_MEASURES}
FROM daily GROUP BY region
"""

TOPIC_TO_DASHBOARD = f"""
WITH {CLEAN_MESSAGES_CTE},
silver AS (SELECT *, broker_ts AS arrived_at, amount > 3000 AS is_anomaly FROM clean),
{_DAILY}
SELECT region, {_REGION_MEASURES} FROM daily GROUP BY region
"""

SERVING_VIOLATIONS = f"""
WITH loads AS (
    SELECT date_trunc('month', {utc_date("arrived_at")}) AS month, region, category, user_id,
        {utc_date("timestamp")} AS event_date, CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM txn_events
),
offered AS (
    SELECT 'daily_events' AS target, event_date, region, category, NULL AS user_id,
        NOT ({HAS_DAILY_KEY}) AS null_key, length(region) > 64 OR length(category) > 64 AS too_long,
        abs(sum(amount)) >= 1e16 OR abs(avg(amount)) >= 1e14 AS out_of_range
    FROM loads GROUP BY month, event_date, region, category
    UNION ALL
    SELECT 'user_profiles', NULL, NULL, NULL, user_id, user_id IS NULL, length(user_id) > 64,
        abs(sum(amount)) >= 1e16 OR abs(avg(amount)) >= 1e14
    FROM loads GROUP BY month, user_id
),
counted AS (
    SELECT target, event_date, region, category, user_id,
        count(*) FILTER (null_key) AS null_key, count(*) FILTER (too_long) AS too_long,
        count(*) FILTER (out_of_range) AS out_of_range,
        if(count(*) > 1, count(*) FILTER (NOT null_key), 0) AS duplicate_key
    FROM offered GROUP BY target, event_date, region, category, user_id
)
SELECT * FROM counted
UNPIVOT (candidates FOR rule IN (null_key, too_long, out_of_range, duplicate_key))
WHERE candidates > 0
"""

UPSERT_DAILY_EVENTS = f"""
WITH {CLEAN_CTE}, silver AS (SELECT *, amount > 3000 AS is_anomaly FROM clean), {_DAILY}
SELECT * FROM daily
"""

UPSERT_USER_PROFILES = f"WITH {_USERS} SELECT * FROM users"

MERGE_TRANSACTIONS = f"""
WITH loads AS (
    SELECT *, CASE WHEN arrived_at < {NEW_YEAR} THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2026-01-16 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM txn_events WHERE id IS NOT NULL
)
SELECT id, seq, user_id, category, region, amount, event_type, timestamp,
    {utc_date("timestamp")} AS event_date, min(load_no) OVER (PARTITION BY id) AS first_load,
    load_no AS last_load
FROM loads QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

MERGE_TO_DASHBOARD = f"""
WITH loads(load_no, until) AS (
    VALUES (1, {NEW_YEAR}), (2, TIMESTAMPTZ '2026-01-16 00:00:00+00'), (3, TIMESTAMPTZ 'infinity')
),
merged AS (
    SELECT *, {utc_date("timestamp")} AS event_date FROM loads JOIN txn_events ON arrived_at < until
    WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY load_no, id)
),
daily AS (
    SELECT load_no, region, count(*) AS total_events, {_TOTAL} AS total_revenue,
        {_AVERAGE} AS avg_order, count(*) FILTER (amount > 3000) AS anomaly_count
    FROM merged
    WHERE {IS_VALID} AND {HAS_DAILY_KEY} AND length(region) <= 64 AND length(category) <= 64
    GROUP BY load_no, event_date, region, category
    HAVING total_revenue IS NOT NULL AND avg_order IS NOT NULL
)
SELECT load_no, region, {_REGION_MEASURES} FROM daily GROUP BY load_no, region
"""
