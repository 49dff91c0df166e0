"""DuckDB SQL reference implementations of the transaction queries."""

from cupel.queries.common_sql import (
    DECIMAL_AMOUNT,
    CHURN_INTERVAL,
    CLEAN_CTE,
    HAS_DAILY_KEY,
    PERIOD_END,
    SILVER_CTE,
)

DAILY_MEASURES = """
    count(*) AS total_events, sum(amount) AS total_revenue, avg(amount) AS avg_order,
    count(DISTINCT user_id) AS unique_users"""

USER_MEASURES = """
    count(*) AS total_orders, sum(amount) AS lifetime_value, avg(amount) AS avg_order,
    max(timestamp) AS last_seen"""

_GOLD = f"""{SILVER_CTE},
daily AS (
    SELECT event_date, region, category, {DAILY_MEASURES}, count(*) FILTER (is_anomaly) AS anomalies
    FROM silver WHERE event_type = 'purchase' AND {HAS_DAILY_KEY} GROUP BY ALL
),
users AS (
    SELECT user_id, {USER_MEASURES},
        CAST(floor((epoch_us({PERIOD_END}) - epoch_us(last_seen)) / 86400e6) AS BIGINT)
            AS days_since_last,
        coalesce(days_since_last > 20, false) AS is_churned
    FROM silver GROUP BY user_id
)"""

_REGIONS = """
SELECT region, sum(total_revenue) AS total_revenue, sum(total_events)::BIGINT AS total_events,
    row_number() OVER (ORDER BY round(sum(total_revenue), 2) DESC, region)::INT AS position
FROM daily GROUP BY region"""

_SPENDERS = """
SELECT row_number() OVER (ORDER BY round(lifetime_value, 2) DESC, user_id)::INT AS position,
    user_id, lifetime_value, total_orders, last_seen
FROM users"""

MEDALLION_RUN = f"""
WITH {_GOLD}
SELECT 'revenue' AS section, position, region AS label, total_revenue AS amount, total_events AS n
FROM ({_REGIONS})
UNION ALL SELECT 'churn', 1, 'churned', NULL, count(*) FILTER (is_churned) FROM users
UNION ALL SELECT 'churn', 2, 'users', NULL, count(*) FROM users
UNION ALL SELECT 'top_spenders', position, user_id, lifetime_value, total_orders
FROM ({_SPENDERS}) WHERE position <= 3
"""

SILVER_TRANSACTIONS = f"""
WITH {SILVER_CTE}
SELECT id, user_id, category, region, amount, event_type, timestamp, event_date, is_anomaly
FROM silver
"""

LAYER_COUNTS = f"""
WITH {_GOLD}
SELECT (SELECT count(*) FROM txn_events) AS bronze_rows, count(*) AS silver_rows,
    avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev,
    count(*) FILTER (is_anomaly) AS anomalies,
    (SELECT count(*) FROM daily) AS daily_rows, count(DISTINCT user_id) AS user_rows
FROM silver
"""

GLOBAL_STATS = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS amounts, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev
FROM clean
"""

PUBLISH_GOLD = f"""
WITH {_GOLD}
SELECT 'daily' AS table_name, count(*) AS row_count,
    coalesce(sum(total_events), 0)::BIGINT AS total_events,
    coalesce(sum(total_revenue), 0) AS total_amount
FROM daily
UNION ALL
SELECT 'users', count(*), coalesce(sum(total_orders), 0)::BIGINT, coalesce(sum(lifetime_value), 0)
FROM users
"""

DAILY_AGGREGATE = f"""
WITH {SILVER_CTE}
SELECT event_date, region, category, {DAILY_MEASURES}, count(*) FILTER (is_anomaly) AS anomaly_count
FROM silver GROUP BY ALL
"""

DAILY_PURCHASES = f"WITH {_GOLD} SELECT * FROM daily"

REVENUE_BY_REGION = f"WITH {_GOLD} {_REGIONS}"

REVENUE_ROLLUP = f"""
WITH {SILVER_CTE}
SELECT event_date, region, category, {DAILY_MEASURES}, count(*) FILTER (is_anomaly) AS anomaly_count
FROM silver WHERE {HAS_DAILY_KEY}
GROUP BY CUBE (event_date, region, category) HAVING count(*) > 0
"""

NET_REVENUE_DAILY = f"""
WITH {CLEAN_CTE}, priced AS (SELECT *, {DECIMAL_AMOUNT} AS cents FROM clean)
SELECT event_date, region, category,
    sum(if(event_type = 'purchase', cents, 0))::DECIMAL(28,2) AS purchase_amount,
    sum(if(event_type = 'refund', cents, 0))::DECIMAL(28,2) AS refund_amount,
    (sum(cents) - purchase_amount - refund_amount)::DECIMAL(28,2) AS other_amount,
    (purchase_amount - refund_amount)::DECIMAL(28,2) AS net_revenue,
    refund_amount / nullif(purchase_amount, 0) AS refund_ratio
FROM priced GROUP BY event_date, region, category
"""

USER_SUMMARY = (
    f"WITH {CLEAN_CTE} SELECT user_id, {USER_MEASURES} FROM clean GROUP BY user_id"
)

USER_CHURN_PROFILES = f"WITH {_GOLD} SELECT * FROM users"

CHURN_SUMMARY = f"""
WITH {_GOLD}
SELECT count(*) FILTER (is_churned) AS churned_users, count(*) AS total_users FROM users
"""

CHURN_TREND = f"""
WITH {CLEAN_CTE},
days AS (
    SELECT day::DATE AS as_of, day AT TIME ZONE 'UTC' AS midnight
    FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-02-01', INTERVAL 1 DAY) t(day)
),
status AS (
    SELECT as_of, user_id, max(timestamp) <= midnight - {CHURN_INTERVAL} AS churned
    FROM days JOIN clean ON timestamp < midnight GROUP BY as_of, midnight, user_id
),
steps AS (
    SELECT *, lag(churned, 1, false) OVER (PARTITION BY user_id ORDER BY as_of) AS was_churned
    FROM status
)
SELECT as_of, count(user_id) AS total_users, count(*) FILTER (churned) AS churned_users,
    count(*) FILTER (churned AND NOT was_churned) AS newly_churned,
    count(*) FILTER (was_churned AND NOT churned) AS returned_users
FROM days LEFT JOIN steps USING (as_of) WHERE as_of > DATE '2025-12-01' GROUP BY as_of
"""

TOP_SPENDERS = f"WITH {_GOLD} {_SPENDERS} QUALIFY position <= 3"

CHURNED_TOP_SPENDERS = (
    f"WITH {_GOLD} {_SPENDERS} WHERE is_churned QUALIFY position <= 100"
)

COHORT_RETENTION = f"""
WITH {CLEAN_CTE},
weeks AS (
    SELECT user_id, amount, date_trunc('week', event_date)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM clean WHERE timestamp IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_pct,
    sum(amount) AS week_value,
    sum(sum(amount)) OVER (PARTITION BY cohort_week ORDER BY week) / cohort_users AS value_per_user
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

USER_SESSIONS = f"""
WITH {CLEAN_CTE},
pauses AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history) AS pause
    FROM clean WHERE timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY timestamp)
),
visits AS (
    SELECT *, count(CASE WHEN pause > 300e6 THEN 1 END)
        OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM pauses
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS purchase_amount,
    coalesce(max(timestamp) FILTER (event_type = 'purchase')
        > min(timestamp) FILTER (event_type = 'click'), false) AS converted
FROM visits GROUP BY user_id, visit
"""
