"""DuckDB reference SQL for the data quality queries."""

from cupel.queries.common_sql import (
    CSV_RECORDS_CTE,
    DECIMAL_PATTERN,
    HAS_DAILY_KEY,
    IS_VALID,
    SILVER_CTE,
    iso_timestamp,
    utc_date,
)

_COPIES = f"""
copies AS (
    SELECT *, {utc_date("timestamp")} AS event_date, {IS_VALID} AS valid,
        CASE WHEN id IS NOT NULL THEN min(seq) OVER (PARTITION BY id) END AS least_seq
    FROM txn_events
)"""

REJECTED_TRANSACTIONS = f"""
WITH {_COPIES}
SELECT seq, id, user_id,
    CASE WHEN id IS NULL THEN 'null_id'
        WHEN seq > least_seq THEN 'duplicate'
        WHEN user_id IS NULL THEN 'null_user'
        WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
        WHEN amount <= 0 THEN 'not_positive' END AS reason,
    CASE WHEN reason = 'duplicate' THEN least_seq END AS first_seq
FROM copies WHERE reason IS NOT NULL
"""

DUPLICATE_ID_AUDIT = f"""
WITH {_COPIES}
SELECT id, count(*) AS copies,
    count(DISTINCT (user_id, category, region, amount, event_type, timestamp)) AS versions,
    min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
    count(*) FILTER (valid) AS valid_copies,
    bool_or(valid) AND NOT bool_or(valid AND seq = least_seq) AS valid_copy_lost
FROM copies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

PATH_RECONCILIATION = f"""
WITH {_COPIES},
paths AS (
    SELECT *, valid AND seq = least_seq AS clean,
        clean AND event_type = 'purchase' AND {HAS_DAILY_KEY} AS purchase
    FROM copies
)
SELECT event_date, count(*) AS stream_events,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS stream_revenue,
    count(*) FILTER (seq > least_seq) AS duplicate_events,
    count(*) FILTER (clean) AS clean_events,
    coalesce(sum(amount) FILTER (clean), 0) AS clean_revenue,
    count(*) FILTER (purchase) AS purchase_events,
    coalesce(sum(amount) FILTER (purchase), 0) AS purchase_revenue
FROM paths GROUP BY event_date
"""

LATE_ARRIVALS = f"""
WITH delays AS (
    SELECT {utc_date("timestamp")} AS event_date, arrived_at,
        (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay
    FROM txn_events WHERE timestamp IS NOT NULL
)
SELECT event_date,
    CASE WHEN delay < 0 THEN 'early' WHEN delay <= 30 THEN 'within_30s'
        WHEN delay <= 300 THEN 'within_5m' WHEN delay <= 86400 THEN 'within_1d'
        ELSE 'later' END AS band,
    count(*) AS events, count(*) FILTER ({utc_date("arrived_at")} > event_date) AS after_midnight,
    max(delay) AS max_delay_s, max(arrived_at) AS last_arrived
FROM delays GROUP BY event_date, band
"""

ANOMALY_RULE_COMPARISON = f"""
WITH {SILVER_CTE}
SELECT region, category, count(*) AS events,
    count(*) FILTER (amount > 3000 AND is_anomaly) AS flagged_both,
    count(*) FILTER (amount > 3000 AND NOT is_anomaly) AS threshold_only,
    count(*) FILTER (amount <= 3000 AND is_anomaly) AS sigma_only,
    coalesce(sum(amount) FILTER ((amount > 3000) <> is_anomaly), 0) AS disputed_amount
FROM silver GROUP BY region, category
"""

ANOMALY_FLAG_DRIFT = f"""
WITH {SILVER_CTE},
arrivals AS (SELECT {utc_date("arrived_at")} AS run_date, amount, is_anomaly FROM silver),
nights AS (
    SELECT *, count(*) OVER seen AS seen_rows, avg(amount) OVER seen AS mean,
        stddev_samp(amount) OVER seen AS deviation
    FROM arrivals WINDOW seen AS (ORDER BY run_date)
),
checked AS (SELECT *, coalesce(abs(amount - mean) > 3 * deviation, false) AS flagged FROM nights)
SELECT run_date, max(seen_rows) AS seen_rows, max(mean) AS amount_mean,
    max(deviation) AS amount_stddev, count(*) AS new_rows,
    count(*) FILTER (flagged) AS flagged_then, count(*) FILTER (is_anomaly) AS flagged_now,
    count(*) FILTER (flagged <> is_anomaly) AS flags_changed
FROM checked GROUP BY run_date
"""

CSV_COLUMN_TYPES = rf"""
WITH {CSV_RECORDS_CTE},
kinds AS (
    SELECT file_id, column_name,
        CASE WHEN text IS NULL THEN NULL
            WHEN regexp_full_match(trim(text), '[+-]?\d{{1,18}}') THEN 'integer'
            WHEN regexp_full_match(trim(text), '{DECIMAL_PATTERN}|NaN|-?Infinity') THEN 'decimal'
            WHEN {iso_timestamp("trim(text)")} IS NOT NULL THEN 'timestamp'
            ELSE 'other' END AS kind
    FROM records UNPIVOT INCLUDE NULLS
        (text FOR column_name IN (id, user_id, category, region, amount, event_type, "timestamp"))
)
SELECT file_id, column_name, count(*) - count(kind) AS null_count,
    count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'timestamp') AS timestamp_count,
    count(*) FILTER (kind = 'other') AS other_count,
    CASE WHEN bool_and(kind = 'integer') THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM kinds GROUP BY file_id, column_name
"""
