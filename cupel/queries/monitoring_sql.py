"""DuckDB reference SQL for the monitoring queries."""

from cupel.queries.common_sql import period_start, utc_date

_TIMED = """
timed AS (SELECT * FROM batch_log WHERE isfinite(latency_s) AND latency_s >= 0)"""
_BOUNDS = "['0.1', '0.5', '1.0', '2.0', '5.0', '10.0', '+Inf']"

_READINGS = """
readings AS (
    SELECT DISTINCT *, greatest(latest_offset - committed_offset, 0) AS lag FROM offset_log
    WHERE latest_offset IS NOT NULL AND committed_offset IS NOT NULL
),
latest AS (
    SELECT * FROM readings QUALIFY row_number()
        OVER (PARTITION BY topic, partition_id ORDER BY observed_at DESC, reading_id DESC) = 1
)"""

HEALTH_METRICS = f"""
WITH {_TIMED}, {_READINGS},
series AS (
    SELECT 'events_processed_total' AS metric, region, category, count(*) AS value
    FROM txn_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'anomalies_total' AS metric, region,
        count(*) FILTER (isfinite(amount) AND amount > 3000) AS value
    FROM txn_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'active_users_total' AS metric, count(DISTINCT user_id) AS value FROM txn_events
    WHERE timestamp > (SELECT max(arrived_at) - INTERVAL 5 MINUTES FROM txn_events)
        AND timestamp <= (SELECT max(arrived_at) FROM txn_events)
    UNION ALL BY NAME
    SELECT 'processing_latency_seconds_bucket' AS metric, le,
        (SELECT count(*) FROM timed WHERE latency_s <= le::DOUBLE) AS value
    FROM unnest({_BOUNDS}) bounds(le)
    UNION ALL BY NAME
    SELECT 'processing_latency_seconds_sum' AS metric, coalesce(sum(latency_s), 0) AS value
    FROM timed
    UNION ALL BY NAME
    SELECT 'processing_latency_seconds_count' AS metric, count(*) AS value FROM timed
    UNION ALL BY NAME
    SELECT 'consumer_lag_messages' AS metric, topic, sum(lag) AS value FROM latest GROUP BY ALL
)
SELECT metric, region, category, topic, le, value::DOUBLE AS value FROM series
"""

EVENTS_PROCESSED = """
SELECT region, category, count(*) AS events_processed FROM txn_events GROUP BY region, category
"""

ANOMALIES_DETECTED = """
SELECT region, count(*) FILTER (isfinite(amount)) AS scored_events,
    count(*) FILTER (isfinite(amount) AND amount > 3000) AS anomalies,
    100 * anomalies / nullif(scored_events, 0) AS anomaly_rate_pct
FROM txn_events GROUP BY region
"""

ACTIVE_USERS = f"""
SELECT {period_start("timestamp", 300)} AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    count(DISTINCT user_id) AS active_users, count(*) AS events
FROM txn_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY window_start
"""

ACTIVE_USERS_SLIDING = f"""
WITH windows AS (
    SELECT user_id,
        {period_start("timestamp", 15)} + to_seconds(unnest(range(15, 301, 15))) AS scrape_at
    FROM txn_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT scrape_at, count(DISTINCT user_id) AS active_users FROM windows GROUP BY scrape_at
"""

LATENCY_HISTOGRAM = f"""
WITH {_TIMED}
SELECT job_name, le, count(*) FILTER (latency_s <= le::DOUBLE) AS bucket_count,
    sum(latency_s) AS latency_sum, count(*) AS latency_count
FROM (SELECT *, unnest({_BOUNDS}) AS le FROM timed) GROUP BY job_name, le
"""

LATENCY_BUCKET_QUANTILES = f"""
WITH {_TIMED},
buckets AS (
    SELECT job_name, {utc_date("started_at")} AS log_date, bound, count(*) AS batches,
        count(*) FILTER (latency_s <= bound) AS reached
    FROM (SELECT *, unnest([0.1, 0.5, 1, 2, 5, 10])::DOUBLE AS bound FROM timed)
    GROUP BY job_name, log_date, bound
),
steps AS (
    SELECT *, lag(bound, 1, 0) OVER day AS lower, lag(reached, 1, 0) OVER day AS below
    FROM buckets WINDOW day AS (PARTITION BY job_name, log_date ORDER BY bound)
),
ranks AS (
    SELECT *, batches * percentile / 100 AS r
    FROM (SELECT *, unnest([50, 95, 99]) AS percentile FROM steps)
)
SELECT job_name, log_date, percentile, batches,
    coalesce(arg_min(lower + (bound - lower) * (r - below) / (reached - below), bound)
        FILTER (reached >= r), 10) AS latency_s
FROM ranks GROUP BY job_name, log_date, percentile, batches
"""

BATCH_THROUGHPUT = f"""
WITH attempts AS (
    SELECT *, CASE WHEN isfinite(latency_s) AND latency_s >= 0 THEN latency_s END AS latency
    FROM batch_log
)
SELECT job_name, {period_start("started_at", 3600)} AS hour_start, count(*) AS attempts,
    count(*) FILTER (input_rows = 0) AS empty_batches,
    coalesce(sum(input_rows), 0)::BIGINT AS total_rows,
    count(*) FILTER (latency > 30) AS overruns, max(latency) AS max_latency_s,
    sum(input_rows) FILTER (latency IS NOT NULL)
        / nullif(sum(latency) FILTER (input_rows IS NOT NULL), 0) AS rows_per_second
FROM attempts GROUP BY job_name, hour_start
"""

BATCH_REPLAY_AUDIT = """
WITH attempts AS (
    SELECT *, row_number()
        OVER (PARTITION BY job_name, checkpoint_id, batch_id ORDER BY started_at, log_id) AS nth
    FROM batch_log
)
SELECT job_name, checkpoint_id, count(*) AS attempts, count(DISTINCT batch_id) AS batches,
    count(*) FILTER (nth = 2) AS replayed_batches,
    coalesce(sum(input_rows) FILTER (nth > 1), 0)::BIGINT AS replayed_rows,
    max(batch_id) AS last_batch_id, last_batch_id - min(batch_id) + 1 - batches AS missing_batches
FROM attempts GROUP BY job_name, checkpoint_id
"""

CONSUMER_LAG = f"""
WITH {_READINGS}
SELECT topic, count(partition_id) AS partition_count, sum(lag)::BIGINT AS lag_messages,
    min(observed_at) AS oldest_reading, max(observed_at) AS newest_reading
FROM (SELECT DISTINCT topic FROM offset_log) LEFT JOIN latest USING (topic) GROUP BY topic
"""

CONSUMER_LAG_SERIES = f"""
WITH {_READINGS},
windows AS (
    SELECT DISTINCT topic, {period_start("observed_at", 300)} + INTERVAL 5 MINUTES AS window_end
    FROM readings
),
gauges AS (
    SELECT windows.topic, window_end, arg_max(lag, (observed_at, reading_id)) AS lag
    FROM windows JOIN readings ON windows.topic = readings.topic AND observed_at < window_end
    GROUP BY windows.topic, window_end, partition_id
)
SELECT topic, window_end, count(*) AS partition_count, sum(lag)::BIGINT AS lag_messages,
    max(lag) AS max_partition_lag
FROM gauges GROUP BY topic, window_end
"""

FAILURE_ALARM = f"""
SELECT job_name, {period_start("reported_at", 300)} AS period_start, count(*) AS reports,
    sum(failed_tasks)::BIGINT AS failed_tasks, coalesce(sum(failed_tasks) >= 1, false) AS in_alarm
FROM (SELECT DISTINCT * FROM task_reports) GROUP BY job_name, period_start
"""

FAILURE_ALARM_EPISODES = f"""
WITH firing AS (
    SELECT *, period_start - INTERVAL 5 MINUTES IS DISTINCT FROM
        lag(period_start) OVER (PARTITION BY job_name ORDER BY period_start) AS opens
    FROM ({FAILURE_ALARM}) WHERE in_alarm
),
episodes AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_name ORDER BY period_start) AS episode
    FROM firing
)
SELECT job_name, min(period_start) AS alarm_start,
    max(period_start) + INTERVAL 5 MINUTES AS alarm_end, count(*) AS periods,
    sum(failed_tasks)::BIGINT AS failed_tasks, max(failed_tasks) AS peak_failed
FROM episodes GROUP BY job_name, episode
"""
