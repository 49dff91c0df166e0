"""Shared DuckDB SQL fragments. Table names match the input file names."""

PERIOD_END = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
NEW_YEAR = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
CHURN_INTERVAL = "INTERVAL 504 HOURS"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def period_start(timestamp: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its tumbling window."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}000000) * {seconds})"


def iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 string to a timestamp, or null if it is invalid."""
    local_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{local_pattern}') THEN try_cast({text} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{local_pattern}(Z|[+-]\d\d:\d\d)')
            THEN try_cast({text} AS TIMESTAMPTZ) END"""


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for a ratio of positive numbers, rounded half up using integer arithmetic."""
    scaled = f"CAST(({numerator}) * {2 * 10**digits} AS HUGEINT)"
    units = f"({scaled} + {denominator}) // (2 * {denominator})"
    return f"CAST({units} AS DECIMAL(28,0)) * {10**-digits:.{digits}f}"


DECIMAL_AMOUNT = "CAST(CAST(amount AS VARCHAR) AS DECIMAL(28,2))"
HAS_DAILY_KEY = "event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL"
IS_VALID = "coalesce(user_id IS NOT NULL AND isfinite(amount) AND amount > 0, false)"

CLEAN_CTE = f"""
clean AS (
    SELECT *, {utc_date("timestamp")} AS event_date FROM txn_events
    WHERE seq IN (SELECT min(seq) FROM txn_events WHERE id IS NOT NULL GROUP BY id) AND {IS_VALID}
)"""

FLAGGED_CTE = """
silver AS (
    SELECT *, coalesce(
        abs(amount - avg(amount) OVER ()) > 3 * nullif(stddev_samp(amount) OVER (), 0), false
    ) AS is_anomaly
    FROM clean
)"""

SILVER_CTE = f"{CLEAN_CTE}, {FLAGGED_CTE}"

MESSAGES_CTE = f"""
texts AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text
    FROM topic_messages WHERE topic = 'transactions'
),
messages AS (
    SELECT partition_id, msg_offset, broker_ts, value, text,
        text ->> '$.id' AS id, text ->> '$.user_id' AS user_id,
        text ->> '$.category' AS category, text ->> '$.region' AS region,
        CASE WHEN json_type(text, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(text ->> '$.amount' AS DOUBLE) END AS amount,
        text ->> '$.event_type' AS event_type,
        {iso_timestamp("(text ->> '$.timestamp')")} AS timestamp,
        {utc_date("timestamp")} AS event_date
    FROM texts
)"""

CLEAN_MESSAGES_CTE = f"""{MESSAGES_CTE},
firsts AS (
    SELECT * FROM messages WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts, partition_id, msg_offset) = 1
),
clean AS (SELECT * FROM firsts WHERE {IS_VALID})"""

_CSV_FIELD_PATTERN = '(?:^|,)("(?:[^"]|"")*"|[^,]*)'

CSV_RECORDS_CTE = f"""
fields AS (
    SELECT file_id, landed_at, list_transform(
        regexp_extract_all('start,' || line_text, '{_CSV_FIELD_PATTERN}', 1)[2:],
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS f
    FROM csv_lines WHERE line_no <> 1 AND trim(line_text) <> ''
),
records AS (
    SELECT file_id, landed_at, f[1] AS id, f[2] AS user_id, f[3] AS category, f[4] AS region,
        f[5] AS amount, f[6] AS event_type, f[7] AS timestamp
    FROM fields
)"""
