"""Generate small input tables of edge cases that combine ties, nulls and boundary values.

All data here is synthetic, including the malformed messages, CSV lines and response bodies.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cupel.schemas import FEED_NUMERIC_COLUMNS, TRANSACTION_FIELDS
from tests import builders

_TICK = timedelta(microseconds=1)
_LABELS = [
    "east",
    "east",
    "east",
    "west",
    "East",
    " east",
    "",
    None,
    "é" * 64,
    "x" * 65,
]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    0.004,
    1.005,
    2.675,
    10.0,
    10.0,
]
_AMOUNTS += [10.0, 150.25, 150.25, 99.99, 3000.0, 3000.01]
_AMOUNT_TEXTS = ["", "n/a", "1,234.50", " 9.5 ", "+42", "1.5e2", "NaN", "-1", "10", "9"]
_CHANGES = [None, 0.0, -8.0, -8.5, 64.0, *[0.125, 2.0] * 6]
_BAD_MESSAGES = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b'{"id": "\xff"}',
    b"{}",
    b"[]",
    b"null",
    b"7",
]
_BAD_MESSAGES += [b'{"id": "a"} x', b'{"id": "a"', b'[{"id": "a"}]', b"{'id': 'a'}"]
_BAD_BODIES = [
    None,
    "",
    "<html>",
    "{}",
    "[]",
    "[1]",
    "[null]",
    '[{"id": "a"}',
    '[{"id": "a"}] x',
]
_TIME_TEXTS = [
    "2026-01-05T23:30:00-02:00",
    "2026-01-05 10:00:00.5",
    "2025-12-31T23:59:59.999999Z",
]
_TIME_TEXTS += ["2026-01-05T10:00:00"] * 3 + [
    "2026-02-30T10:00:00",
    "2026-01-05",
    "",
    "soon",
]


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a timestamp on or near a churn cutoff, or a load, day or five-minute window boundary."""
    days = [
        "2025-11-02",
        "2025-12-01",
        "2025-12-11",
        "2025-12-22",
        "2026-01-01",
        "2026-01-11",
    ]
    day = builders.parse_utc(
        rng.choice([*days, "2026-01-16", "2026-01-22", "2026-02-01"])
    )
    seconds = rng.choice([0, 0, 0, 15, 30, 300, 600, 3600])
    return day + timedelta(seconds=seconds) + rng.choice([-1, 0, 0, 1]) * _TICK


def _random_transaction(rng: random.Random) -> list:
    user_id = rng.choice(
        [None, "", "é" * 64, "x" * 65, *[f"user{rng.randrange(40)}"] * 12]
    )
    return [
        rng.choice([None, "", "hot", *[f"{rng.randrange(400):04d}"] * 17]),
        user_id,
        rng.choice(["food", "food", "food", "home, garden", "", None]),
        rng.choice(_LABELS),
        90000.0 if rng.random() < 0.02 else rng.choice(_AMOUNTS),
        rng.choice(["purchase", "purchase", "refund", "click", "Purchase", None]),
        None if rng.random() < 0.1 else _random_boundary_time(rng),
    ]


def _random_events(rng: random.Random) -> list[tuple]:
    rows = [
        (seq, *_random_transaction(rng), _random_boundary_time(rng))
        for seq in rng.sample(range(-99, 9999), 400)
    ]
    day = builders.parse_utc("2026-01-02")
    large_amount_rows = [
        (10_000 + n, None, "big", "food", "east", 6e15, "click", day, day)
        for n in range(2)
    ]
    return rows + large_amount_rows


def _random_message(rng: random.Random) -> bytes | None:
    if rng.random() < 0.15:
        return rng.choice(_BAD_MESSAGES)
    event = dict(zip(TRANSACTION_FIELDS, _random_transaction(rng), strict=True))
    event["amount"] = rng.choice(
        [None, "12.5", True, -90000, 7, 1.005, 3000, 3000.01, 1e14]
    )
    event["timestamp"] = rng.choice([*_TIME_TEXTS, None, 20260105])
    event |= rng.choice(
        [{}, {}, {"id": 17}, {"client": {"amount": 5}}, {"region": [1, "a"]}]
    )
    return json.dumps(
        {key: value for key, value in event.items() if rng.random() > 0.03}
    ).encode()


def _random_csv_line(rng: random.Random) -> str:
    fields = _random_transaction(rng)
    fields[4] = rng.choice(_AMOUNT_TEXTS)
    fields[6] = rng.choice(_TIME_TEXTS)
    quoted = [
        '"' + (field or "").replace('"', '""') + '"' for field in [*fields, 'say "hi"']
    ]
    line = ",".join(quoted[: rng.choice([2, 7, 7, 7, 7, 8])])
    return rng.choice(
        [line] * 12 + ["", ",,,,,,", "#1,a\\b", ",".join(TRANSACTION_FIELDS)]
    )


def _random_coin(rng: random.Random) -> dict:
    """Return a random coin. Price changes are multiples of a power of two, so sums are order-independent."""
    numeric_fields = dict.fromkeys(FEED_NUMERIC_COLUMNS, rng.choice([None, 1.5])) | {
        "current_price": rng.choice(
            [None, 0.0, -1.0, 0.00005, 0.5, 1.0, 2.675, 1234.5, 1234.5]
        ),
        "market_cap": rng.choice(
            [None, 0.0, 1e8 - 1, 1e8, 1e9, 1.125e9, 1e10 - 1, 1e10]
        ),
        "total_volume": rng.choice([None, 1e12, *[5e6, 7e6] * 12]),
        "price_change_percentage_24h": rng.choice(_CHANGES),
    }
    coin_id = rng.choice([None, "a", "a", "b", "c", "d", "e", "A"])
    return {
        "id": coin_id,
        "symbol": rng.choice(["ab", "éω", " x"]),
        "name": coin_id,
        **numeric_fields,
    }


def _random_response_body(rng: random.Random) -> str | None:
    coins = [_random_coin(rng) for _ in range(rng.choice([1, 2, 30, 120]))]
    coins[-1] |= rng.choice(
        [{}, {}, {"market_cap": "9"}, {"extra": {"id": 1}}, {"symbol": None}]
    )
    coins[0].pop(rng.choice(["name", *["nothing"] * 7]), None)
    return json.dumps(coins, indent=rng.choice([None, 1]))


def _random_quotes(rng: random.Random) -> list[dict]:
    timestamps = [
        ts
        for _ in range(25)
        for ts in [_random_boundary_time(rng)] * rng.choice([1, 2, 6, 20, 130])
    ]
    overrides = [{}] * 9 + [
        {"symbol": None},
        {"market_cap": math.inf},
        {"current_price": math.nan},
    ]
    ids = rng.sample(range(100_000), len(timestamps))
    return [
        {
            "quote_id": quote_id,
            "fetched_at": ts,
            **_random_coin(rng),
            **rng.choice(overrides),
        }
        for quote_id, ts in zip(ids, timestamps, strict=True)
    ]


def _generate_tables(rng: random.Random) -> dict[str, tuple[str, list]]:
    choice = rng.choice
    jobs = ["main", "main", "Main", ""]
    topics = ["transactions"] * 9 + ["other"]
    statuses = [200] * 8 + [399, 400, None]
    committed_offsets = [None, 5, 9, 90]
    latest_offsets = [None, 70, 80]
    latencies = [
        None,
        math.nan,
        math.inf,
        -0.25,
        0.0,
        0.1,
        0.3,
        1.0,
        7.0,
        10.0,
        30.0,
        31.0,
    ]
    bodies = [*_BAD_BODIES, *(_random_response_body(rng) for _ in range(30))]
    messages = [
        (n, choice(topics), n % 3, _random_boundary_time(rng), _random_message(rng))
        for n in range(300)
    ]
    lines = [
        (n % 40, n // 40 + 1, _random_boundary_time(rng), _random_csv_line(rng))
        for n in range(130)
    ]
    responses = [
        (n, _random_boundary_time(rng), choice(statuses), body)
        for n, body in enumerate(bodies)
    ]
    batches = [
        (
            n,
            choice(jobs),
            choice([1, 2]),
            rng.randrange(30),
            _random_boundary_time(rng),
            choice([None, 0, 7]),
            latency,
        )
        for n, latency in enumerate(rng.choices(latencies, k=200))
    ]
    readings = [
        (
            n,
            _random_boundary_time(rng),
            choice(topics),
            rng.randrange(12),
            choice(committed_offsets),
            choice(latest_offsets),
        )
        for n in range(200)
    ] + [(999, builders.NOON, "never-commits", 0, None, 5)]
    reports = [
        (n, choice(jobs), _random_boundary_time(rng), 9, choice([None, 0, 0, 1, 3, -1]))
        for n in range(200)
    ]
    return {
        "txn_events": (builders.EVENTS_SCHEMA, _random_events(rng)),
        "topic_messages": (builders.MESSAGES_SCHEMA, messages),
        "csv_lines": (builders.CSV_LINES_SCHEMA, lines),
        "market_responses": (builders.RESPONSES_SCHEMA, responses),
        "coin_quotes": (builders.QUOTES_SCHEMA, _random_quotes(rng)),
        "batch_log": (builders.BATCH_LOG_SCHEMA, batches),
        "offset_log": (builders.OFFSET_READINGS_SCHEMA, readings + readings[:40]),
        "task_reports": (builders.TASK_REPORTS_SCHEMA, reports + reports[:40]),
    }


def write_tables(
    spark: SparkSession, folder: Path, seed: int = 7, rows: int | None = None
) -> str:
    """Write each input table as two Parquet files, limited to ``rows`` rows if given."""
    for name, (schema, records) in _generate_tables(random.Random(seed)).items():
        table = spark.createDataFrame(records[:rows], schema).toArrow()
        midpoint = table.num_rows // 2
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        pq.write_table(table[:midpoint], path / "first.parquet")
        pq.write_table(table[midpoint:], path / "second.parquet")
    return str(folder)
