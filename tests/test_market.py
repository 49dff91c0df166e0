"""Test market scoring, analyst lists and the market job. Coins and invalid bodies are synthetic."""

import json
from datetime import timedelta
from unittest import mock

import pytest

from cupel.operators import analyst, coin_history, market
from cupel.plans.market_run import run_market, run_new_responses
from cupel.queries import market as queries
from cupel.queries import market_sql
from cupel.sources.market_feed import (
    read_response_files,
    explode_quotes,
    validate_responses,
)
from cupel.sources.tables import Table
from tests.awkward_tables import write_tables
from tests.builders import (
    NOON,
    RESPONSES_SCHEMA,
    parse_utc,
    make_price_change_rows,
    column,
    make_quotes_df,
    collect_dicts,
    collect_sorted_rows,
)
from tests.comparison import run_sql


def make_scored_market_df(spark, *rows):
    return market.score_market(market.normalize_market(make_quotes_df(spark, *rows)))


def responses(spark, *bodies):
    return spark.createDataFrame(
        [(n, NOON, 200, body) for n, body in enumerate(bodies)], RESPONSES_SCHEMA
    )


def make_coin_row(symbol, **fields):
    return {
        "id": symbol,
        "symbol": symbol,
        "name": symbol,
        "current_price": 1,
        **fields,
    }


@pytest.mark.parametrize("others, flagged", [(5, 1), (4, 0)])
def test_price_change_beyond_two_stddevs_is_anomaly(spark, others, flagged):
    assert (
        make_scored_market_df(spark, *make_price_change_rows(*[10] * others, -1000))
        .filter("is_anomaly")
        .count()
        == flagged
    )


@pytest.mark.parametrize("usual, odd, spikes", [(10.0, 1000.0, 1), (1000.0, 10.0, 0)])
def test_volume_spike_flags_only_high_outliers(spark, usual, odd, spikes):
    silver_df = make_scored_market_df(
        spark, *[{"total_volume": usual}] * 10, {"total_volume": odd}
    )
    assert silver_df.filter("volume_spike").count() == spikes


def test_z_score_is_zero_for_equal_values_and_null_for_single_coin(spark):
    identical_rows = [
        {"total_volume": 1e11 + 0.1, "price_change_percentage_24h": 1e9 + 0.1}
    ] * 97
    silver_df = make_scored_market_df(
        spark, *identical_rows, {"fetched_at": parse_utc("2026-01-02")}
    )
    flags = set(collect_sorted_rows(silver_df, "z_score", "is_anomaly", "volume_spike"))
    assert flags == {(0.0, False, False), (None, False, False)}


def test_variance_overflow_does_not_flag_anomalies(spark):
    assert (
        make_scored_market_df(spark, *make_price_change_rows(1e200, -1e200, 1, 2))
        .filter("is_anomaly")
        .isEmpty()
    )


def test_top_gainers_and_losers_break_ties_by_feed_order(spark):
    movers_df = analyst.top_movers(
        make_scored_market_df(spark, *make_price_change_rows(1, 1, 1)), n=2
    )
    assert column(movers_df.orderBy("side", "position"), "symbol") == [
        "C1",
        "C2",
        "C1",
        "C2",
    ]


def test_trade_alerts_rank_large_drops_last(spark):
    alerts_df = analyst.trade_alerts(
        make_scored_market_df(
            spark, *make_price_change_rows(-90, 50, 70, 60, *[0] * 96)
        )
    )
    assert column(alerts_df.orderBy("position"), "price_change_24h") == [70, 60, 50]


def test_drop_is_significant_only_when_it_exceeds_eight_percent(spark):
    cautions_df = analyst.caution_list(
        make_scored_market_df(spark, *make_price_change_rows(2, -8, -8.01))
    ).orderBy("position")
    assert column(cautions_df, "note") == [
        "significant drop",
        "moderate decline",
        "moderate decline",
    ]


def test_market_assessment_uses_and_reports_rounded_metrics(spark):
    [assessment] = collect_dicts(
        analyst.assess_market(
            make_scored_market_df(spark, *make_price_change_rows(0.992, 0))
        )
    )
    assert assessment["mood"] == "mildly bullish"
    assert (
        assessment["mood_detail"]
        == "Average 24h change +0.50%: 1 of 2 coins rose, 1 did not."
    )
    assert (
        assessment["vol_warning"]
        == "Normal volatility: anomaly rate 0.00%, volume spikes 0."
    )


def test_analyst_summary_nested_lists_match_flat_queries(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    summaries = collect_dicts(
        queries.analyst_summary(spark, data_dir).orderBy("fetched_at")
    )
    statements = {
        "invest_picks": market_sql.INVEST_PICKS,
        "trade_alerts": market_sql.TRADE_ALERTS,
        "caution": market_sql.CAUTION_LIST,
    }
    for name, statement in statements.items():
        entries = [
            {"fetched_at": summary["fetched_at"], **entry}
            for summary in summaries
            for entry in json.loads(summary[name])
        ]
        expected = run_sql(f"{statement} ORDER BY fetched_at, position", data_dir)
        assert entries == expected.to_pylist() != []


def test_bronze_profile_reports_nonzero_size_for_single_blank_row(spark):
    bronze_df = market.normalize_market(
        make_quotes_df(spark, {"id": None, "symbol": None, "name": None})
    )
    assert column(market.profile_bronze(bronze_df), "size_kb") == [0.1]


def test_tier_changes_ignore_null_market_cap(spark):
    market_caps = {
        "2026-01-01": 2e9,
        "2026-01-02": None,
        "2026-01-03": 1e9,
        "2026-01-04": 1e10,
    }
    rows = [
        {"id": "a", "fetched_at": parse_utc(day), "market_cap": cap}
        for day, cap in market_caps.items()
    ]
    quotes_df = make_quotes_df(spark, *rows)
    assert collect_sorted_rows(
        coin_history.find_tier_changes(market.normalize_market(quotes_df))
    ) == [
        (
            "a",
            parse_utc("2026-01-04"),
            parse_utc("2026-01-03"),
            "Mid Cap",
            "Large Cap",
            1e10,
        )
    ]


def test_response_validation_rejects_missing_keys_but_allows_null_id_and_name(spark):
    expected = {
        json.dumps([make_coin_row("a", id=None, name=None)]): "ok",
        json.dumps(
            [make_coin_row("a"), {"symbol": "b", "name": "b", "more": {"id": "b"}}]
        ): "bad_coin",
        json.dumps([make_coin_row(None)]): "bad_coin",
        json.dumps([make_coin_row("a"), None]): "not_array",
        json.dumps(make_coin_row("a")): "not_array",
        json.dumps([make_coin_row("a")]) + "]": "malformed",
        " [ ] ": "empty",
    }
    validated_df = validate_responses(responses(spark, *expected))
    assert dict(collect_sorted_rows(validated_df, "body", "verdict")) == expected


def test_reads_multiline_response_file_as_single_body(spark, tmp_path):
    body = json.dumps(
        [make_coin_row("a"), make_coin_row("b", current_price="9")], indent=2
    )
    (tmp_path / "one.json").write_text(body)
    quotes_df = explode_quotes(
        validate_responses(read_response_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(quotes_df, "position", "id", "current_price") == [
        (1, "a", 1.0),
        (2, "b", None),
    ]


def test_job_selects_top_coins_before_cleaning_and_quarantines_invalid_responses(
    spark, tmp_path
):
    smallest_coin = make_coin_row("tiny", market_cap=1, price_change_percentage_24h=99)
    zero_price_coin = make_coin_row("free", market_cap=9e9, current_price=0)
    body = json.dumps(
        [
            smallest_coin,
            zero_price_coin,
            *[make_coin_row(f"c{n}", market_cap=1e9) for n in range(99)],
        ]
    )
    summary_df = run_market(
        responses(spark, body, body[:-9], json.dumps([zero_price_coin])), str(tmp_path)
    )
    metrics = collect_sorted_rows(
        summary_df, "response_id", "rows_in", "rows_out", "top_gainer"
    )
    assert metrics == [(0, 100, 99, "C0")]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_sorted_rows(rejected_df, "verdict", "body") == [
        ("malformed", body[:-9])
    ]
    [line] = column(spark.read.text(f"{tmp_path}/gold/documents"), "value")
    assert json.loads(line)["analyst"]["invest_picks"] == []


def test_each_document_matches_its_response_and_run_summary(spark, sample_dir):
    summaries = {
        row["response_id"]: row
        for row in collect_dicts(queries.market_run(spark, sample_dir))
    }
    responses_df = spark.read.parquet(f"{sample_dir}/market_responses.parquet")
    bodies = dict(collect_sorted_rows(responses_df, "response_id", "body"))
    documents = collect_dicts(queries.market_run_document(spark, sample_dir))
    assert sorted(row["response_id"] for row in documents) == sorted(summaries) != []

    for row in documents:
        document, summary = json.loads(row["document"]), summaries[row["response_id"]]
        bronze, silver, gold = document["pipeline"].values()
        metrics = {**silver, **gold, **document["analyst"], **row}
        metrics |= {
            key: gold[f"{key}s"][0]["symbol"] for key in ("top_gainer", "top_loser")
        }
        assert {name: metrics[name] for name in summary} == summary
        assert (
            bronze["bullish"] + bronze["bearish"]
            == bronze["row_count"]
            == silver["rows_in"]
        )
        assert (
            sum(tier["coin_count"] for tier in gold["by_tier"]) == gold["total_coins"]
        )
        assert gold["by_tier"] == sorted(
            gold["by_tier"], key=lambda tier: tier["tier_order"]
        )

        coins = json.loads(bodies[row["response_id"]])
        coins.sort(key=lambda c: -(c["market_cap"] or 0))
        valid_coins = [
            c
            for c in coins[:100]
            if c["id"] is not None and (c["current_price"] or 0) > 0
        ]
        price_changes = sorted(
            c["price_change_percentage_24h"] or 0 for c in valid_coins
        )
        assert [c["price_change_24h"] for c in gold["top_gainers"]] == price_changes[
            ::-1
        ][:5]
        assert [
            c["price_change_24h"] for c in document["analyst"]["caution"]
        ] == price_changes[:3]


def test_tiers_totals_quality_and_picks_for_small_snapshot(spark):
    coins = [(1e10, 1.0), (1e9, 4.0), (2e9, 0.0), (5e8, 9.0), (3e9, -4.0)]
    rows = [
        {"market_cap": cap, "price_change_percentage_24h": change}
        for cap, change in coins
    ]
    bronze_df = market.normalize_market(
        make_quotes_df(spark, *rows, {"current_price": 0.0})
    )
    silver_df = market.score_market(bronze_df)
    assert collect_sorted_rows(
        market.aggregate_by_tier(silver_df).drop("fetched_at", "total_volume_b")
    ) == [
        ("Large Cap", 1, 10, 1, 1, 0),
        ("Mid Cap", 2, 6, 3, 0, 0),
        ("Small Cap", 3, 0.5, 1, 9, 0),
    ]
    assert collect_sorted_rows(market.compute_market_totals(bronze_df)) == [
        (NOON, 16.5, 0, 3, 2, 5)
    ]
    quality_df = market.compute_market_quality(bronze_df, silver_df)
    assert collect_sorted_rows(quality_df) == [(NOON, 6, 5, 1, 0, 0, 0, 2, "Bullish")]
    assert collect_sorted_rows(analyst.invest_picks(silver_df), "position", "id") == [
        (1, "coin2"),
        (2, "coin1"),
    ]
    assert market.top_market_cap(bronze_df, n=None).count() == 6


def make_hourly_prices_df(spark, *hourly_prices):
    quotes = [(NOON + timedelta(hours=hour), price) for hour, price in hourly_prices]
    rows = [
        {"id": "a", "fetched_at": ts, "current_price": price} for ts, price in quotes
    ]
    return market.normalize_market(make_quotes_df(spark, *rows))


def test_daily_return_requires_previous_calendar_day_close(spark):
    hourly_prices = [(0, 4.0), (1, 9.0), (2, 5.0), (2, 99.0), (24, 6.0), (72, 7.0)]
    ohlc_df = coin_history.compute_daily_ohlc(
        make_hourly_prices_df(spark, *hourly_prices)
    )
    metric_cols = (
        "quotes",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "return_pct",
    )
    assert collect_sorted_rows(ohlc_df, *metric_cols) == [
        (1, 6, 6, 6, 6, 20),
        (1, 7, 7, 7, 7, None),
        (3, 4, 9, 4, 5, None),
    ]


def test_forward_return_uses_first_quote_one_to_two_days_later(spark):
    prices_df = make_hourly_prices_df(
        spark, *[(hour, hour + 1.0) for hour in (0, 23, 24, 25, 72, 121)]
    )
    returns_df = coin_history.with_forward_returns(
        prices_df.select("fetched_at", "id", "price_usd"), prices_df
    )
    forward_prices = dict(collect_sorted_rows(returns_df, "price_usd", "later_price"))
    assert forward_prices == {1: 25, 24: None, 25: 73, 26: 73, 73: None, 122: None}


def test_late_response_is_appended_exactly_once_and_does_not_replace_status(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    body = json.dumps([make_coin_row("a")])
    rows = [
        (1, NOON, 200, body),
        (2, NOON, 500, None),
        (3, parse_utc("2025-12-01"), 200, body),
    ]
    run_new_responses(spark.createDataFrame(rows[:2], RESPONSES_SCHEMA), output_dir)
    with mock.patch.object(Table, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_new_responses(spark.createDataFrame(rows, RESPONSES_SCHEMA), output_dir)
    runs_df = run_new_responses(
        spark.createDataFrame(rows, RESPONSES_SCHEMA), output_dir
    )
    assert [row[:5] for row in collect_sorted_rows(runs_df)] == [
        (1, 2, 1, 1, 1),
        (2, 1, 1, 2, 1),
    ]
    results_df = spark.read.parquet(f"{output_dir}/results")
    assert collect_sorted_rows(results_df, "response_id", "run_no") == [(1, 1), (3, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected"), "verdict"
    ) == [("http_error",)]
    [status] = column(spark.read.parquet(f"{output_dir}/status"), "document")
    assert json.loads(status)["response_id"] == 1
