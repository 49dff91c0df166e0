"""Market job that builds headline metrics and a full JSON document for each raw feed response.

Each response is an independent snapshot. Invalid responses are quarantined with a rejection reason,
and no fallback data is substituted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.json_text import KEEP_NULLS
from cupel.functions.labels import market_mood
from cupel.functions.numbers import round_scaled
from cupel.operators import analyst, market
from cupel.operators.cleaning import with_audit_timestamp
from cupel.sources.market_feed import (
    ACCEPTED,
    RESPONSE_KEY,
    explode_quotes,
    validate_responses,
)
from cupel.sources.tables import SNAPSHOT_PARTITIONING, Table, check_no_input_overwrite
from cupel.workspace import staged

_OUTPUTS = ("parsed", "rejected", "bronze", "silver", "gold")
_LATEST_RESULT_SCHEMA = (
    "response_id long, fetched_at timestamp, rows_out long, top_gainer string, top_loser string, "
    "document string"
)
_RUN_LOG_SCHEMA = f"run_no int, responses_handled long, results_added long, results_stored long, {_LATEST_RESULT_SCHEMA}"
_DOCUMENT_JSON_OPTIONS = {
    **KEEP_NULLS,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class MarketLayers:
    """The coin universe of each accepted response (bronze) and its scored subset (silver)."""

    bronze: DataFrame
    silver: DataFrame


def write_validated_responses(responses_df: DataFrame, root: str) -> DataFrame:
    """Overwrite ``parsed`` with each response's validation result and quotes, and return it.

    Invalid responses are also written to ``rejected`` with their raw body.
    """
    check_no_input_overwrite(responses_df, *(f"{root}/{name}" for name in _OUTPUTS))
    spark = responses_df.sparkSession
    is_rejected = F.col("verdict") != ACCEPTED
    validated_df = validate_responses(responses_df).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    parsed_df = Table(spark, f"{root}/parsed").replace(validated_df)
    Table(spark, f"{root}/rejected").replace(
        parsed_df.filter(is_rejected).drop("quotes")
    )
    return parsed_df


def write_layers(
    responses_df: DataFrame, root: str, universe_size: int | None = market.UNIVERSE_SIZE
) -> MarketLayers:
    """Overwrite bronze with the largest coins of each accepted response, and silver with scores."""
    spark = responses_df.sparkSession
    accepted_df = write_validated_responses(responses_df, root).filter(
        F.col("verdict") == ACCEPTED
    )
    quotes_df = explode_quotes(accepted_df, universe_size).withColumnRenamed(
        "position", "quote_id"
    )
    coins_df = with_audit_timestamp(
        market.normalize_market(quotes_df, RESPONSE_KEY), "_ingested_at"
    )
    bronze_df = Table(spark, f"{root}/bronze").replace(coins_df)
    scored_df = market.score_market(bronze_df, RESPONSE_KEY, bounded=True)
    return MarketLayers(bronze_df, Table(spark, f"{root}/silver").replace(scored_df))


def build_headlines(layers: MarketLayers) -> DataFrame:
    """Build one row of headline metrics for each response with at least one coin in silver."""
    price_change = F.col("price_change_24h")
    avg_change = round_scaled(F.avg(price_change), 2)
    bronze_summary_df = layers.bronze.groupBy(*RESPONSE_KEY).agg(
        F.count("*").alias("rows_in")
    )
    silver_summary_df = layers.silver.groupBy(*RESPONSE_KEY).agg(
        F.count("*").alias("rows_out"),
        F.count_if("is_anomaly").alias("price_anomalies"),
        F.count_if("volume_spike").alias("volume_spikes"),
        avg_change.alias("avg_change_24h"),
        market.total_in_billions("market_cap").alias("total_market_cap_b"),
        market_mood(avg_change).alias("mood"),
        F.min_by("symbol", F.struct(-price_change, "quote_id")).alias("top_gainer"),
        F.min_by("symbol", F.struct(price_change, "quote_id")).alias("top_loser"),
    )
    return bronze_summary_df.join(silver_summary_df, list(RESPONSE_KEY))


def build_documents(layers: MarketLayers, source: str) -> DataFrame:
    """Build a JSON ``document`` of layer summaries and analyst output per response in silver."""
    columns = F.lit([*market.MARKET_COLUMNS, "_ingested_at"]).alias("columns")
    bronze_profile = F.struct(
        *market.bronze_aggs(), columns, market.first_coins_shortlist().nested("sample")
    )
    bronze_summary_df = layers.bronze.groupBy(*RESPONSE_KEY).agg(
        F.max("_ingested_at").alias("run_at"),
        F.count("*").alias("rows_in"),
        bronze_profile.alias("bronze"),
    )
    gold_metrics = F.struct(
        *market.market_total_aggs(),
        market.tier_breakdown_agg().alias("by_tier"),
        analyst.gainers().nested("top_gainers"),
        analyst.losers().nested("top_losers"),
    )
    signals = analyst.signal_shortlists()
    silver_summary_df = layers.silver.groupBy(*RESPONSE_KEY).agg(
        *market.silver_aggs(),
        gold_metrics.alias("gold"),
        *(shortlist.nested(name) for name, shortlist in signals.items()),
    )
    quality_metrics = F.struct(*market.quality_metric_columns()).alias("silver")
    document = F.struct(
        *RESPONSE_KEY,
        "run_at",
        F.lit(source).alias("source"),
        F.struct("bronze", quality_metrics, "gold").alias("pipeline"),
        F.struct("mood", "mood_detail", "vol_warning", *signals).alias("analyst"),
    )
    joined_df = bronze_summary_df.join(
        silver_summary_df, list(RESPONSE_KEY)
    ).withColumns(analyst.market_assessment_columns())
    return joined_df.select(
        *RESPONSE_KEY, F.to_json(document, _DOCUMENT_JSON_OPTIONS).alias("document")
    )


def write_headlines(layers: MarketLayers, root: str) -> DataFrame:
    """Overwrite ``gold/headlines`` and return it."""
    return Table(layers.silver.sparkSession, f"{root}/gold/headlines").replace(
        build_headlines(layers)
    )


def write_documents(
    layers: MarketLayers, root: str, source: str = "market feed"
) -> DataFrame:
    """Overwrite ``gold/documents`` with one JSON line per response and read it back."""
    table = Table(layers.silver.sparkSession, f"{root}/gold/documents", format="text")
    documents_df = table.replace(build_documents(layers, source).select("document"))
    response_key = F.from_json("document", "response_id long, fetched_at timestamp")
    return documents_df.select(F.inline(F.array(response_key)), "document")


def run_market(
    responses_df: DataFrame, root: str, source: str = "market feed"
) -> DataFrame:
    """Run the full job, overwriting every table under ``root``, and return the headline metrics."""
    layers = write_layers(responses_df, root)
    write_documents(layers, root, source)
    return write_headlines(layers, root)


def _get_run_partitioned_table(spark: SparkSession, root: str, name: str) -> Table:
    return Table(spark, f"{root}/{name}", ("run_no",))


def _append_results(
    responses_df: DataFrame, root: str, source: str, run_no: Column
) -> int:
    """Write the run's results and rejections, update ``status``, and return the result count."""
    spark = responses_df.sparkSession
    layers = write_layers(responses_df, f"{root}/last_run")
    rejected_df = spark.read.parquet(f"{root}/last_run/rejected")
    _get_run_partitioned_table(spark, root, "rejected").replace_partitions(
        rejected_df.select("*", run_no)
    )

    results_df = (
        build_headlines(layers)
        .join(build_documents(layers, source), list(RESPONSE_KEY))
        .select("*", run_no)
    )
    results_table = _get_run_partitioned_table(spark, root, "results")
    status_table = Table(spark, f"{root}/status", SNAPSHOT_PARTITIONING)
    results_table.replace_partitions(results_df)
    added_df = results_table.read(results_df.schema).filter(F.col("run_no") == run_no)
    candidates_df = added_df.unionByName(status_table.read(results_df.schema))
    status_table.replace_snapshot(
        candidates_df.orderBy(*map(F.desc, reversed(RESPONSE_KEY))).limit(1)
    )
    return added_df.count()


def run_new_responses(
    responses_df: DataFrame, root: str, source: str = "market feed"
) -> DataFrame:
    """Run the job incrementally on unprocessed responses and return the full run log.

    Each run adds a partition to ``handled`` (the bookmark), ``rejected`` and ``results`` (headlines
    and documents). ``status`` holds the latest result across all runs. A run is committed once it
    is logged in ``runs``, so an interrupted run is retried with the same run number and overwrites
    its own partitions.
    """
    spark, log_schema, latest_result_schema = responses_df.sparkSession, *map(
        StructType.fromDDL, (_RUN_LOG_SCHEMA, _LATEST_RESULT_SCHEMA)
    )
    log_table = Table(spark, f"{root}/runs")
    handled_table = _get_run_partitioned_table(spark, root, "handled")
    last_run_no, stored_count = (
        log_table.read(log_schema).agg(F.max("run_no"), F.max("results_stored")).first()
    )
    run_no = F.lit((last_run_no or 0) + 1).alias("run_no")
    added_count = 0
    input_ids_df = responses_df.select("response_id", run_no)
    handled_ids_df = handled_table.read(input_ids_df.schema).filter(
        F.col("run_no") < run_no
    )

    # Anti-join on ids only. Staging them lets Spark broadcast a small id set, which avoids
    # shuffling the response bodies.
    with staged(input_ids_df.join(handled_ids_df, "response_id", "anti")) as new_ids_df:
        if handled_count := new_ids_df.count():
            new_responses_df = responses_df.join(new_ids_df, "response_id", "semi")
            added_count = _append_results(new_responses_df, root, source, run_no)
            handled_table.replace_partitions(new_ids_df)

    log_entry_df = Table(spark, f"{root}/status", SNAPSHOT_PARTITIONING).read(
        latest_result_schema
    )
    log_entry_df = log_entry_df.agg(
        run_no,
        F.lit(handled_count).alias("responses_handled"),
        F.lit(added_count).alias("results_added"),
        F.lit((stored_count or 0) + added_count).alias("results_stored"),
        *(F.first(name).alias(name) for name in latest_result_schema.names),
    )
    log_table.append(log_entry_df.to(log_schema))
    return log_table.read(log_schema)
