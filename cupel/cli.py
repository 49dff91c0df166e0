"""Command-line interface with one command per job. Locations are Spark-accessible paths or URIs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.display import format_dollars
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.cleaning import clean_transactions
from cupel.operators.health import compute_health_metrics
from cupel.plans import (
    compaction,
    csv_etl,
    gold,
    market_run,
    medallion,
    publishing,
    serving_load,
    upserts,
)
from cupel.plans.metrics_file import write_metrics_file
from cupel.queries import (
    estimates,
    market,
    monitoring,
    quality,
    serving,
    streams,
    transactions,
)
from cupel.session import build_session
from cupel.sources.broker import DEFAULT_TOPIC, open_broker
from cupel.sources.change_log import ChangeLog
from cupel.sources.events import read_events
from cupel.sources.market_feed import read_response_files
from cupel.sources.serving import (
    DEFAULT_SCHEMA,
    CatalogTarget,
    JdbcTarget,
    ServingTarget,
)
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.streaming import gold as streaming_gold
from cupel.streaming import metrics
from cupel.streaming.ingest import start_ingest, start_quarantine, start_sigma_alerts
from cupel.streaming.market import start_market_status
from cupel.streaming.progress import await_and_log_progress
from cupel.streaming.replay import QuarantiningIngest
from cupel.streaming.silver import read_silver_stream, start_silver
from cupel.streaming.sinks import StreamJob, StreamOutput

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_BROKER_HELP = "kafka://host:port, or a folder of messages"
_QUERY_MODULES = (
    transactions,
    quality,
    serving,
    market,
    monitoring,
    streams,
    estimates,
)

# Streaming jobs that consume new files as they are appended to a table.
_SILVER_CONSUMERS = {
    "daily-gold": streaming_gold.start_daily_gold,
    "user-profiles": streaming_gold.start_user_profiles,
    "churn-spells": streaming_gold.start_churn_spells,
}
_TABLE_CONSUMERS = {
    "silver": start_silver,
    **_SILVER_CONSUMERS,
    "market-status": start_market_status,
    "events-processed": metrics.start_events_processed,
    "anomalies-detected": metrics.start_anomalies_detected,
    "active-users": metrics.start_active_users,
    "user-sketches": metrics.start_user_sketches,
    "latency-histogram": metrics.start_latency_histogram,
    "consumer-lag": metrics.start_consumer_lag,
    "failure-alarm": metrics.start_failure_alarm,
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_stream_output(args: argparse.Namespace) -> StreamOutput:
    return StreamOutput(
        args.table, args.checkpoint, None if args.once else args.interval
    )


def _read_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    broker = open_broker(args.source, dict(args.option))
    return broker.subscribe(spark, args.topic, args.starting_offsets, args.checkpoint)


def _build_serving_target(
    spark: SparkSession, args: argparse.Namespace
) -> ServingTarget:
    if args.jdbc_url:
        return JdbcTarget(spark, args.jdbc_url, args.schema, dict(args.option))
    return CatalogTarget(spark, args.schema, args.location)


def _await_termination(
    spark: SparkSession, job: StreamJob, args: argparse.Namespace
) -> None:
    if args.logs:
        await_and_log_progress(spark, job.query, args.job_name, args.logs)
    else:
        job.query.awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream JSON transactions from a topic into the event table and publish the table."""
    job = start_ingest(
        spark,
        open_broker(args.source, dict(args.option)),
        _build_stream_output(args),
        topic=args.topic,
        gold=args.gold,
        starting_offsets=args.starting_offsets,
        table_format=args.format,
    )
    _await_termination(spark, job, args)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic's malformed messages into a quarantine table."""
    _await_termination(
        spark,
        start_quarantine(_read_messages(spark, args), _build_stream_output(args)),
        args,
    )


def _guarded_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic's valid messages into the event table and quarantine the invalid ones."""
    broker = open_broker(args.source, dict(args.option))
    job = QuarantiningIngest(
        broker, _build_stream_output(args), args.quarantine, args.topic
    )
    if args.replay:
        logger.info("Published %d repaired messages", job.replay(spark))
    _await_termination(spark, job.start(spark, args.starting_offsets), args)


def _sigma_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream alerts for outlier amounts in a topic, using cleaned history as the baseline."""
    history_df = spark.read.parquet(args.history)
    _await_termination(
        spark,
        start_sigma_alerts(
            _read_messages(spark, args), history_df, _build_stream_output(args)
        ),
        args,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a silver, gold or metrics table from appends to a source table."""
    if args.view and args.job not in ("user-profiles", "churn-spells"):
        raise ValueError(f"{args.job} writes a plain table, which needs no view")
    if args.job in _SILVER_CONSUMERS:
        source_df = read_silver_stream(
            spark, args.source, args.format, **dict(args.option)
        )
    else:
        table = Table(spark, args.source, format=args.format)
        source_df = table.read_stream(bounded=args.job != "silver", **dict(args.option))
    view_kwargs = {"view": args.view} if args.view else {}
    job = _TABLE_CONSUMERS[args.job](
        source_df, _build_stream_output(args), **view_kwargs
    )
    _await_termination(spark, job, args)
    return job.finish()


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold tables from all CSV files."""
    csv_etl.run_batch_etl(spark, args.job_name, args.raw, args.gold)


def _etl_incremental(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new CSV files into bronze, then rebuild silver and gold."""
    return csv_etl.run_incremental_etl(spark, args.raw, args.root).orderBy(
        F.desc("run_no")
    )


def _medallion(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build bronze, silver and gold tables from typed transactions and show the sales report."""
    layers = medallion.run_medallion(
        read_events(spark, args.events), args.root, args.as_of
    )
    report_df = medallion.build_sales_report(layers.daily, layers.users)
    return report_df.withColumn("amount", format_dollars(F.col("amount"))).orderBy(
        "section", "position"
    )


def _market(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build summary metrics and JSON documents from market feed responses."""
    if args.json_files:
        responses_df = read_response_files(spark, args.responses)
    else:
        responses_df = spark.read.parquet(args.responses)
    if args.incremental:
        runs_df = market_run.run_new_responses(responses_df, args.root)
        return runs_df.drop("document").orderBy(F.desc("run_no"))
    return market_run.run_market(responses_df, args.root).orderBy(F.desc("fetched_at"))


def _load_serving(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the serving tables from gold and show the dashboard view."""
    target = _build_serving_target(spark, args)
    serving_load.load_daily(args.gold, target, args.set_aside)
    serving_load.load_users(args.gold, target, args.set_aside, args.as_of)
    return serving_load.read_dashboard(target)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a batch of new transactions into both serving tables and show the dashboard view."""
    clean_df = clean_transactions(read_events(spark, args.events))
    target = _build_serving_target(spark, args)
    batch = upserts.Load(flag_threshold_anomalies(clean_df), args.load_no, args.as_of)
    upserts.upsert_daily_events(batch, args.root, target)
    upserts.upsert_user_profiles(batch, args.root, target)
    return serving_load.read_dashboard(target)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch with corrections into the event and serving tables and show the dashboard."""
    batch = upserts.Load(spark.read.parquet(args.events), args.load_no, args.as_of)
    target = _build_serving_target(spark, args)
    upserts.merge_to_serving(batch, args.root, target)
    return serving_load.read_dashboard(target)


def _publish_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the gold tables to gold/ at the destination and write a file manifest to gold_files/."""
    gold.publish_gold(spark, args.gold, args.destination)
    return spark.read.parquet(f"{args.destination}/gold_files").orderBy("path")


def _publish_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of transactions to a topic as JSON messages."""
    broker = open_broker(args.broker, dict(args.option))
    publishing.publish_events(spark.read.parquet(args.events), broker, args.topic)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in a table partitioned by event_date."""
    table = Table(spark, args.table, DATE_PARTITIONING, args.format)
    return compaction.compact_table(table).orderBy(*DATE_PARTITIONING)


def _compact_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a user table stored as a change log by dropping superseded row versions."""
    keys = ("user_id", "period")
    table_columns = ChangeLog(spark, args.table, keys).table.read().columns
    ChangeLog(
        spark, args.table, tuple(key for key in keys if key in table_columns)
    ).fold()


def _health(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write health metrics to a table of labelled series and, optionally, a Prometheus textfile."""
    events_df = spark.read.load(args.events, args.format).withColumnRenamed(
        "broker_ts", "arrived_at"
    )
    log_dfs = map(spark.read.parquet, (args.batch_log, args.offset_log))
    metrics_df = Table(spark, args.table).replace(
        compute_health_metrics(events_df, *log_dfs)
    )
    if args.textfile_dir:
        write_metrics_file(metrics_df, args.textfile_dir)
    return metrics_df


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    result_df = get_available_queries()[args.name](spark, args.data)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _add_command(
    commands, name: str, run: Command, **locations: str
) -> argparse.ArgumentParser:
    """Register a subcommand. ``locations`` maps each required option name to its help text."""
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    for option, help_text in locations.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", required=True, help=help_text
        )
    parser.add_argument("--job-name", default=f"cupel-{name}")
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    parser.set_defaults(run=run)
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_connector_options(*parsers: argparse.ArgumentParser) -> None:
    help_text = "NAME=VALUE for the connector, such as a limit per batch; put credentials in an @file"
    for parser in parsers:
        parser.add_argument(
            "--option", type=_setting, action="append", default=[], help=help_text
        )


def _add_format(*parsers: argparse.ArgumentParser) -> None:
    for parser in parsers:
        parser.add_argument(
            "--format", default="parquet", help="of the events: also orc or delta"
        )


def _add_stream_commands(commands) -> None:
    add_command = partial(
        _add_command, commands, table="the table to write", checkpoint="its checkpoint"
    )
    ingest_parser = add_command("ingest", _ingest, source=_BROKER_HELP)
    ingest_parser.add_argument(
        "--gold", help="where to publish the table after each batch"
    )
    validated_parser = add_command(
        "guarded-ingest",
        _guarded_ingest,
        source=_BROKER_HELP,
        quarantine="for bad messages",
    )
    validated_parser.add_argument(
        "--replay", action="store_true", help="first resend what can be repaired"
    )
    quarantine_parser = add_command("quarantine", _quarantine, source=_BROKER_HELP)
    alerts_parser = add_command(
        "sigma-alerts", _sigma_alerts, source=_BROKER_HELP, history="a silver table"
    )
    follow_parser = add_command("follow", _follow, source="the table to follow")
    follow_parser.add_argument("job", choices=_TABLE_CONSUMERS)
    follow_parser.add_argument(
        "--view", help="catalog view of user-profiles or churn-spells"
    )
    topic_parsers = ingest_parser, validated_parser, quarantine_parser, alerts_parser
    for parser in topic_parsers:
        parser.add_argument("--topic", default=DEFAULT_TOPIC)
        parser.add_argument(
            "--starting-offsets", choices=("latest", "earliest"), default="latest"
        )
    for parser in (*topic_parsers, follow_parser):
        parser.add_argument("--interval", default=StreamOutput.interval)
        parser.add_argument("--once", action="store_true", help="stop when caught up")
        parser.add_argument(
            "--logs", help="folder in which to record batches and offsets"
        )
    _add_connector_options(*topic_parsers, follow_parser)
    _add_format(ingest_parser, follow_parser)


def _add_batch_commands(commands) -> None:
    add_command = partial(_add_command, commands)
    events_help = "Parquet table of transactions"
    raw_help = "folder of CSV files"
    root_help = "folder for the job's tables"
    gold_help = "folder of the gold tables"

    add_command("etl", _etl, raw=raw_help, gold=gold_help)
    add_command("etl-incremental", _etl_incremental, raw=raw_help, root=root_help)
    medallion_parser = add_command(
        "medallion", _medallion, events=events_help, root=root_help
    )
    market_parser = add_command(
        "market", _market, responses="Parquet table of responses", root=root_help
    )
    market_parser.add_argument(
        "--json-files", action="store_true", help="read a JSON body per file instead"
    )
    market_parser.add_argument(
        "--incremental", action="store_true", help="handle only unseen responses"
    )

    load_parser = add_command(
        "load-serving",
        _load_serving,
        gold=gold_help,
        set_aside="folder for refused rows",
    )
    upsert_parser = add_command("upsert", _upsert, events=events_help, root=root_help)
    merge_parser = add_command("merge", _merge, events=events_help, root=root_help)
    for parser in (upsert_parser, merge_parser):
        parser.add_argument(
            "--load-no", type=int, required=True, help="counts the loads in order"
        )
    for parser in (load_parser, upsert_parser, merge_parser):
        parser.add_argument("--schema", default=DEFAULT_SCHEMA)
        parser.add_argument(
            "--location", help="folder for the tables instead of the warehouse"
        )
        parser.add_argument(
            "--jdbc-url", help="a PostgreSQL database in place of the catalog"
        )
    for parser in (medallion_parser, load_parser, upsert_parser, merge_parser):
        parser.add_argument(
            "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
        )
    add_command(
        "publish-gold", _publish_gold, gold=gold_help, destination="the second location"
    )
    publish_parser = add_command(
        "publish-events", _publish_events, events=events_help, broker=_BROKER_HELP
    )
    publish_parser.add_argument("--topic", default=DEFAULT_TOPIC)
    _add_connector_options(load_parser, upsert_parser, merge_parser, publish_parser)

    compact_parser = add_command("compact", _compact, table="the table to compact")
    add_command("compact-log", _compact_log, table="the table of users")
    log_options = {
        "batch_log": "Parquet table of micro-batches",
        "offset_log": "Parquet table of offsets",
    }
    health_parser = add_command(
        "health", _health, events=events_help, **log_options, table="the metrics table"
    )
    health_parser.add_argument(
        "--textfile-dir", help="a folder of its own for Prometheus to collect from"
    )
    _add_format(compact_parser, health_parser)


def _add_query_command(commands) -> None:
    queries = get_available_queries()
    parser = _add_command(commands, "query", _query, data="folder of the input tables")
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--output", help="a new folder to write the whole result to")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cupel", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    _add_stream_commands(commands)
    _add_batch_commands(commands)
    _add_query_command(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first result rows, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    result_df = args.run(spark or build_session(args.job_name), args)
    if result_df is not None:
        result_df.show(args.show, truncate=False)
