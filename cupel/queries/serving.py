"""Serving queries: full loads, the dashboard view, constraint checks and incremental backfills.

Queries that accept a ``target`` overwrite a serving table in it, defaulting to the ``analytics``
schema of the session catalog. They return a snapshot that is unaffected by later loads.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.constraints import (
    DAILY_EVENTS,
    USER_PROFILES,
    ServingTable,
    conform_to_serving_schema,
    find_monthly_append_violations,
)
from cupel.plans import upserts
from cupel.plans.gold import build_all_events_gold, build_user_gold, write_gold
from cupel.plans.serving_load import (
    read_dashboard,
    load_daily,
    load_users,
    refresh_dashboard,
)
from cupel.queries import inputs
from cupel.queries.inputs import MID_JANUARY, NEW_YEAR, PERIOD_END
from cupel.schemas import DAILY_KEY
from cupel.sources.serving import DEFAULT_SCHEMA, CatalogTarget, ServingTarget
from cupel.streaming.ingest import start_ingest
from cupel.workspace import make_unique_path, materialize, staged


def _create_catalog_target(spark: SparkSession) -> CatalogTarget:
    """Create a session catalog target, with a per-application warehouse directory if in-memory."""
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return CatalogTarget(spark)
    dir_name = f"{DEFAULT_SCHEMA}-{spark.sparkContext.applicationId}"
    return CatalogTarget(
        spark, location=f"{spark.conf.get('spark.sql.warehouse.dir')}/{dir_name}"
    )


def _reset_target(target: ServingTarget, *tables: ServingTable) -> ServingTarget:
    """Create the target and truncate the given tables to prepare for a full backfill."""
    target.create()
    for table in tables:
        target.replace_rows(
            table, conform_to_serving_schema(target.spark.range(0), table)
        )
    return target


def _load_daily(spark: SparkSession, data_dir: str, target: ServingTarget) -> DataFrame:
    root = make_unique_path(spark, "serving")
    with inputs.staged_silver(spark, data_dir, *DAILY_KEY, "user_id") as silver_df:
        write_gold(f"{root}/gold", all_events=build_all_events_gold(silver_df))
    return load_daily(f"{root}/gold", target, f"{root}/set_aside")


def _split_into_loads(
    rows: DataFrame, cutoffs: Sequence[datetime], as_of: datetime
) -> Iterator[upserts.Load]:
    """Split rows by arrival time into one batch per exclusive cutoff, plus one for the rest."""
    for load_number, cutoff in enumerate(cutoffs, start=1):
        is_before_cutoff = F.col("arrived_at") < timestamp_literal(cutoff)
        yield upserts.Load(rows.filter(is_before_cutoff), load_number, cutoff)
        rows = rows.filter(~is_before_cutoff)
    yield upserts.Load(rows, len(cutoffs) + 1, as_of)


def serving_load_daily(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Load the daily serving table from gold, quarantining rows that violate its constraints."""
    return materialize(
        _load_daily(spark, data_dir, target or _create_catalog_target(spark))
    )


def serving_load_users(
    spark: SparkSession,
    data_dir: str,
    target: ServingTarget | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Load the user serving table from gold, quarantining rows that violate its constraints."""
    root = make_unique_path(spark, "serving")
    target = target or _create_catalog_target(spark)
    write_gold(
        f"{root}/gold",
        users=build_user_gold(inputs.read_clean_transactions(spark, data_dir)),
    )
    return materialize(load_users(f"{root}/gold", target, f"{root}/set_aside", as_of))


def revenue_summary(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Load the daily serving table and return the dashboard view of regions ranked by revenue."""
    target = target or _create_catalog_target(spark)
    _load_daily(spark, data_dir, target)
    return materialize(read_dashboard(target)).orderBy("position")


def topic_to_dashboard(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Run the pipeline end to end: topic, event table, gold, serving table and dashboard view."""
    output = inputs.create_available_now_output(spark, "events")
    root = make_unique_path(spark, "dashboard")
    ingest_job = start_ingest(
        spark, inputs.broker(data_dir), output, starting_offsets="earliest"
    )
    dashboard_df = refresh_dashboard(
        ingest_job.finish(), root, target or _create_catalog_target(spark)
    )
    return materialize(dashboard_df.drop("position"))


def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that would violate a serving constraint if raw events were loaded monthly."""
    return find_monthly_append_violations(inputs.events(spark, data_dir))


def upsert_daily_events(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (NEW_YEAR,),
    as_of: datetime = PERIOD_END,
    target: ServingTarget | None = None,
) -> DataFrame:
    """Incrementally backfill the daily serving table and report the last load's action per key."""
    clean_df = inputs.read_clean_transactions(spark, data_dir).select(
        *DAILY_KEY, "user_id", "amount", "arrived_at"
    )
    root = make_unique_path(spark, "daily-upserts")
    target = _reset_target(target or _create_catalog_target(spark), DAILY_EVENTS)
    with staged(clean_df) as clean_df:
        for batch in _split_into_loads(
            flag_threshold_anomalies(clean_df), cutoffs, as_of
        ):
            daily_df = upserts.upsert_daily_events(batch, root, target)
    last_action = (
        F.when(F.col("last_load") < batch.number, "untouched")
        .when(F.col("first_load") == batch.number, "inserted")
        .otherwise("updated")
    )
    return daily_df.select(
        *(c.name for c in DAILY_EVENTS.columns), last_action.alias("last_action")
    )


def upsert_user_profiles(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (NEW_YEAR,),
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Incrementally backfill the user serving table, refreshing churn status after each load."""
    clean_df = inputs.read_clean_transactions(spark, data_dir).select(
        "user_id", "amount", "timestamp", "arrived_at"
    )
    root = make_unique_path(spark, "user-upserts")
    with staged(clean_df) as clean_df:
        for batch in _split_into_loads(clean_df, cutoffs, as_of):
            profiles_df = upserts.upsert_user_profiles(batch, root)
    return profiles_df


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (NEW_YEAR, MID_JANUARY),
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Incrementally backfill an event table, upserting the latest version of each event."""
    root = make_unique_path(spark, "merged")
    for batch in _split_into_loads(inputs.events(spark, data_dir), cutoffs, as_of):
        merged_df = upserts.merge_transactions(batch, root)
    return merged_df


def merge_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (NEW_YEAR, MID_JANUARY),
    as_of: datetime = PERIOD_END,
    target: ServingTarget | None = None,
) -> DataFrame:
    """Merge loads into the event and serving tables and return a dashboard snapshot per load."""
    root = make_unique_path(spark, "merged")
    snapshots = []
    target = _reset_target(
        target or _create_catalog_target(spark), DAILY_EVENTS, USER_PROFILES
    )
    for batch in _split_into_loads(inputs.events(spark, data_dir), cutoffs, as_of):
        upserts.merge_to_serving(batch, root, target)
        dashboard_df = read_dashboard(target).drop("position")
        snapshots.append(
            materialize(dashboard_df.select(F.lit(batch.number).alias("load_no"), "*"))
        )
    return reduce(DataFrame.unionByName, snapshots)
