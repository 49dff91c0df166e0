"""Incremental upserts into stored tables. Loads are numbered sequentially and are idempotent.

Each job stores its tables under ``root``, writes only what a load changes, and quarantines rejected
rows in ``set_aside``, by table and load. Given a serving ``target``, it also syncs the changed keys
to that target.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import exact_money_average
from cupel.functions.times import DAY, timestamp_literal, add_seconds
from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.cleaning import (
    deduplicate_events,
    is_valid_transaction,
    with_event_date,
)
from cupel.operators.constraints import (
    DAILY_EVENTS,
    USER_PROFILES,
    ServingTable,
    conform_to_serving_schema,
    satisfies_constraints,
    with_constraint_violations,
)
from cupel.operators.groups import null_safe_semi_join, null_safe_anti_join
from cupel.operators.revenue import aggregate_daily, daily_aggs
from cupel.operators.users import CHURN_DAYS, summarize_users, with_churn
from cupel.schemas import DAILY_KEY, TRANSACTION_FIELDS
from cupel.sources.change_log import ChangeLog
from cupel.sources.serving import ServingTarget
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.workspace import staged

# Key columns that identify the serving rows an event contributes to.
_SERVING_KEYS = (*DAILY_KEY, "user_id")


@dataclass(frozen=True)
class Load:
    """One load's transactions, sequence number and cutoff time."""

    rows: DataFrame
    number: int
    as_of: datetime


def _write_quarantine(
    rejected: DataFrame, table_name: str, load: Load, root: str
) -> None:
    table = Table(rejected.sparkSession, f"{root}/set_aside/{table_name}", ("load_no",))
    table.replace_partitions(rejected.withColumn("load_no", F.lit(load.number)))


def _sync_serving_rows(
    accepted: DataFrame,
    keys: DataFrame,
    table: ServingTable,
    load: Load,
    target: ServingTarget,
) -> None:
    """Upsert ``accepted`` and delete ``keys`` missing from it. Skip unchanged or newer rows."""
    target.create()
    key_columns = list(table.key)
    compare_columns = [column.name for column in table.columns]
    with staged(target.read(table.name).join(keys, key_columns, "semi")) as existing:
        outdated = existing.filter(F.col(table.stamp) <= timestamp_literal(load.as_of))
        to_delete = null_safe_anti_join(outdated, accepted, compare_columns)
        to_insert = accepted.join(
            existing.join(to_delete, key_columns, "anti"), key_columns, "anti"
        )
        if not to_delete.unionByName(to_insert).isEmpty():
            target.swap_rows(table, to_delete, to_insert)


def upsert_daily_events(
    load: Load, root: str, target: ServingTarget | None = None
) -> DataFrame:
    """Upsert the daily aggregates affected by a load of new, cleaned and flagged transactions.

    Distinct user counts are not additive across loads, so a narrow fact table is kept, partitioned
    by date and load. Each affected key is recomputed from only its date partition, however old.
    """
    load_no = F.lit(load.number).alias("load_no")
    facts = load.rows.select(*DAILY_KEY, "user_id", "amount", "is_anomaly", load_no)
    fact_table = Table(
        facts.sparkSession, f"{root}/daily_facts", (*DATE_PARTITIONING, "load_no")
    )
    fact_table.replace_partitions(facts)

    all_facts = fact_table.read(facts.schema)
    affected_partitions = fact_table.partitions_of(
        all_facts.filter(F.col("load_no") == load.number)
    )
    changes = (
        all_facts.filter(fact_table.in_partitions(affected_partitions))
        .groupBy(*DAILY_KEY)
        .agg(
            *daily_aggs(exact=True),
            F.min("load_no").alias("first_load"),
            F.max("load_no").alias("last_load"),
        )
        .filter(F.col("last_load") == load.number)
    )
    daily_table = Table(
        facts.sparkSession, f"{root}/{DAILY_EVENTS.name}", DATE_PARTITIONING
    )
    with staged(with_constraint_violations(changes, DAILY_EVENTS)) as validated:
        _write_quarantine(
            validated.filter(~satisfies_constraints()), DAILY_EVENTS.name, load, root
        )
        load_columns = ["first_load", "last_load"]
        accepted = conform_to_serving_schema(
            validated.filter(satisfies_constraints()),
            DAILY_EVENTS,
            load.as_of,
            load_columns,
        )
        daily_table.swap_rows(validated, accepted, DAILY_KEY)
        if target:
            _sync_serving_rows(
                accepted.drop(*load_columns), validated, DAILY_EVENTS, load, target
            )
    return daily_table.read(accepted.schema)


def _combined_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge a user's ``summarize_users`` rows in exact cents."""
    total_orders = F.sum("total_orders")
    lifetime_value = F.when(F.count("overflow_total") == 0, F.try_sum("lifetime_value"))
    approx_total = F.sum(
        F.coalesce("overflow_total", F.col("lifetime_value").cast("double"))
    )
    return [
        total_orders.alias("total_orders"),
        lifetime_value.alias("lifetime_value"),
        exact_money_average(lifetime_value, total_orders).alias("avg_order"),
        F.when(lifetime_value.isNull(), approx_total).alias("overflow_total"),
        F.max("last_seen").alias("last_seen"),
    ]


def _build_validated_profiles(totals: DataFrame, as_of: datetime) -> DataFrame:
    profiles = with_churn(totals, as_of).drop("days_since_last")
    return with_constraint_violations(
        profiles.withColumn("updated_at", timestamp_literal(as_of)), USER_PROFILES
    )


def upsert_user_profiles(
    load: Load,
    root: str,
    target: ServingTarget | None = None,
    view: str = "current_user_profiles",
) -> DataFrame:
    """Upsert user profiles from a load of new, cleaned transactions and refresh all churn flags.

    Only users who have new rows or have churned since the previous load are shuffled. They are
    appended to a change log with the load's cutoff as ``updated_at``, so no file is rewritten.
    The catalog ``view`` has one row per user that satisfies the serving table's constraints.
    """
    spark = load.rows.sparkSession
    deltas = summarize_users(load.rows, exact=True)
    change_log = ChangeLog(spark, f"{root}/{USER_PROFILES.name}", USER_PROFILES.key)
    schema = _build_validated_profiles(deltas, load.as_of).schema
    versions = change_log.table.read(change_log.stored_schema(schema))
    last_updated_at = (
        versions.filter(F.col("version") < load.number)
        .agg(F.max("updated_at"))
        .scalar()
    )
    is_churn_candidate = add_seconds("last_seen", CHURN_DAYS * DAY).between(
        last_updated_at, timestamp_literal(load.as_of)
    )

    with staged(deltas) as deltas:
        affected_users = deltas.select("user_id").union(
            versions.filter(is_churn_candidate).select("user_id")
        )
        current_profiles = change_log.current(
            versions.join(affected_users, "user_id", "semi")
        )
        totals = (
            current_profiles.unionByName(deltas, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                *_combined_total_aggs(),
                F.max("is_churned").alias("was_churned"),
                F.bool_or(F.isnull("version")).alias("has_rows"),
                F.count_if(F.col("version") >= load.number).alias("applied"),
            )
        )
        has_changed = F.col("has_rows") | (F.col("is_churned") != F.col("was_churned"))
        changes = _build_validated_profiles(totals, load.as_of).filter(
            has_changed & (F.col("applied") == 0)
        )
        change_log.append(changes.select(schema.names), load.number)

    updated_versions = change_log.table.read(versions.schema)
    load_changes = updated_versions.filter(F.col("version") == load.number).drop(
        "version"
    )
    _write_quarantine(
        load_changes.filter(~satisfies_constraints()), USER_PROFILES.name, load, root
    )
    if target:
        accepted = conform_to_serving_schema(
            load_changes.filter(satisfies_constraints()), USER_PROFILES, load.as_of
        )
        _sync_serving_rows(accepted, load_changes, USER_PROFILES, load, target)
    select_exprs = [
        f"CAST({column.name} AS {column.sql_type}) AS {column.name}"
        for column in USER_PROFILES.columns
    ]
    change_log.create_view(
        view, schema, ", ".join([*select_exprs, "updated_at"]), "size(broken_rules) = 0"
    )
    return spark.table(view)


def merge_transactions(
    load: Load, root: str, affected_keys_table: Table | None = None
) -> DataFrame:
    """Merge raw transactions into the event table by id, keeping the row with the highest ``seq``.

    Only a few narrow columns are scanned to match the load's ids. The load and its matches are
    staged, so Spark knows their sizes and shuffles the table only if they are too large to
    broadcast. A row with a corrected date is removed from its old partition. The serving keys of
    new and replaced rows are appended to ``affected_keys_table`` first, so none are lost if the
    load is interrupted.
    """
    _write_quarantine(load.rows.filter(F.col("id").isNull()), "events", load, root)
    latest = deduplicate_events(load.rows, [F.desc("seq")]).select(
        "id", "seq", *TRANSACTION_FIELDS[1:]
    )
    latest = with_event_date(latest).withColumns(
        {"first_load": F.lit(load.number), "last_load": F.lit(load.number)}
    )
    table = Table(latest.sparkSession, f"{root}/events", DATE_PARTITIONING)
    existing = table.read(latest.schema).select(
        "id",
        F.struct(
            "seq",
            "first_load",
            *(_SERVING_KEYS if affected_keys_table else DATE_PARTITIONING),
        ).alias("old"),
    )
    is_newer = F.col("seq") > F.col("old.seq")
    with (
        staged(latest) as incoming,
        staged(existing.join(incoming.select("id", "seq"), "id")) as matches,
    ):
        changes = (
            incoming.join(matches.drop("seq"), "id", "left")
            .filter(F.col("old").isNull() | is_newer)
            .withColumn("first_load", F.coalesce("old.first_load", "first_load"))
            .drop("old")
        )
        replaced = matches.filter(is_newer).select("id", "old.*")
        if affected_keys_table:
            keys = [df.select(*_SERVING_KEYS) for df in (changes, replaced)]
            affected_keys_table.append(keys[0].union(keys[1]).distinct())
        table.swap_rows(replaced.select("id", *DATE_PARTITIONING), changes, ["id"])
    return table.read(latest.schema)


def merge_to_serving(load: Load, root: str, target: ServingTarget) -> None:
    """Merge raw transactions into the event table and sync the affected serving rows.

    Those rows are recomputed from the merged events; daily rows read only their date partitions.
    A serving row is deleted if it has no remaining events or violates a constraint.
    """
    affected_keys_table = Table(
        load.rows.sparkSession, f"{root}/touched_keys/load_no={load.number}"
    )
    merged = merge_transactions(load, root, affected_keys_table)
    events = flag_threshold_anomalies(merged.filter(is_valid_transaction()))
    keys = affected_keys_table.read(events.select(*_SERVING_KEYS).schema)
    event_table = Table(keys.sparkSession, f"{root}/events", DATE_PARTITIONING)
    partition_events = events.filter(
        event_table.in_partitions(event_table.partitions_of(keys))
    )
    users = summarize_users(events.join(keys, "user_id", "semi"), exact=True)
    recomputed = {
        DAILY_EVENTS: null_safe_semi_join(
            aggregate_daily(partition_events, exact=True), keys, DAILY_KEY
        ),
        USER_PROFILES: with_churn(users, load.as_of),
    }
    for table, df in recomputed.items():
        with staged(with_constraint_violations(df, table)) as validated:
            _write_quarantine(
                validated.filter(~satisfies_constraints()), table.name, load, root
            )
            accepted = conform_to_serving_schema(
                validated.filter(satisfies_constraints()), table, load.as_of
            )
            _sync_serving_rows(
                accepted, keys.select(*table.key).distinct(), table, load, target
            )
