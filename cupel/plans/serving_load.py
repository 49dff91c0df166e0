"""Full refreshes of the serving tables from gold, and the event-table-to-dashboard pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import clean_transactions
from cupel.operators.constraints import (
    DAILY_EVENTS,
    USER_PROFILES,
    ServingTable,
    conform_to_serving_schema,
    satisfies_constraints,
    with_constraint_violations,
)
from cupel.operators.users import with_churn
from cupel.plans.gold import build_all_events_gold, get_gold_tables, write_gold
from cupel.sources.serving import REVENUE_VIEW, ServingTarget
from cupel.sources.tables import Table


def load_serving(
    gold: DataFrame,
    table: ServingTable,
    target: ServingTarget,
    quarantine_dir: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Create a serving table if it is missing, replace its rows, and return them.

    Rows that violate a constraint are never truncated to fit. They are quarantined intact, with
    their violations, in a table of the same name under ``quarantine_dir``.
    """
    validated = with_constraint_violations(gold, table)
    target.create()
    Table(gold.sparkSession, f"{quarantine_dir}/{table.name}").replace(
        validated.filter(~satisfies_constraints())
    )
    target.replace_rows(
        table,
        conform_to_serving_schema(
            validated.filter(satisfies_constraints()), table, loaded_at
        ),
    )
    return target.read(table.name)


def _read_exact_gold(
    spark: SparkSession, gold_dir: str, *table_names: str
) -> DataFrame:
    """Read the first listed gold table that covers all event types, with metrics in exact cents."""
    tables = get_gold_tables(spark, gold_dir)
    for df in (tables[name].read() for name in table_names if tables[name].exists()):
        if "exact" in df.columns:
            exact_metrics = {
                name: F.col("exact")[name] for name in df.schema["exact"].dataType.names
            }
            return df.withColumns(exact_metrics).drop("exact")
    raise ValueError(
        f"{gold_dir} has no {table_names[0]} table of all event types in exact cents"
    )


def load_daily(gold_dir: str, target: ServingTarget, quarantine_dir: str) -> DataFrame:
    """Refresh the daily serving table from gold. Purchase-only gold raises ``ValueError``."""
    daily = _read_exact_gold(target.spark, gold_dir, "daily", "all_events")
    return load_serving(daily, DAILY_EVENTS, target, quarantine_dir)


def load_users(
    gold_dir: str, target: ServingTarget, quarantine_dir: str, as_of: datetime
) -> DataFrame:
    """Refresh the user serving table from gold, with churn evaluated at ``as_of``."""
    users = with_churn(_read_exact_gold(target.spark, gold_dir, "users"), as_of)
    return load_serving(users, USER_PROFILES, target, quarantine_dir)


def read_dashboard(target: ServingTarget) -> DataFrame:
    """Read the revenue view, top-ranked region first."""
    return target.read(REVENUE_VIEW).orderBy("position")


def refresh_dashboard(
    event_table: DataFrame, root: str, target: ServingTarget
) -> DataFrame:
    """Rebuild gold and the daily serving table from streamed events, and return the dashboard.

    Deduplication keeps each id's first message to reach the broker. The anomaly flag set by the
    stream is reused.
    """
    write_gold(
        f"{root}/gold",
        all_events=build_all_events_gold(clean_transactions(event_table)),
    )
    load_daily(f"{root}/gold", target, f"{root}/set_aside")
    return read_dashboard(target)
