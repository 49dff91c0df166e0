"""Serving table definitions and pre-load constraint validation.

A database rejects an entire load for one invalid row, and Parquet tables do not enforce keys.
Constraints are therefore checked in Spark, where invalid rows can be quarantined with a reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal, utc_date
from cupel.operators.cleaning import with_event_date, with_finite_amounts
from cupel.operators.revenue import sum_and_avg_aggs
from cupel.schemas import DAILY_KEY

MAX_TEXT_LENGTH = 64
_TEXT_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"
_MONEY_TYPE = "DECIMAL(18,2)"
_AVERAGE_TYPE = "DECIMAL(18,4)"


@dataclass(frozen=True)
class ServingColumn:
    """A column definition: name, SQL type and the default used when a load omits the column."""

    name: str
    sql_type: str
    default: int | bool | None = None

    def cast(self, value: Column) -> Column:
        """Cast ``value`` to this column's type, returning null if the cast fails."""
        return value.try_cast(
            "string" if self.sql_type == _TEXT_TYPE else self.sql_type
        )


@dataclass(frozen=True)
class ServingTable:
    """A serving table. ``stamp`` is its load timestamp column, ``lookups`` its lookup columns."""

    name: str
    columns: tuple[ServingColumn, ...]
    key: tuple[str, ...]
    stamp: str
    lookups: tuple[str, ...]


DAILY_EVENTS = ServingTable(
    name="daily_events",
    columns=(
        ServingColumn("event_date", "DATE"),
        ServingColumn("region", _TEXT_TYPE),
        ServingColumn("category", _TEXT_TYPE),
        ServingColumn("total_events", "BIGINT", 0),
        ServingColumn("total_revenue", _MONEY_TYPE, 0),
        ServingColumn("avg_order", _AVERAGE_TYPE, 0),
        ServingColumn("unique_users", "BIGINT", 0),
        ServingColumn("anomaly_count", "BIGINT", 0),
    ),
    key=DAILY_KEY,
    stamp="loaded_at",
    lookups=("event_date", "region"),
)

USER_PROFILES = ServingTable(
    name="user_profiles",
    columns=(
        ServingColumn("user_id", _TEXT_TYPE),
        ServingColumn("total_orders", "BIGINT", 0),
        ServingColumn("lifetime_value", _MONEY_TYPE, 0),
        ServingColumn("avg_order", _AVERAGE_TYPE, 0),
        ServingColumn("last_seen", "TIMESTAMP"),
        ServingColumn("is_churned", "BOOLEAN", False),
    ),
    key=("user_id",),
    stamp="updated_at",
    lookups=("is_churned", "lifetime_value"),
)


def conform_to_serving_schema(
    df: DataFrame,
    table: ServingTable,
    load_time: datetime | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the table's columns, then append the load timestamp and ``extra_columns``.

    Columns missing from ``df`` use their default value. Nulls in existing columns are preserved.
    """

    def conform_column(column: ServingColumn) -> Column:
        value = (
            F.col(column.name) if column.name in df.columns else F.lit(column.default)
        )
        return column.cast(value).alias(column.name)

    return df.select(
        *map(conform_column, table.columns),
        timestamp_literal(load_time).alias(table.stamp),
        *extra_columns,
    )


def with_constraint_violations(df: DataFrame, table: ServingTable) -> DataFrame:
    """Add ``broken_rules``, an array of violated constraints that is empty for valid rows.

    The input is already aggregated, so each key occurs at most once per load and cannot cause skew.
    """
    present_columns = [column for column in table.columns if column.name in df.columns]
    text_columns = [
        F.col(column.name)
        for column in present_columns
        if column.sql_type == _TEXT_TYPE
    ]
    decimal_columns = [
        column
        for column in present_columns
        if column.sql_type in (_MONEY_TYPE, _AVERAGE_TYPE)
    ]
    has_null_key = reduce(or_, [F.col(name).isNull() for name in table.key])
    checks = {
        "null_key": [has_null_key],
        "too_long": [
            F.char_length(column) > MAX_TEXT_LENGTH for column in text_columns
        ],
        "out_of_range": [
            F.col(column.name).isNotNull() & column.cast(F.col(column.name)).isNull()
            for column in decimal_columns
        ],
        "duplicate_key": [
            ~has_null_key & (F.count("*").over(Window.partitionBy(*table.key)) > 1)
        ],
    }
    if "overflow_total" in df.columns:
        checks["out_of_range"].append(F.col("overflow_total").isNotNull())
    violations = [
        F.when(reduce(or_, conditions), rule)
        for rule, conditions in checks.items()
        if conditions
    ]
    return df.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def satisfies_constraints() -> Column:
    """Return a predicate for rows that passed every check in ``with_constraint_violations``."""
    return F.size("broken_rules") == 0


def count_constraint_violations(df: DataFrame, table: ServingTable) -> DataFrame:
    """Count the violating rows per key and ``rule``, in a ``candidates`` column."""
    violations_df = with_constraint_violations(df, table).withColumn(
        "rule", F.explode("broken_rules")
    )
    return violations_df.groupBy(
        F.lit(table.name).alias("target"), *table.key, "rule"
    ).agg(F.count("*").alias("candidates"))


def find_monthly_append_violations(events: DataFrame) -> DataFrame:
    """Report the violations that aggregating and appending each month's raw events would cause."""
    arrival_month = F.trunc(utc_date("arrived_at"), "month")
    loads_df = with_event_date(with_finite_amounts(events)).withColumn(
        "load", arrival_month
    )

    def count_table_violations(table: ServingTable, total_column: str) -> DataFrame:
        aggregated_df = loads_df.groupBy("load", *table.key).agg(
            *sum_and_avg_aggs(total_column, exact=False)
        )
        return count_constraint_violations(aggregated_df, table)

    violations_df = count_table_violations(DAILY_EVENTS, "total_revenue").unionByName(
        count_table_violations(USER_PROFILES, "lifetime_value"),
        allowMissingColumns=True,
    )
    return violations_df.select(
        "target", *DAILY_EVENTS.key, *USER_PROFILES.key, "rule", "candidates"
    )
