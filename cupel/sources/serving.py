"""Storage targets for the serving tables: the Spark catalog or a PostgreSQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.constraints import DAILY_EVENTS, USER_PROFILES, ServingTable
from cupel.sources.change_log import validate_identifier
from cupel.sources.tables import Table
from cupel.workspace import staged

DEFAULT_SCHEMA = "analytics"
REVENUE_VIEW = "revenue_summary"

_TABLES = (DAILY_EVENTS, USER_PROFILES)


def _column_definitions(table: ServingTable) -> str:
    definitions = [
        f"{column.name} {column.sql_type}"
        + ("" if column.default is None else f" DEFAULT {str(column.default).upper()}")
        for column in table.columns
    ]
    return ", ".join(
        [*definitions, f"{table.stamp} TIMESTAMP DEFAULT CURRENT_TIMESTAMP"]
    )


def _revenue_view_sql(schema: str) -> str:
    """Return the dashboard view's DDL. ``avg_order`` is an unweighted mean of the daily rows."""
    return f"""
        CREATE OR REPLACE VIEW {schema}.{REVENUE_VIEW} AS
        SELECT region,
               CAST(row_number() OVER (ORDER BY sum(total_revenue) DESC, region) AS INT)
                   AS position,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
               CAST(sum(total_events) AS BIGINT) AS total_events,
               CAST(avg(avg_order) AS DECIMAL(22,8)) AS avg_order,
               CAST(sum(anomaly_count) AS BIGINT) AS total_anomalies
        FROM {schema}.{DAILY_EVENTS.name}
        GROUP BY region
    """


@dataclass(frozen=True)
class CatalogTarget:
    """Parquet serving tables in the Spark catalog, stored under ``location`` if given."""

    spark: SparkSession
    schema: str = DEFAULT_SCHEMA
    location: str | None = None

    def create(self) -> None:
        """Create the schema and both tables if they are missing, and replace the view."""
        schema = validate_identifier(self.schema)
        if self.location is None:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        else:
            statement = f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{folder}}"
            self.spark.sql(statement, folder=self.location)
        # External tables pick up existing files even if the previous session's catalog is gone.
        base_path = self.location or unquote(
            self.spark.catalog.getDatabase(schema).locationUri
        )
        for table in _TABLES:
            storage = Table(self.spark, f"{base_path}/{table.name}")
            storage.create_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {schema}.{table.name} "
                f"({_column_definitions(table)}) USING parquet LOCATION {{folder}}",
                folder=storage.path,
            )
        self.spark.sql(_revenue_view_sql(schema))

    def replace_rows(self, table: ServingTable, df: DataFrame) -> None:
        """Overwrite a table, sorting by lookup columns so data skipping can replace an index."""
        sorted_df = df.sortWithinPartitions(*table.lookups)
        sorted_df.write.insertInto(f"{self.schema}.{table.name}", overwrite=True)

    def swap_rows(
        self, table: ServingTable, delete_keys_df: DataFrame, insert_df: DataFrame
    ) -> None:
        """Delete rows matching ``delete_keys_df`` and insert ``insert_df``.

        Parquet has no in-place updates, so all other rows are rewritten unchanged. A database
        target updates only the affected keys.
        """
        retained_df = self.read(table.name).join(
            delete_keys_df, list(table.key), "anti"
        )
        with staged(insert_df.unionByName(retained_df)) as merged_df:
            self.replace_rows(table, merged_df)

    def read(self, name: str) -> DataFrame:
        """Read a serving table or view."""
        return self.spark.table(f"{self.schema}.{name}")


@dataclass(frozen=True)
class JdbcTarget:
    """PostgreSQL serving target. Requires the JDBC driver and connectivity from every executor.

    ``properties`` holds additional connection options, such as credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = DEFAULT_SCHEMA
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def statements(self) -> list[str]:
        """Return the DDL for the schema, tables, primary keys, indexes and view."""
        schema = validate_identifier(self.schema)
        statements = [f"CREATE SCHEMA IF NOT EXISTS {schema}"]
        for table in _TABLES:
            name = f"{schema}.{table.name}"
            statements.append(
                f"CREATE TABLE IF NOT EXISTS {name} "
                f"({_column_definitions(table)}, PRIMARY KEY ({', '.join(table.key)}))"
            )
            statements += [
                f"CREATE INDEX IF NOT EXISTS {table.name}_by_{column} ON {name} ({column})"
                for column in table.lookups
            ]
        return [*statements, _revenue_view_sql(schema)]

    def _execute(self, statements: list[str]) -> None:
        """Run statements in one transaction, via ``sessionInitStatement`` on a one-row read."""
        options = {
            "query": "SELECT 1 AS ready",
            "sessionInitStatement": "; ".join(statements),
        }
        self.spark.read.load(
            format="jdbc", url=self.url, **self.properties, **options
        ).first()

    def _fill(self, name: str, df: DataFrame) -> None:
        options = {"truncate": "true", "numPartitions": str(self.max_connections)}
        df.write.jdbc(
            self.url, f"{self.schema}.{name}", "overwrite", options | self.properties
        )

    def create(self) -> None:
        """Create the schema, tables and indexes if they are missing, and replace the view."""
        self._execute(self.statements())

    def replace_rows(self, table: ServingTable, df: DataFrame) -> None:
        """Truncate and reload a table from the executors, keeping its primary key and indexes."""
        self._fill(table.name, df)

    def swap_rows(
        self, table: ServingTable, delete_keys_df: DataFrame, insert_df: DataFrame
    ) -> None:
        """Delete rows matching ``delete_keys_df`` and insert ``insert_df`` via staging tables."""
        name = f"{validate_identifier(self.schema)}.{table.name}"
        key = ", ".join(table.key)
        self._fill(f"{table.name}_outgoing", delete_keys_df.select(*table.key))
        self._fill(f"{table.name}_incoming", insert_df)
        self._execute(
            [
                f"DELETE FROM {name} WHERE ({key}) IN (SELECT {key} FROM {name}_outgoing)",
                f"INSERT INTO {name} SELECT DISTINCT * FROM {name}_incoming",
            ]
        )

    def read(self, name: str) -> DataFrame:
        """Read a serving table in parallel by key hash, or the small view over one connection."""
        key = {table.name: table.key for table in _TABLES}.get(name)
        num_partitions = self.max_connections
        predicates = key and [
            f"abs(hashtext(concat({', '.join(key)})) % {num_partitions}) = {i}"
            for i in range(num_partitions)
        ]
        options = {"predicates": predicates, "properties": dict(self.properties)}
        return self.spark.read.jdbc(self.url, f"{self.schema}.{name}", **options)


ServingTarget = CatalogTarget | JdbcTarget
