"""Keyed tables stored as append-only change logs, so updates write only the changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.groups import dedupe_by_key
from cupel.sources.tables import Table, create_empty_df
from cupel.workspace import resolve_hadoop_path, staged


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid unquoted SQL identifier, otherwise raise ValueError."""
    if not all(part.isascii() and part.isidentifier() for part in name.split(".")):
        raise ValueError(f"Not a plain view or schema name: {name!r}")
    return name


@dataclass(frozen=True)
class ChangeLog:
    """Versioned rows stored in ``<path>/changes``. The highest ``version`` per key is current.

    Suited to keys such as user IDs, where each load's updates are spread across the table. Read
    through ``current`` or the view: aggregating the raw log would count a key multiple times.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The underlying table containing all row versions."""
        return Table(self.spark, f"{self.path}/changes")

    @staticmethod
    def stored_schema(schema: StructType) -> StructType:
        """Return a copy of ``schema`` with the log's ``version`` column appended."""
        return StructType([*schema]).add("version", "long")

    def append(self, changes_df: DataFrame, version: int) -> None:
        """Append new row versions. Replaying an append leaves the current rows unchanged."""
        self.table.append(changes_df.withColumn("version", F.lit(version).cast("long")))

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row version for each key."""
        return dedupe_by_key(versions_df, self.keys, [F.desc("version")])

    def create_view(
        self, name: str, schema: StructType, columns: str = "*", condition: str = "true"
    ) -> None:
        """Create or replace a catalog view of the current rows matching ``condition``."""
        if not self.table.has_files():
            self.append(create_empty_df(self.spark, schema), 0)
        file_system, path = resolve_hadoop_path(self.spark, self.table.path)
        location = file_system.makeQualified(path).toString().replace("`", "``")
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {validate_identifier(name)} AS
            WITH ranked AS (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.keys)} ORDER BY version DESC
                ) AS age
                FROM parquet.`{location}`
            )
            SELECT {columns} FROM (SELECT * EXCEPT (age, version) FROM ranked WHERE age = 1)
            WHERE {condition}
        """)

    def fold(self) -> DataFrame:
        """Compact the log to the latest version per key and return it. Stop the writer first."""
        with staged(self.current(self.table.read())) as current_df:
            return self.table.overwrite(current_df)
