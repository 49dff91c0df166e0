"""File-based tables on any Hadoop-compatible file system."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.groups import null_safe_anti_join
from cupel.workspace import resolve_hadoop_path, staged

# A partition value, in the string form used in its directory name.
Partition = str | None

DATE_PARTITIONING = ("event_date",)
# For small tables that are read while being replaced: a single partition, swapped as a unit.
SNAPSHOT_PARTITIONING = ("snapshot",)

# By default a file stream ignores new files that were last modified over a week ago.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Caps a file stream's micro-batch size, which also limits how much is reprocessed after a failure.
BATCH_BYTES = str(16 * 2**30)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_FORMATS = ("parquet", "orc")
_FILE_FORMATS = (*_FOLDER_FORMATS, "csv", "json", "text")
# Metadata directories where Delta, Hudi, Iceberg and Spark's file sink track a table's data files.
_LOG_FOLDERS = ("_delta_log", ".hoodie", "metadata", "_spark_metadata")


def _get_input_roots(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources that ``df`` reads, without listing their files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            yield from relation.location().rootPaths().mkString("\0").split("\0")


def check_no_input_overwrite(df: DataFrame, *output_dirs: str) -> None:
    """Raise ValueError if an input path of ``df`` overlaps a directory about to be overwritten."""
    for output_dir in output_dirs:
        file_system, path = resolve_hadoop_path(df.sparkSession, output_dir)
        if not file_system.exists(path):
            continue
        target = f"{file_system.makeQualified(path)}/"
        for root in _get_input_roots(df):
            if f"{root}/".startswith(target) or target.startswith(f"{root}/"):
                raise ValueError(
                    f"Will not replace {output_dir} by writing it onto itself"
                )


def _glob_excluding_prefixes(prefixes: Sequence[str]) -> str:
    """Build a glob matching names that do not start with any of ``prefixes``."""
    stems = sorted(
        {prefix[:length] for prefix in prefixes for length in range(len(prefix))}
    )
    patterns = stems[1:]
    for stem in stems:
        next_chars = "".join(
            prefix[len(stem)] for prefix in prefixes if prefix.startswith(stem)
        )
        patterns.append(f"{stem}[^{next_chars}]*")
    return f"{{{','.join(patterns)}}}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A file-based table defined by its path, partition columns and format.

    Partial updates rewrite whole partitions of the first partition column. That column is a date
    or load number, so its cardinality stays low regardless of table size.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists."""
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        return file_system.exists(path)

    def has_files(self) -> bool:
        """Return whether the table directory exists and is not empty."""
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        return (
            file_system.exists(path) and file_system.listStatusIterator(path).hasNext()
        )

    def has_log(self) -> bool:
        """Return whether a metadata log tracks the data files, which must then not be moved."""
        return any(
            Table(self.spark, f"{self.path}/{name}").exists() for name in _LOG_FOLDERS
        )

    def create_folder(self) -> None:
        """Create the table directory so a stream can monitor it before any data is written."""
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        file_system.mkdirs(path)

    def read(self, schema: StructType | None = None, **options: str) -> DataFrame:
        """Read the table. If ``schema`` is given, a missing table yields an empty DataFrame."""
        reader = self.spark.read.format(self.format).options(**options)
        if schema is None:
            df = reader.load(self.path)
            # Spark cannot infer a partition column's type when only the null partition exists.
            void_cols = [
                name for name in DATE_PARTITIONING if (name, "void") in df.dtypes
            ]
            return df.withColumns(
                {name: F.col(name).cast("date") for name in void_cols}
            )
        if not self.exists():
            return create_empty_df(self.spark, schema)
        if self.format in _FILE_FORMATS:
            reader = reader.schema(schema)
        return reader.load(self.path).select(*schema.names)

    def read_stream(
        self, schema: StructType | None = None, bounded: bool = True, **options: str
    ) -> DataFrame:
        """Read the table as a stream, including files appended later.

        A backlog is read oldest file first in batches of ``BATCH_BYTES``, unless ``options`` sets
        its own per-trigger limit. Jobs that need a different order must pass ``bounded=False``.
        """
        if bounded and not any(name.lower().endswith("pertrigger") for name in options):
            options["maxBytesPerTrigger"] = BATCH_BYTES
        schema = schema or self.read().schema
        if self.format not in _FILE_FORMATS:
            stream_df = self.spark.readStream.load(self.path, self.format, **options)
            return stream_df.select(*schema.names)
        # Each batch has its partition columns last and is matched to the schema by position, even
        # if no partitions existed when the stream started.
        ordered_fields = sorted(
            schema, key=lambda field: field.name in self.partition_by
        )
        reader = self.spark.readStream.format(self.format).schema(
            StructType(ordered_fields)
        )
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        # A file stream requires a directory or glob, so express a single file as a glob.
        pattern = f"{file_system.makeQualified(path).getParent()}/{{{path.getName()}}}"
        source = pattern if file_system.isFile(path) else self.path
        return (
            reader.options(**{**MAX_FILE_AGE_OPTIONS, **options})
            .load(source)
            .select(*schema.names)
        )

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``bytes`` and partition values without reading it."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.drop("content", "modificationTime").withColumnRenamed(
            "length", "bytes"
        )

    def partition(self) -> Column:
        """Return the first partition column cast to string."""
        return F.col(self.partition_by[0]).cast("string")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition()).distinct().collect()}

    def in_partitions(self, values: Collection[Partition]) -> Column:
        """Build a predicate that prunes a scan to the given partitions."""
        predicate = self.partition().isin(
            sorted(value for value in values if value is not None)
        )
        return predicate | self.partition().isNull() if None in values else predicate

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions that occur in ``df``, using its schema."""
        if not self.exists():
            return create_empty_df(self.spark, df.schema)
        return self.read(df.schema).filter(self.in_partitions(self.partitions_of(df)))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with the table's format and partitioning. Does not rebalance ``df``."""
        return df.write.format(self.format).partitionBy(*self.partition_by)

    def balance(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file and skewed ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        self.writer(self.balance(df)).save(self.path, mode=mode, **options)

    def _check_replaceable(self, df: DataFrame) -> None:
        """Raise if the directory holds unrelated files, a metadata log or an input of ``df``.

        An overwrite would delete everything in it. The listing is filtered in the JVM, so only
        unexpected names are transferred to Python.
        """
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *(f"{column}=" for column in self.partition_by[:1]),
        )
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        unexpected_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(
            _glob_excluding_prefixes(allowed_prefixes)
        )
        for entry in file_system.listStatus(path, unexpected_filter):
            name = entry.getPath().getName()
            raise ValueError(
                f"Will not replace {self.path}: {name} is no part of a table"
            )
        if self.has_log():
            raise ValueError(
                f"Will not replace {self.path} as {self.format}: it keeps a log"
            )
        check_no_input_overwrite(df, self.path)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back.

        Existing data is deleted before the write, so use this only for data that can be recomputed.
        """
        self._save(df, "overwrite", partitionOverwriteMode="static")
        return self.read(df.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the whole table, dropping partitions absent from ``df``, and read it back.

        New data is staged in the shared directory first, so a failure while computing it leaves
        the table intact. If the final copy fails, the staged data is retained.
        """
        if not self.has_files() or self.format not in _FILE_FORMATS:
            return self.overwrite(df)
        self._check_replaceable(df)
        with staged(df) as staged_df:
            return self.overwrite(staged_df)

    def replace_snapshot(self, df: DataFrame) -> None:
        """Replace a ``SNAPSHOT_PARTITIONING`` table's data via rename. No-op if ``df`` is empty."""
        self.replace_partitions(
            df.withColumn(SNAPSHOT_PARTITIONING[0], F.lit("current"))
        )

    def append(self, df: DataFrame, balanced: bool = False) -> None:
        """Append ``df`` as new files, skipping the rebalance shuffle if already ``balanced``."""
        self.writer(df if balanced else self.balance(df)).save(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` may read from this table, as existing files remain until all new ones are written.
        """
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")

    def write_empty_partition(self, value: Partition, schema: StructType) -> None:
        """Overwrite one partition with a zero-row file, which a partitioned write cannot do."""
        if self.format not in _FOLDER_FORMATS:
            raise ValueError(
                f"Cannot write a partition of a {self.format} table by its folder"
            )
        partition_dir = (
            f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
        )
        empty_df = create_empty_df(self.spark, schema).drop(*self.partition_by)
        empty_df.write.save(
            f"{self.path}/{partition_dir}", format=self.format, mode="overwrite"
        )

    def swap_rows(
        self, delete_df: DataFrame, insert_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete rows matching the non-null keys in ``delete_df`` and insert ``insert_df``.

        Only partitions present in either input are rewritten, so ``delete_df`` must also include
        the partition column.
        """
        if not self.exists():
            self.replace_partitions(insert_df)
            return
        existing_df = self.read(insert_df.schema)
        insert_partitions = self.partitions_of(insert_df)
        delete_only_partitions = (
            set()
            if delete_df is insert_df
            else self.partitions_of(delete_df) - insert_partitions
        )

        def get_retained_rows(partitions: set[Partition]) -> DataFrame:
            return existing_df.filter(self.in_partitions(partitions)).join(
                delete_df, list(keys), "anti"
            )

        emptied_partitions = (
            delete_only_partitions
            - self.partitions_of(get_retained_rows(delete_only_partitions))
            if delete_only_partitions
            else set()
        )
        self.replace_partitions(
            insert_df.unionByName(
                get_retained_rows(insert_partitions | delete_only_partitions)
            )
        )
        for value in emptied_partitions:
            self.write_empty_partition(value, insert_df.schema)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by ``keys``, matching existing rows only in the partitions it touches."""
        self.swap_rows(df, df, keys)

    def accumulate(
        self,
        deltas_df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        load_no: int,
    ) -> None:
        """Merge one delta row per key into the existing totals using ``agg_exprs``.

        Each row records the ``last_load`` applied to it. Load numbers increase, so replaying a
        load after a complete or partial write is idempotent.
        """
        deltas_df = deltas_df.withColumn("last_load", F.lit(load_no).cast("long"))
        existing_df = self.read_partitions_of(deltas_df)
        unapplied_df = null_safe_anti_join(
            deltas_df, existing_df.filter(F.col("last_load") >= load_no), keys
        )
        merged_df = (
            existing_df.unionByName(unapplied_df)
            .groupBy(*dict.fromkeys([*keys, *self.partition_by]))
            .agg(*agg_exprs, F.max("last_load").alias("last_load"))
        )
        cast_cols = [
            F.col(field.name).cast(field.dataType) for field in deltas_df.schema
        ]
        self.replace_partitions(merged_df.select(cast_cols))
