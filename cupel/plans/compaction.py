"""Compaction of the small files created by micro-batch appends to a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.sources.tables import Partition, Table
from cupel.workspace import materialize, staged

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows."""


def _compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum, both including duplicate rows."""
    null_mask = F.array(*[F.col(name).isNull() for name in df.columns])
    checksum = F.sum(F.xxhash64(*df.columns, null_mask).cast("decimal(20,0)"))
    return tuple(df.agg(F.count("*"), checksum).first())


def _get_partition_stats(table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` per ``partition`` from the table's file listing."""
    files_df = table.files()
    partition_col = table.partition_by[0]
    if partition_col not in files_df.columns:
        if not files_df.isEmpty():
            raise ValueError(f"{table.path} is not partitioned by {partition_col}")
        files_df = files_df.withColumn(partition_col, F.lit(None))
    return files_df.groupBy(table.partition().alias("partition")).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def _rewrite_partitions(table: Table, schema: StructType, plan_df: DataFrame) -> None:
    """Rewrite each ``partition`` in the plan to its target file count (``wanted``)."""
    target_file_counts: dict[Partition, int] = dict(plan_df.collect())
    if not target_file_counts:
        return
    partition_filter = table.in_partitions(target_file_counts)
    original_df = table.read(schema).filter(partition_filter)
    expected_fingerprint = _compute_fingerprint(original_df)
    with staged(original_df) as backup_df:
        # Salt by backup file path and row index so that duplicate rows also spread across files.
        repartitioned_df = (
            backup_df.withColumn(
                "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(
                F.broadcast(plan_df), table.partition().eqNullSafe(plan_df["partition"])
            )
            .repartition(
                sum(target_file_counts.values()),
                plan_df["partition"],
                F.pmod("_place", plan_df["wanted"]),
            )
            .select([backup_df[name] for name in schema.names])
        )
        table.writer(repartitioned_df).save(
            table.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        if (
            _compute_fingerprint(table.read(schema).filter(partition_filter))
            != expected_fingerprint
        ):
            backup_dir = backup_df.inputFiles()[0].rpartition("/")[0]
            raise CompactionError(
                f"Rows of {table.path} changed; the originals are in {backup_dir}"
            )


def compact_table(
    table: Table,
    schema: StructType | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions that have more files than their size requires, and verify the rows.

    Those partitions are first backed up to the shared folder, so a failed overwrite loses no data.
    Concurrent writes to the table are not allowed. Returns ``files_before`` and ``files_after`` for
    each partition. Only metadata with one row per partition is collected or broadcast.
    """
    if table.has_log():
        raise ValueError(
            f"{table.path} keeps a log of its files; compact it with its own tools"
        )
    schema = schema or table.read(mergeSchema="true").schema
    before_df = materialize(_get_partition_stats(table))
    targets_df = before_df.withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
    _rewrite_partitions(
        table, schema, targets_df.filter("files > wanted").select("partition", "wanted")
    )

    after_df = _get_partition_stats(table)
    partition_field = schema[table.partition_by[0]]
    return before_df.join(
        after_df, before_df["partition"].eqNullSafe(after_df["partition"])
    ).select(
        before_df["partition"]
        .cast(partition_field.dataType)
        .alias(partition_field.name),
        before_df["files"].alias("files_before"),
        after_df["files"].alias("files_after"),
    )
