"""Tests for table overwrite, upsert, incremental aggregation, compaction and the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cupel.plans.compaction import CompactionError, compact_table
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.workspace import materialize, get_shared_folder, staged
from tests.builders import column, collect_sorted_rows

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), DATE_PARTITIONING)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, n long, event_date date"
    )


def list_partition_files(table, event_date):
    return collect_sorted_rows(
        table.files().filter(table.in_partitions({str(event_date)})), "path"
    )


def test_missing_table_reads_as_empty(table, frame):
    assert table.read(frame().schema).isEmpty()


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(table, frame):
    session = table.spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(frame(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    table.replace(session.createDataFrame([("c", 3, TUESDAY)], frame().schema))
    assert collect_sorted_rows(table.read()) == [("c", 3, TUESDAY)]


def test_replace_rejects_dataframe_read_from_target_table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), DATE_PARTITIONING)
    stored_df = table.replace(frame(("a", 1, MONDAY)))
    with pytest.raises(ValueError, match="onto itself"):
        table.replace(stored_df.filter("n > 0"))
    sibling_df = Table(spark, f"{table.path} too").replace(stored_df)
    assert collect_sorted_rows(table.replace(sibling_df)) == [("a", 1, MONDAY)]


@pytest.mark.parametrize(
    "name", ["notes.txt", "day=2026-01-01", "part", "parts", "event_dates"]
)
def test_replace_rejects_directory_with_unrelated_files(spark, frame, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(ValueError, match=f"{name} is no part of a table"):
        Table(spark, str(tmp_path), DATE_PARTITIONING).replace(frame())
    assert (tmp_path / name).read_text() == "keep"


def test_failed_replace_preserves_existing_rows(table, frame):
    table.replace(frame(("a", 1, MONDAY)))
    failing_df = frame(("b", 2, MONDAY)).withColumn(
        "key", F.raise_error("key").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, MONDAY)]


def test_delta_read_does_not_set_explicit_schema(spark, frame, tmp_path):
    with (
        mock.patch.object(DataFrameReader, "load"),
        mock.patch.object(DataFrameReader, "schema") as mock_schema,
    ):
        Table(spark, str(tmp_path), format="delta").read(frame().schema)
    mock_schema.assert_not_called()


def test_read_stream_uses_absolute_path_for_single_file(spark, frame):
    name = next(path.name for path in Path.cwd().iterdir() if path.is_file())
    with mock.patch.object(DataStreamReader, "load") as mock_load:
        Table(spark, name).read_stream(frame().schema)
    mock_load.assert_called_once_with(f"file:{Path.cwd()}/{{{name}}}")


def test_upsert_rewrites_only_affected_partitions(table, frame):
    table.replace(frame(("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, TUESDAY)))
    original_files = list_partition_files(table, MONDAY)
    table.upsert(frame(("b", 20, TUESDAY), ("d", 4, None)), ["key"])
    assert collect_sorted_rows(table.read(), "key", "n") == [
        ("a", 1),
        ("b", 20),
        ("c", 3),
        ("d", 4),
    ]
    assert list_partition_files(table, MONDAY) == original_files


@pytest.mark.parametrize("old_date", [MONDAY, date.min, None])
@pytest.mark.parametrize("neighbours", [0, 1])
def test_swap_rows_removes_moved_row_from_old_partition(
    table, frame, old_date, neighbours
):
    unchanged_rows = [("b", 2, old_date)] * neighbours
    table.replace(frame(("a", 1, old_date), *unchanged_rows))
    table.swap_rows(frame(("a", 1, old_date)), frame(("a", 5, TUESDAY)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 5, TUESDAY), *unchanged_rows]


def test_accumulate_completes_partial_load_without_double_counting(table, frame):
    def apply_load(load_no, *rows):
        table.accumulate(frame(*rows), ["key"], [F.sum("n").alias("n")], load_no)

    apply_load(1, (None, 1, None), ("b", 1, TUESDAY))
    apply_load(2, (None, 10, None))
    apply_load(2, (None, 10, None), ("b", 10, TUESDAY))
    apply_load(1, (None, 1, None), ("b", 1, TUESDAY))
    assert collect_sorted_rows(table.read(), "key", "n") == [("b", 11), (None, 11)]


def test_compaction_preserves_rows_and_skips_already_compact_partitions(table, frame):
    table.append(frame(("tidy", 0, TUESDAY)))
    for _ in range(3):
        table.append(frame(("copy", 1, MONDAY), (None, None, None)))
    rows = collect_sorted_rows(table.read())
    original_files = list_partition_files(table, TUESDAY)
    assert set(collect_sorted_rows(compact_table(table))) == {
        (None, 3, 1),
        (MONDAY, 3, 1),
        (TUESDAY, 1, 1),
    }
    assert collect_sorted_rows(table.read()) == rows
    assert list_partition_files(table, TUESDAY) == original_files


def test_compaction_splits_large_partition_of_identical_rows(table, frame):
    for _ in range(8):
        table.append(frame(*[("copy", 1, MONDAY)] * 50))
    total_bytes = sum(column(table.files(), "bytes"))
    [(_, files_before, files_after)] = collect_sorted_rows(
        compact_table(table, target_bytes=total_bytes // 4 + 1)
    )
    assert files_before == 8 and 1 < files_after <= 4
    assert table.read().count() == 400


def test_compaction_preserves_column_added_by_schema_evolution(table, frame):
    table.append(frame(("old", 0, MONDAY)))
    for n in range(2):
        table.append(frame(("new", n, TUESDAY)).withColumn("extra", F.lit("kept")))
    compact_table(table)
    assert collect_sorted_rows(table.read(mergeSchema="true"), "extra") == [
        ("kept",),
        ("kept",),
        (None,),
    ]


def test_compaction_rejects_unpartitioned_table(spark, table, frame):
    unpartitioned_df = Table(spark, table.path).replace(
        frame(("a", 1, MONDAY), ("b", 2, None))
    )
    with pytest.raises(ValueError, match="not partitioned"):
        compact_table(table)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(unpartitioned_df)


@pytest.mark.parametrize("log", ["_delta_log", "_spark_metadata"])
def test_compaction_and_replace_reject_table_with_transaction_log(table, frame, log):
    for n in range(2):
        table.append(frame(("a", n, MONDAY)))
    Path(table.path, log).mkdir()
    with pytest.raises(ValueError, match="keeps a log"):
        compact_table(table)
    with pytest.raises(ValueError, match="keeps a log"):
        table.replace(frame())


def test_compaction_detects_corruption_and_reports_backup_path(spark, table, frame):
    for n in range(2):
        table.append(frame(("a", n, MONDAY)))
    original_writer = Table.writer

    def corrupting_writer(self, df):
        return original_writer(
            self, df.withColumn("n", F.lit(7).cast("long")) if self == table else df
        )

    with (
        mock.patch.object(Table, "writer", corrupting_writer),
        pytest.raises(CompactionError) as exc_info,
    ):
        compact_table(table)
    backup_df = spark.read.parquet(str(exc_info.value).split()[-1])
    assert collect_sorted_rows(backup_df) == [("a", 0, MONDAY), ("a", 1, MONDAY)]


def test_materialize_writes_to_shared_folder(spark):
    folder = urlsplit(get_shared_folder(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlsplit(file).path.startswith(folder) for file in files)


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_file = Table(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 3 and staged_file.exists()
    assert not staged_file.exists() and Table(spark, get_shared_folder(spark)).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
