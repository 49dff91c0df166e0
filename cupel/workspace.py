"""Materialize intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/cupel/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no stream has been started on the checkpoint location yet."""
    file_system, metadata_path = resolve_hadoop_path(spark, f"{checkpoint}/metadata")
    return not file_system.exists(metadata_path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for a result that is read several times.

    It is stored as Parquet, so each later read scans only the columns that it needs.
    """
    return _write_and_read_back(df, make_unique_path(df.sparkSession, "stage"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for a ``with`` block, and delete the staged copy if the block succeeds."""
    staging_dir = make_unique_path(df.sparkSession, "stage")
    yield _write_and_read_back(df, staging_dir)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, staging_dir)
    file_system.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, **jobs: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs.values()
        ]
    return {name: future.result() for name, future in zip(jobs, futures, strict=True)}
