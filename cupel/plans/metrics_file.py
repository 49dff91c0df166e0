"""Export health metrics to a file for the Prometheus textfile collector."""

from pyspark.sql import DataFrame

from cupel.operators.health import build_exposition
from cupel.sources.tables import Table
from cupel.workspace import resolve_hadoop_path

FILE_NAME = "part-metrics.prom"


def write_metrics_file(series: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with a single exposition file and return its numbered lines.

    The file is renamed to ``.prom`` after the write, so collectors never read a partial file.
    """
    spark = series.sparkSession
    lines = build_exposition(series)
    [part_file] = (
        Table(spark, output_dir, format="text")
        .replace(lines.select("line"))
        .inputFiles()
    )
    file_system, final_path = resolve_hadoop_path(spark, f"{output_dir}/{FILE_NAME}")
    _, temp_path = resolve_hadoop_path(
        spark, f"{output_dir}/{part_file.rpartition('/')[2]}"
    )
    if not file_system.rename(temp_path, final_path):
        raise OSError(f"Could not publish {final_path}")
    return lines
