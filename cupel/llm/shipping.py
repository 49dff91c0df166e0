"""Make this package importable on executors that do not have it installed."""

import io
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from cupel.workspace import make_unique_path, resolve_hadoop_path

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = "cupel-sources.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the sources and distribute them to executors via shared storage, once per application.

    This is a no-op if the package was already submitted as an archive.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    file_system, path = resolve_hadoop_path(
        spark, f"{make_unique_path(spark, 'code')}/{_ARCHIVE_NAME}"
    )
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(file_system.makeQualified(path).toUri().toString())
