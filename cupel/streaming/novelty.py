"""Detect the first occurrence of each key over the full history of a stream.

``dropDuplicates`` would shuffle every row of a hot key to one task and keep whichever came first.
An aggregation combines duplicates map-side before the shuffle, and controls which one is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def detect_new_keys(stream: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires the update output mode.

    That mode emits every key that a batch updates. In a stream, ``current_timestamp`` is fixed per
    batch and unchanged on replay, so a key is new if and only if its min and max batch times match.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return grouped.agg(is_new, *aggs).filter("_is_new").drop("_is_new")


def with_new_key_markers(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Union the stream with the rows from ``detect_new_keys``, which have ``is_marker`` set.

    This reads the source twice, so the true row count is reported as the observed metric ``input``.
    """
    markers = detect_new_keys(stream, keys, *aggs).withColumn("is_marker", F.lit(True))
    input_rows = stream.observe("input", F.count("*").alias("rows")).withColumn(
        "is_marker", F.lit(False)
    )
    return input_rows.unionByName(markers, allowMissingColumns=True)
