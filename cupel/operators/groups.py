"""Per-group operations that stay parallel on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]

_IDS_PER_SALT_BUCKET = 1024
_NUM_SALT_BUCKETS = 16384


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int | None
) -> DataFrame:
    """Return the top ``n`` rows per group (all if ``n`` is None), with a 1-based ``position``.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, so even a hot
    key shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn("position", position)
    return ranked_df if n is None else ranked_df.filter(F.col("position") <= n)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Keep the first row per key. A total ordering makes this deterministic across task retries."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_copy", row_number).filter(F.col("_copy") == 1).drop("_copy")


def add_row_numbers(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort a small DataFrame in a single partition and add a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.withColumn("position", position).orderBy("position")


def get_top_n(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``, avoiding a full sort."""
    return add_row_numbers(df.orderBy(*order_by).limit(n), order_by)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id: str, *aggs: Column, min_rows: int = 1
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join instead of a window.

    A window or plain join shuffles an entire group to one task. Here rows are salted by ranges of
    the integer ``row_id``, and a group's aggregates are replicated only to the salt buckets it
    occupies: one or two for a typical key, thousands for a hot key. Groups with a null key or fewer
    than ``min_rows`` rows get nulls.
    """
    id_range_index = F.floor(F.col(row_id) / _IDS_PER_SALT_BUCKET)
    salted_df = df.withColumn(
        "_slice", F.pmod(id_range_index, F.lit(_NUM_SALT_BUCKETS))
    )
    salted_aggs_df = (
        salted_df.groupBy(*keys)
        .agg(
            *aggs, F.count("*").alias("_rows"), F.collect_set("_slice").alias("_slices")
        )
        .filter(F.col("_rows") >= min_rows)
        .withColumn("_slice", F.explode("_slices"))
        .drop("_rows", "_slices")
    )
    return salted_df.join(salted_aggs_df, [*keys, "_slice"], "left").drop("_slice")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(f"mine.{key}").eqNullSafe(F.col(f"theirs.{key}")) for key in keys
    ]
    return left.alias("mine").join(
        right.select(*keys).alias("theirs"), join_conditions, how
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with at least one key match in ``right``. Nulls compare equal."""
    return _null_safe_join(left, right.select(*keys).distinct(), keys, "semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no key match in ``right``. Nulls compare equal."""
    return _null_safe_join(left, right, keys, "anti")
