"""Per-key sequence operators that avoid sorting a key's full history in one task.

Rows are first processed in hourly buckets, and only per-hour summaries are combined across buckets.
The rows per key in that step are therefore bounded by the time range, not the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import HOUR, period_index

# Step indexes stay below 2**30 for steps of five minutes or longer.
_TOP_LEVEL = 30


def with_previous_row(
    df: DataFrame, key_col: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and ``columns`` from the key's preceding row.

    The struct is null for each key's first row. Timestamps must be unique within a key.
    """
    row_struct = F.struct(time_col, *columns)
    hour_window = Window.partitionBy(key_col, period_index(time_col, HOUR)).orderBy(
        time_col
    )
    lagged_df = df.withColumns(
        {
            "previous": F.lag(row_struct).over(hour_window),
            "_closes": F.lead(time_col).over(hour_window).isNull(),
        }
    ).withColumn("_opens", F.col("previous").isNull())
    first_in_hour_df = (
        lagged_df.filter(F.col("_opens") | F.col("_closes"))
        .withColumn(
            "previous",
            F.lag(row_struct).over(Window.partitionBy(key_col).orderBy(time_col)),
        )
        .filter("_opens")
    )
    return (
        lagged_df.filter(~F.col("_opens"))
        .unionByName(first_in_hour_df)
        .drop("_opens", "_closes")
    )


def _extend_streak(acc: Column, hour: Column) -> Column:
    merged_length = acc["open"] + hour["head"]
    return F.struct(
        F.when(hour["breaks"] == 0, merged_length)
        .otherwise(hour["tail"])
        .alias("open"),
        F.greatest(acc["best"], hour["best"], merged_length).alias("best"),
    )


def compute_longest_streak(
    df: DataFrame, key_col: str, time_col: str, condition: Column
) -> DataFrame:
    """Compute each key's ``longest_streak`` of consecutive rows matching ``condition``, or 0."""
    is_match = F.coalesce(condition, F.lit(False)).alias("hit")
    flagged_df = df.select(
        key_col, time_col, is_match, period_index(time_col, HOUR).alias("hour")
    )
    cumulative_misses = F.count_if(~F.col("hit")).over(
        Window.partitionBy(key_col, "hour").orderBy(time_col)
    )
    runs_df = (
        flagged_df.withColumn("run", cumulative_misses)
        .groupBy(key_col, "hour", "run")
        .agg(F.count_if("hit").alias("length"))
    )
    hourly_df = runs_df.groupBy(key_col, "hour").agg(
        F.max("run").alias("breaks"),
        F.max(F.when(F.col("run") == 0, F.col("length")).otherwise(0)).alias("head"),
        F.max_by("length", "run").alias("tail"),
        F.max("length").alias("best"),
    )
    sorted_hours = F.sort_array(
        F.collect_list(F.struct("hour", "breaks", "head", "tail", "best"))
    )
    zero = F.lit(0).cast("long")
    streak = F.aggregate(
        sorted_hours, F.struct(zero.alias("open"), zero.alias("best")), _extend_streak
    )
    return hourly_df.groupBy(key_col).agg(streak["best"].alias("longest_streak"))


def _block(level: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), number.alias("number"))


def _block_number(step: Column, level: Column) -> Column:
    return F.call_function("shiftright", step, level)


def blocks_covering(start: Column, end: Column) -> Column:
    """Decompose ``[start, end)`` into dyadic intervals: aligned blocks of 1, 2, 4... steps.

    A null ``end`` is unbounded. Any range needs at most two blocks of each size, and a step is in
    the range if and only if one of them is in ``blocks_containing(step)``. This turns a range join
    into an equi-join where both sides can be pre-aggregated.
    """
    end = F.coalesce(end, F.lit(2**_TOP_LEVEL))

    def get_boundary_blocks(level: Column) -> Column:
        first = -_block_number(-start, level)
        stop = _block_number(end, level)
        return F.array(
            F.when((first < stop) & (first % 2 != 0), _block(level, first)),
            F.when((first < stop) & (stop % 2 != 0), _block(level, stop - 1)),
        )

    levels = F.sequence(F.lit(0), F.ceil(F.log2(end - start)).cast("int"))
    return F.array_compact(F.flatten(F.transform(levels, get_boundary_blocks)))


def blocks_containing(step: Column) -> Column:
    """Return the aligned block containing ``step`` at each level."""
    levels = F.sequence(F.lit(0), F.lit(_TOP_LEVEL))
    return F.transform(levels, lambda level: _block(level, _block_number(step, level)))
