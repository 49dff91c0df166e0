"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or a lambda inside it uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Keys sort by id, nulls last. Identical texts with different ids get different keys, so they do
    not skew joins on the key.
    """
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def aggregate_by_key(df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to rows with a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The key is returned as an aggregate so that the join does not reuse the grouping's partitioning.
    """
    grouped = df.groupBy(F.col(key).alias("group"))
    return grouped.agg(F.max(key).alias(key), *aggregations).drop("group")


def find_frequency_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the lowest cutoff >= 0 that ``count_col`` exceeds in at most ``max_rows`` rows.

    Only a histogram is collected. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    n_rows = 0
    for value, frequency in sorted(
        df.groupBy(count_col).agg(F.count("*")).collect(), reverse=True
    ):
        n_rows += frequency
        if n_rows > max_rows:
            return value
    return 0
