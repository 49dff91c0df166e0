"""Helpers for building small test corpora for the text operators. All texts here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ka lo mi ne su ra te vo chi bra dun fel gor hin jas pel qui wen é ñu".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İstanbul ΟΔΟΣ Straße e\u0301 ﬁ K \U0001f600 中文字 a\u00a0b\u2003c\u0085d\x1ce\x00f",
    "it's  I'LL don't\r\n\r\n  x   \n",
    "\ufeffmarked ▁ text </w> <|endoftext|>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score kept n_words fingerprint leaks gaps host path verdict count _copy".split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "ratings": {"doc_id": pa.int64(), "grade": pa.int64()},
    "labelled_urls": {"url": pa.string(), "blocked": pa.bool_()},
}


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words in which short words repeat often, as in natural language."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(words(rng, n_words))


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    fields = SCHEMAS[table_name]
    records = [dict(zip(fields, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_input_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the named input schema, coalesced to two partitions."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_input_df(spark, "documents", list(enumerate(texts)))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table to `folder` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_sample_rows(sample_dir: str, table_name: str) -> list[tuple]:
    """Read all rows of a sample table as tuples."""
    rows = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case texts, a duplicate row, a duplicate ID with new text and two null IDs."""
    edge_cases = [(1_000_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[1][0], "another text"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def sort_rows(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving duplicates and nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
