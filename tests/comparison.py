"""Compare a Spark result with the result of an equivalent DuckDB SQL query."""

import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error does not change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    result: DataFrame,
    statement: str,
    data_dir: str,
    ignored_columns: Collection[str] = (),
) -> None:
    """Assert that columns, types and rows match, except ``ignored_columns``, which SQL cannot reproduce."""
    actual = result.drop(*ignored_columns).toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
