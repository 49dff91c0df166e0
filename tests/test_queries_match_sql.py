"""Check each query that has a SQL equivalent against it on sample, edge-case and empty tables."""

import pytest

from cupel.cli import get_available_queries
from cupel.queries import (
    market_sql,
    monitoring_sql,
    quality_sql,
    serving_sql,
    streams_sql,
    transactions_sql,
)
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql

QUERIES = get_available_queries()
SQL_MODULES = (
    market_sql,
    monitoring_sql,
    quality_sql,
    serving_sql,
    streams_sql,
    transactions_sql,
)
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Processing timestamps, file statistics and free text are covered by each module's own tests.
IGNORED_COLUMNS = {
    "silver_transactions": ["_ingested_at", "_processed_at"],
    "publish_gold": ["file_count", "total_bytes"],
    "serving_load_daily": ["loaded_at"],
    "serving_load_users": ["updated_at"],
    "market_bronze": ["_ingested_at"],
    "market_bronze_profile": ["size_kb"],
    "market_mood": ["mood_detail", "vol_warning"],
    "publish_events": ["message"],
    "incremental_market_run": ["document"],
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    row_count = 0 if request.param == "empty" else None
    return write_tables(spark, tmp_path_factory.mktemp(request.param), rows=row_count)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, SQL_STATEMENTS[name], data_dir, IGNORED_COLUMNS.get(name, ())
    )
