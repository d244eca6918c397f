"""Check that every plan with a SQL equivalent matches DuckDB's result for that query."""

import duckdb
import pytest

from servocast.operators import execution
from servocast.plans.listing import all_plans
from servocast.plans.sql import duckdb_sql, list_sql_plans
from servocast.sources.catalog import SCHEMAS, table_path
from tests.support.compare import assert_same_rows


def assert_plan_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(duckdb_sql(name)).to_arrow_table()
    assert_same_rows(all_plans()[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_plans() if not name.startswith("stream_")]
)
def test_batch_plan_matches_sql(spark, any_data_dir, name):
    assert_plan_matches_sql(spark, any_data_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_plans() if name.startswith("stream_")]
)
def test_streaming_plan_matches_sql(spark, data_dir, name):
    assert_plan_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "window_time_gaps",
        "breach_channels",
        "zero_fill_effect",
        "redelivered_log_files",
    ],
)
def test_plan_matches_sql_with_broadcast_disabled(spark, data_dir, name, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    assert_plan_matches_sql(spark, data_dir, name)
