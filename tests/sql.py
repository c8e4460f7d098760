"""Helpers for running the reference SQL definitions in DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from shelfscope.plans.definitions import sql_definition
from tests.support import assert_same_rows

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def _connect(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `dataset_dir`."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(dataset_dir: str, query_name: str) -> pd.DataFrame:
    with _connect(dataset_dir) as connection:
        result = connection.sql(sql_definition(query_name))
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def assert_matches_sql(actual_df: DataFrame, dataset_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for `sql`."""
    with _connect(dataset_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())
