"""Helpers for running reference SQL on an extract in DuckDB and comparing the results with Spark's."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.plans import sql


@cache
def connect(extract: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for table_path in Path(extract).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_reference_sql(name: str, extract: str) -> pa.Table:
    """Run the reference SQL for a job or shared step and return the result as an Arrow table."""
    return connect(extract).sql(sql.statement(name)).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that types and rows match on the columns of ``expected``, ignoring row order."""
    actual_table = (
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    ).select(expected.column_names)
    assert actual_table.schema.types == expected.schema.types
    actual_rows = _rows(actual_table)
    expected_rows = _rows(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*[column.to_pylist() for column in table.columns]))
