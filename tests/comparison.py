"""Test helpers for comparing a DataFrame with a SQL result or another DataFrame."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from boothlog.definitions import load_sql_definition
from boothlog.sources.tables import TABLE_SCHEMAS, table_path


def run_duckdb_sql(data_dir, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir, query_name: str) -> list[dict]:
    """Return the rows produced by a query's reference SQL."""
    return run_duckdb_sql(data_dir, load_sql_definition(query_name)).to_pylist()


def assert_matches_reference_sql(actual: DataFrame, data_dir, query_name: str) -> int:
    """Assert that the schema and rows match the reference SQL, ignoring row order.

    Returns the row count.
    """
    expected = run_duckdb_sql(data_dir, load_sql_definition(query_name))
    assert_same_table(actual.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    types = table.schema.types
    sort_indices = sorted(
        range(len(types)), key=lambda i: pa.types.is_floating(types[i])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
