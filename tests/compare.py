"""Helpers for comparing a job's result with a reference DuckDB query over the same archive."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewatch.definitions import load_job_sql, with_shared_relations
from tapewatch.sources.archive import SCHEMAS


def run_statement(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_archive(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the archive's tables and the shared relations, and return its rows."""
    return as_tuples(run_statement(data_dir, with_shared_relations(query)))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    return sorted(
        as_tuples(df.select(*columns or df.columns).toArrow()), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (type(value).__name__, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating only floating-point error from summation order."""
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"got {row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_reference_sql(
    df: DataFrame, job_name: str, data_dir: str, any_column_order: bool = False
) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    expected = run_statement(data_dir, load_job_sql(job_name))
    if "record_value" not in expected.column_names:
        df = df.drop("record_value")
    if any_column_order:
        df = df.select(*sorted(df.columns, key=expected.column_names.index))
    actual = df.toArrow()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, wanted {expected_schema}"
    assert_same_rows(as_tuples(actual), as_tuples(expected))
    return expected.num_rows
