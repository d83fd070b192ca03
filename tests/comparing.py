"""Helpers for running DuckDB SQL and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    sort_fields = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (left, right)
    )
    for field in sort_fields:
        actual_values = left[field.name]
        expected_values = right[field.name]
        if pa.types.is_floating(field.type):
            tolerance = 1e-6 if field.type == pa.float32() else 1e-12
            assert actual_values.is_null().equals(
                expected_values.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                tolerance,
                1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_values.equals(
                expected_values
            ), f"values differ in {field.name}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
