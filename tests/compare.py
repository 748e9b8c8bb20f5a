"""Helpers for comparing a job's output with its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.dataset import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    assert tables[0].num_rows == tables[1].num_rows
    sort_fields = sorted(schemas[0], key=lambda field: pa.types.is_floating(field[1]))
    left, right = (
        t.sort_by([(name, "ascending") for name, _ in sort_fields]) for t in tables
    )
    for name, dtype in sort_fields:
        if pa.types.is_floating(dtype):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            values = left[name].to_numpy(), right[name].to_numpy()
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
        else:
            assert left[name].equals(right[name]), f"values differ in {name}"
