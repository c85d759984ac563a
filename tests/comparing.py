"""Helpers for comparing Spark results against DuckDB reference queries and inspecting plans."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenurebook.plans.definitions import TERMS_FILE
from tenurebook.sources.schemas import SOURCE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_shared_relations(data_dir: str, query: str) -> pa.Table:
    """Run a query against the CTEs shared by the report definitions."""
    return run_sql(
        data_dir, f"{TERMS_FILE.read_text(encoding='utf-8')} SELECT * FROM ({query})"
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the table's rows as tuples."""
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, in any row order. Floats may differ by 1e-9."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if is_float[name]:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"column {name} differs"


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()
