"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from driftwatch.sources.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order.

    Doubles use a relative tolerance because summation order varies; zero must match exactly.
    """
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: row[name]
            for name in row
            if _values_differ(row[name], expected_row[name])
        }
        assert not mismatches, f"got {mismatches} for {expected_row}"


def rows_of(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_differ(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return not (math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b))
    return a != b
