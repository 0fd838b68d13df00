"""Helpers to compare Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                # Use a table, not a view: DuckDB relies on Parquet statistics, which exclude NaN.
                connection.execute(
                    f"CREATE TABLE {file.stem} AS FROM read_parquet('{file}')"
                )
        return pa.table(connection.sql(sql))


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC datetimes, sorted by the given columns."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | pa.Table | Iterable[Mapping]
) -> None:
    """Assert rows match in any order, including duplicates. Doubles must agree to nine digits."""
    actual = actual_df.toArrow()
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if not isinstance(expected, pa.Table):
        expected = pa.Table.from_pylist(list(expected), schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-8, err_msg=name)
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n     got {actual_row}\nexpected {expected_row}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = table.drop_columns(float_columns)
    for name in float_columns:
        keys = keys.append_column(name, table[name].cast(pa.float32(), safe=False))
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
