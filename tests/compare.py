"""Comparing a query's rows with those of its DuckDB SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return database.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows in an order that small differences between doubles do not disturb."""
    by_exactness = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in by_exactness])
    return list(zip(*(column.to_pylist() for column in ordered.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> int:
    """Check column names, types and rows; returns the number of rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for found, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows
