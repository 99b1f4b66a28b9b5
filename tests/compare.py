"""Result comparison helpers that ignore row order, time zone and floating-point error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value, decimals: int):
    if isinstance(value, (tuple, list)):
        return (1, tuple(_sort_key(item, decimals) for item in value))
    if value is None:
        return (0,)
    # The offset moves short decimal fractions away from rounding boundaries.
    return (1, round(value + 1e-7 / 3, decimals) if isinstance(value, float) else value)


def _sort_rows(rows):
    """Sort at low precision first, so float error in one column can't outweigh a real difference in a later one."""
    return sorted(rows, key=lambda row: (_sort_key(row, 5), _sort_key(row, 10)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting structs to tuples and timestamps to naive UTC."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(_normalize_value, selected_df.toArrow().to_pylist()))


def is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    actual, expected = collect_rows(df), _sort_rows(expected)
    differences = [pair for pair in zip(actual, expected) if not is_close(*pair)]
    assert (
        not differences
    ), f"{len(differences)} rows differ; the first as (actual, expected): {differences[0]}"
    assert len(actual) == len(expected)


def query(data_dir: str, sql: str):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _sort_rows(map(_normalize_value, query(data_dir, sql).to_pylist()))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, list(map(_normalize_value, expected.to_pylist())))
