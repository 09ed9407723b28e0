"""Test helpers for inspecting results and query plans, and comparing results with DuckDB queries."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: Path | str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    sql_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(result.collect(), run_sql(sql, data_dir))


def collect_by_key(df: DataFrame, *columns: str, key: str = "event_id") -> dict:
    """Map each row's `key` to its `columns` (a scalar for one column, else a tuple). Keys must be unique."""
    rows = df.selectExpr(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name) for name in values}
    try:
        for name, value in values.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def metres(a: Mapping[str, float], b: Mapping[str, float]) -> float:
    """Return the great-circle distance between two points in metres, computed from the chord length."""

    def to_unit_vector(point: Mapping[str, float]) -> tuple[float, float, float]:
        lon = math.radians(point["lon"])
        lat = math.radians(point["lat"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )
