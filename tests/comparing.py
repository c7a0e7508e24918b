"""Helpers for running SQL on a folder of tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fairsketch.queries import streams, streams_sql


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query with each table in ``folder`` as a view; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_streams_match_sql(spark, folder: str, query_names: Sequence[str]) -> None:
    """Assert that the named streaming queries match their reference SQL.

    The queries run concurrently, since each uses only about one core.
    """

    def check_query(name: str) -> None:
        _, expected = run_sql(folder, getattr(streams_sql, name.upper()))
        try:
            assert_same_rows(getattr(streams, name)(spark, folder), expected)
        except AssertionError as error:
            raise AssertionError(f"{name}: {error}") from error

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_query, query_names))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
