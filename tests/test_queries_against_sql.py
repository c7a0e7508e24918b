"""Test that each query with a reference SQL implementation returns the same results as that SQL."""

import pytest

from fairsketch.queries import (
    audits,
    audits_sql,
    frequencies,
    frequencies_sql,
    point_data,
    point_data_sql,
    sketches,
    sketches_sql,
    streams,
    streams_sql,
    whole_jobs,
    whole_jobs_sql,
)
from tests.comparing import assert_same_rows, run_sql

QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in (
        (point_data, point_data_sql),
        (audits, audits_sql),
        (frequencies, frequencies_sql),
        (sketches, sketches_sql),
        (streams, streams_sql),
        (whole_jobs, whole_jobs_sql),
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(rows, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert list(rows[0].asDict()) == columns
    assert_same_rows(rows, expected)
