"""Check that every query expressible in plain SQL matches its reference statement in DuckDB."""

import pytest

from clientela.queries import named_queries, sql
from tests.support import assert_same_rows, connect_duckdb, run_ahead, tuples

QUERIES = named_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name, dataset):
        df = QUERIES[name](spark, data_dirs[dataset])
        return df.columns, tuples(df)

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(name, data, results, data_dirs):
    expected = connect_duckdb(data_dirs[data]).sql(sql.build_statement(name))
    columns, rows = results[name, data].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows or data != "awkward", "the awkward rows should exercise every query"
