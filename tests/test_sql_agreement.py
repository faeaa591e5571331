"""Check that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from tests.support.frames import row_multiset, connect_duckdb, running, write_tables
from tests.support.odd_tables import make_edge_case_tables
from tillhouse.queries import sql


@pytest.fixture(scope="module", params=["odd", "sample"])
def tables(request, spark, samples, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(samples / "sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with running(spark, tables, sorted(selected_queries)) as results:
        yield results


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(result_of, tables, name):
    result_df = result_of(name)
    expected = connect_duckdb(tables).sql(sql.build_statement(name))

    assert result_df.columns == expected.columns
    assert (
        row_multiset(result_df) == row_multiset(expected.fetchall()) != row_multiset([])
    )
