"""Check that every query with a .sql statement matches DuckDB's result on both sample and edge-case tables."""

from concurrent.futures import Future

import pytest
from pyspark.sql.functions import regexp_extract

from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    large_data_paths,
    running_ahead,
    to_sorted_tuples,
)
from tests.samples import write_tables
from wattledger import ImportRules
from wattledger.catalog import find_queries
from wattledger.crosscheck import get_sql_path, build_query_sql
from wattledger.plans.cleaning.reports import formatted_dates
from wattledger.sources.tables import read_table

QUERIES = {
    name: query
    for name, query in find_queries().items()
    if get_sql_path(query).exists()
}
GRID_BASED_QUERIES = {"order_import_grids", "default_columns"}


def selected_query_names(request) -> list[str]:
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]


@pytest.fixture(scope="class")
def on_awkward_tables(request, spark, awkward_dir):
    with large_data_paths(), running_ahead(
        spark, awkward_dir, selected_query_names(request)
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, data_dir):
    with running_ahead(spark, data_dir, selected_query_names(request)) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, tmp_path_factory):
    with running_ahead(
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), {}),
        selected_query_names(request),
    ) as futures:
        yield futures


def assert_matches_sql(name: str, future: Future, input_dir: str) -> None:
    statement = build_query_sql(
        QUERIES[name],
        rows="bound_rows" if name in GRID_BASED_QUERIES else "contract_rows",
    )
    expected = connect_duckdb(input_dir).sql(statement).to_arrow_table()
    assert expected.num_rows > 0, "the tables give this query nothing to find"
    assert_same_rows(future.result(), expected)


class TestAwkwardTablesAsIfLarge:
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, name, on_awkward_tables, awkward_dir):
        assert_matches_sql(name, on_awkward_tables[name], awkward_dir)


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, name, on_sample_tables, data_dir):
        assert_matches_sql(name, on_sample_tables[name], data_dir)


def test_free_dates_option_changes_only_date_columns(spark, data_dir):
    lines_df = find_queries()["order_import_free_dates"](spark, data_dir)
    date_note_cols = ["signed_note", "start_note", "end_note"]
    strict_lines = (
        connect_duckdb(data_dir)
        .sql(build_query_sql(QUERIES["order_import"], rows="manual_rows"))
        .to_arrow_table()
    )
    assert_same_rows(
        lines_df.drop(*date_note_cols).toArrow(),
        strict_lines.drop_columns(date_note_cols),
    )

    date_exprs = (
        regexp_extract(col_name, r"(?s) : (.*)", 1) for col_name in date_note_cols
    )
    actual_dates = set(
        to_sorted_tuples(
            lines_df.filter("line_no = 1").select("source_id", "row_no", *date_exprs)
        )
    )
    assert actual_dates < set(
        to_sorted_tuples(
            formatted_dates(
                read_table(spark, data_dir, "manual_rows"), ImportRules(free_dates=True)
            )
        )
    )


class TestEmptyTables:
    """Cover queries that inspect their input before building a plan and could therefore fail on empty tables."""

    @pytest.mark.parametrize(
        "name",
        [
            *(
                "deal_register_merge",
                "stream_delivery_match",
                "customer_groups",
                "similar_customers",
            ),
            *("correction_sheets", "repair_contracts", "commission_bridge"),
        ],
    )
    def test_gives_no_rows(self, name, on_empty_tables):
        assert on_empty_tables[name].result().num_rows == 0
