"""Test helpers for running queries and comparing their results against DuckDB."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wattledger.catalog import find_queries
from wattledger.operators import contracts, lookups, set_similarity
from wattledger.sources.stored import UpsertTable, AppendOnlyTable
from wattledger.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@contextmanager
def running_ahead(
    spark: SparkSession, data_dir: str, names: list[str]
) -> Iterator[dict[str, Future]]:
    """Collect queries as Arrow tables concurrently, since a single query on small tables leaves most cores idle."""
    queries = find_queries()
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def large_data_paths() -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(lookups, "SALTS", 3)
        patch.setattr(contracts, "ROW_BLOCK_BITS", 1)
        patch.setattr(set_similarity, "TILE_ROWS", 2)
        yield


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        # Use a tolerance because floating-point sums depend on summation order.
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return type(ours) is type(theirs) and ours == theirs


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def read_rows_and_check_readers(
    table: UpsertTable | AppendOnlyTable, *columns: str
) -> list[tuple]:
    """Return the table's rows as sorted tuples, asserting that the plain Spark and PyArrow Parquet readers agree."""
    table_df = table.read()
    path = table.folder.uri.removeprefix("file:")
    parquet_df = table.spark.read.parquet(path).select(*table_df.columns)
    assert_same_rows(
        parquet_df.toArrow(), pq.read_table(path, columns=table_df.columns)
    )
    assert (rows := to_sorted_tuples(table_df, *columns)) == to_sorted_tuples(
        parquet_df, *columns
    )
    return rows
