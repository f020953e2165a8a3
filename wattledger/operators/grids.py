"""Convert raw sheet grids (`source_id`, `row_no`, `cells`) to rows with named fields.

Each export is parsed using its own header row, so column order and extra columns do not matter.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    create_map,
    exists,
    first,
    get,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from wattledger.functions.columns import with_optimizer_barrier
from wattledger.layout import FIELDS, HEADER_FIELDS, REQUIRED_FIELDS
from wattledger.operators.contracts import ROW_KEY, join_exports
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize


def field_named(header: Column) -> Column:
    """Map a header to its field name by exact match, or to null if it is unknown."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(HEADER_FIELDS.items()))), header
    )


def skip_preamble(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Drop the report title and filter rows above the header."""
    return grid.filter(col("row_no") >= rules.header_row)


def get_header_rows(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Return the header cells of each export that has a header row."""
    return grid.filter(col("row_no") == rules.header_row).select("source_id", "cells")


def with_header_status(headers: DataFrame) -> DataFrame:
    """Validate header `cells`, adding `status`, `bad_fields` and `named` (the field name of each column)."""
    field_names = col("named")
    missing = array_except(lit(sorted(REQUIRED_FIELDS)), field_names)
    duplicates = F.filter(
        field_names, lambda field, index: array_position(field_names, field) <= index
    )
    error_columns = {
        "missing": missing,
        "doubled": sort_array(array_distinct(duplicates)),
    }
    no_header = col("cells").isNull() | ~exists("cells", lambda cell: cell.isNotNull())
    has_missing_fields = size("missing") > 0
    status = (
        when(no_header, "no_header")
        .when(has_missing_fields, "missing_columns")
        .when(size("doubled") > 0, "duplicate_columns")
        .otherwise("ok")
    )
    bad_fields = array_join(
        when(has_missing_fields, col("missing")).otherwise(col("doubled")), ","
    )
    return (
        headers.withColumn("named", transform("cells", field_named))
        .withColumns(error_columns)
        .withColumns(
            {"status": status, "bad_fields": when(no_header, "").otherwise(bad_fields)}
        )
        .drop(*error_columns)
    )


def check_grid_headers(
    grid: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `with_header_status` to every export, with or without a header row, in one pass over the grid."""
    header = when(col("row_no") == rules.header_row, col("cells")).alias("cells")
    candidates = grid.select("source_id", header).distinct()
    return with_header_status(
        candidates.groupBy("source_id").agg(
            first("cells", ignorenulls=True).alias("cells")
        )
    )


def validate_headers(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Return one `status` per export: 'no_header', 'missing_columns', 'duplicate_columns' or 'ok'."""
    return check_grid_headers(grid, rules).select("source_id", "status", "bad_fields")


def get_column_positions(headers: DataFrame) -> DataFrame:
    """Return each field's 1-based column position (0 if missing) for every header with status 'ok'."""
    valid = headers.filter(col("status") == "ok")
    return valid.select(
        "source_id",
        *(array_position("named", field).cast("int").alias(field) for field in FIELDS)
    )


def extract_cells(data_rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract cells into named columns using `positions`, which has one row of column positions per export."""
    field_names = [name for name in positions.columns if name != "source_id"]
    cells = (get("cells", col(name) - 1).alias(name) for name in field_names)
    return join_exports(data_rows, positions).select(
        *ROW_KEY, "row_block", with_optimizer_barrier(*cells)
    )


def bind_headers(
    grid: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Map the rows below each valid header to the 14 standard fields. Other columns and exports are dropped.

    Pass already validated and materialized `headers` to avoid an extra scan of the grid.
    """
    if headers is None:
        headers = materialize(with_header_status(get_header_rows(grid, rules)))
    return extract_cells(
        grid.filter(col("row_no") > rules.header_row), get_column_positions(headers)
    )
