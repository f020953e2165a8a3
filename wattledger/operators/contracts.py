"""Extract contracts from the rows below an export's header.

Row order determines which rows are footer and where a sales order starts. Every row therefore
carries `source_id` (the export ID, of any type) and `row_no` (the sheet row number, unique per export).
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    isnull,
    lit,
    log,
    row_number,
    shiftright,
    when,
    width_bucket,
    zeroifnull,
)

from wattledger.errors import MissingColumnsError
from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import is_filled, trimmed
from wattledger.layout import CONTENT_FIELDS, FIELDS, REQUIRED_FIELDS
from wattledger.operators.lookups import Lookup, broadcast_or_salted_join
from wattledger.operators.ordered import (
    last_before,
    group_aggregate,
    sum_before,
    with_block_window,
)
from wattledger.rules import DEFAULT_RULES, ImportRules

# An export is processed in blocks of 2 ** ROW_BLOCK_BITS consecutive rows.
ROW_BLOCK_BITS = 12
ROW_KEY = ["source_id", "row_no"]
# Approximate number of ID ranges in the pushdown filter for a batch of exports.
ID_RANGES = 32


def require_columns(
    df: DataFrame, required: Sequence[str], table_label: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing the missing required columns."""
    existing_columns = set(df.columns)
    if missing_columns := [name for name in required if name not in existing_columns]:
        raise MissingColumnsError(table_label, missing_columns)
    return df


def select_standard_fields(rows: DataFrame) -> DataFrame:
    """Select the row key and the 14 standard fields as strings. Missing optional fields are null."""
    dtypes = dict(
        require_columns(rows, [*ROW_KEY, *REQUIRED_FIELDS], "The export table").dtypes
    )
    fields_to_cast = (field for field in FIELDS if dtypes.get(field) != "string")
    casts = {
        field: (col(field) if field in dtypes else lit(None)).cast("string")
        for field in fields_to_cast
    }
    return rows.withColumns(casts).select(*ROW_KEY, *FIELDS)


def trim_fields(rows: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Trim the given fields, replacing nulls with empty strings."""
    return rows.withColumns({field: trimmed(field) for field in fields})


def has_content() -> Column:
    """Return whether any content field (party, product, meter or amount) is non-blank."""
    return reduce(operator.or_, map(is_filled, CONTENT_FIELDS))


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop spacer rows, whose content fields are all blank."""
    return rows.filter(has_content())


def row_block() -> Column:
    """Return the row's block index within its export."""
    return shiftright("row_no", ROW_BLOCK_BITS)


def with_row_block(rows: DataFrame) -> DataFrame:
    """Add `row_block` only if it is missing, so that successive steps reuse the same partitioning."""
    return (
        rows
        if "row_block" in rows.columns
        else rows.withColumn("row_block", row_block())
    )


def join_exports(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Inner-join a narrow table with one row per export. Scales to any number or size of exports."""
    return broadcast_or_salted_join(
        with_row_block(rows), exports, ["source_id"], "row_block"
    )


def scan_filter(exports: DataFrame) -> Column:
    """Build a pushdown predicate that matches the given exports' rows, with few false positives.

    Each cluster of IDs gets its own range, so one late export does not pull in all the IDs in between.
    Exports with a high `first_row_no` get separate ranges.
    """
    numeric_id = col("source_id").cast("string").try_cast("double")
    first_row_no = (
        col("first_row_no")
        if "first_row_no" in exports.columns
        else lit(None).cast("long")
    )
    min_id, max_id = exports.agg(
        zeroifnull(F.min(numeric_id)), zeroifnull(F.max(numeric_id))
    ).first()
    id_bucket = width_bucket(numeric_id, lit(min_id), lit(max_id), ID_RANGES)
    clusters = exports.groupBy(id_bucket, floor(log(16.0, first_row_no)))
    condition = lit(False)
    for *_, low, high, min_row in clusters.agg(
        F.min("source_id"), F.max("source_id"), F.min(first_row_no)
    ).collect():
        in_range = col("source_id").between(low, high)
        condition |= (
            in_range if min_row is None else in_range & (col("row_no") >= min_row)
        )
    return condition


def filter_by_exports(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Filter rows to the given exports and add the columns of `exports`, using predicate pushdown to skip files.

    If `exports` has a `first_row_no` column, earlier rows are also dropped.
    """
    joined = join_exports(rows.filter(scan_filter(exports)), exports)
    return (
        joined.filter(col("row_no") >= col("first_row_no"))
        if "first_row_no" in exports.columns
        else joined
    )


def _footer_size(filled_rows: Column, rules: ImportRules) -> Column:
    return (
        when(filled_rows >= rules.footer_rows, rules.footer_rows)
        .otherwise(0)
        .cast("long")
    )


def number_rows(
    rows: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Trim the non-blank rows and number them within each export.

    Adds `contract_no` (1-based), `contract_count` (rows with a higher number are footer) and
    `previous_client` (the last non-blank client before the row). If `exports` is given (one
    row per export), only those exports are kept and its columns are added.
    """
    windowed = with_block_window(
        trim_fields(with_row_block(drop_blank_rows(rows)), ["client"]),
        group=["source_id"],
        block="row_block",
        order=["row_no"],
        columns={
            "rows_before": sum_before(lit(1)),
            "filled_rows": group_aggregate(F.sum, lit(1)),
            "previous_client": last_before(when(col("client") != "", col("client"))),
        },
        attributes=exports,
    )
    row_count = col("filled_rows")
    numbering = {
        "contract_no": col("rows_before") + 1,
        "contract_count": row_count - _footer_size(row_count, rules),
    }
    trimmed_fields = {field: trimmed(field) for field in FIELDS if field != "client"}
    return windowed.withColumns({**trimmed_fields, **numbering}).drop(
        "rows_before", "filled_rows"
    )


def is_footer() -> Column:
    """Return whether a row from `number_rows` is in the footer, based on position regardless of content."""
    return col("contract_no") > col("contract_count")


def number_contracts(
    rows: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Apply `number_rows` and drop the footer. If numbering is not needed, `drop_footer` is cheaper."""
    return number_rows(rows, rules, exports).filter(~is_footer())


def drop_footer(
    rows: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Return the same contracts as `number_contracts`, omitting numbering and `previous_client` to avoid a sort.

    Each task emits only the last few row numbers per export. These determine the first footer row, which is
    joined back as a cutoff. Downstream filters and partial aggregations can then run in the scan stage.
    """
    non_blank = with_row_block(drop_blank_rows(rows))
    footer_size = rules.footer_rows
    from_end = row_number().over(
        Window.partitionBy("source_id").orderBy(desc("row_no"))
    )
    last_rows = non_blank.select(*ROW_KEY, from_end.alias("from_end")).filter(
        col("from_end") <= max(footer_size, 1)
    )
    footer_start = when(count("*") == footer_size, F.min("row_no")).alias("footer_from")
    cutoffs = last_rows.groupBy("source_id").agg(
        footer_start, F.max(row_block()).alias("last_block")
    )
    cutoffs = Lookup.stored(
        cutoffs if exports is None else cutoffs.join(exports, "source_id")
    )
    is_contract = isnull("footer_from") | (col("row_no") < col("footer_from"))
    with_cutoff = cutoffs.join_by_block(
        non_blank, ["source_id"], "row_block", "last_block"
    )
    return trim_fields(with_cutoff.filter(is_contract).drop("footer_from"))


def count_rows(rows: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Count `input_rows` per export, broken down into `blank_rows`, `footer_rows` and `contract_count`."""
    counts = rows.groupBy("source_id").agg(
        count("*").alias("input_rows"), count_if(has_content()).alias("filled")
    )
    non_blank_count = col("filled")
    footer_size = _footer_size(non_blank_count, rules)
    return counts.select(
        "source_id",
        "input_rows",
        (col("input_rows") - non_blank_count).alias("blank_rows"),
        footer_size.alias("footer_rows"),
        (non_blank_count - footer_size).alias("contract_count"),
    )


def select_with_deal_key(contracts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the deal key (`meter`, `start_date`) and `columns`, dropping rows where either key column is null."""
    return contracts.select(
        with_optimizer_barrier(terms.meter(), terms.start_date()), *columns
    ).dropna(subset=terms.DEAL_KEY)
