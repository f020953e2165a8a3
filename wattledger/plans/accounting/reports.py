"""Reports on the accounting entries that the import posts.

`contracts` come from `operators.contracts.drop_footer`, or from `number_contracts` when building orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when, zeroifnull

from wattledger.functions import allocation, terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.faults import allocation_review_checks
from wattledger.functions.text import matching_names
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import ROW_KEY, drop_footer
from wattledger.operators.deliveries import (
    explode_version_pairs,
    with_adjacent_versions,
)
from wattledger.operators.lines import (
    with_allocation_inputs,
    build_allocation_entries,
    note_line_columns,
    product_line_columns,
)
from wattledger.operators.ordered import sum_before, with_block_window
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize

HALF_CENT = 0.005


def split_allocation(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Return one or two analytic entries per contract."""
    analytic_key = allocation.analytic_key("account_id").alias("analytic_key")
    entries = build_allocation_entries(contracts, book)
    return entries.select(
        *ROW_KEY, "entry_no", "account_id", analytic_key, "pct", "allocated"
    )


def product_lines(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Build each contract's billable line, including the client even where the import would suppress it."""
    columns = (column.alias(name) for name, column in product_line_columns().items())
    return with_allocation_inputs(contracts, book).select(*ROW_KEY, *columns)


def note_lines(contracts: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Build each contract's note line."""
    columns = (column.alias(name) for name, column in note_line_columns(rules).items())
    return contracts.select("*", terms.mwh()).select(*ROW_KEY, *columns)


def sales_orders(contracts: DataFrame) -> DataFrame:
    """Return the orders that the import creates: one per run of consecutive contracts with the same client.

    Contracts before an export's first client form order 0. Runs are pre-aggregated within each row
    block, so only the partial aggregates have to be numbered across the export.
    """
    is_order_start = col("shown_client") != ""
    block_window = Window.partitionBy("source_id", "row_block").orderBy("row_no")
    partial_orders = (
        contracts.select(*ROW_KEY, "row_block", terms.shown_client(), terms.amount())
        .withColumn("piece", F.sum(is_order_start.cast("int")).over(block_window))
        .groupBy("source_id", "row_block", "piece")
        .agg(
            F.max("shown_client").alias("shown_client"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            count("*").alias("contract_count"),
            F.sum("amount").alias("total"),
        )
    )
    numbered = with_block_window(
        materialize(partial_orders),
        ["source_id"],
        "row_block",
        ["first_row_no"],
        {"opened": sum_before(is_order_start.cast("int"))},
    )
    return numbered.groupBy(
        "source_id", (col("opened") + is_order_start.cast("int")).alias("order_no")
    ).agg(
        F.max("shown_client").alias("client"),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last_row_no").alias("last_row_no"),
        F.sum("contract_count").alias("contract_count"),
        F.sum("total").alias("total"),
    )


def allocation_exceptions(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Return allocations that need an accountant's review before posting, one row per contract and `reason`."""
    reason = explode(matching_names(allocation_review_checks(book.rules))).alias(
        "reason"
    )
    return with_allocation_inputs(contracts, book).select(
        *ROW_KEY, reason, terms.amount(), allocation.total_pct()
    )


def correcting_entries(
    rows: DataFrame, exports: DataFrame, book: AccountBook
) -> DataFrame:
    """Compute the correcting entries for exports that replace an already posted version.

    Returns one row per corrected export and analytic key whose allocated commission changes by at least half a cent.
    """
    entries = build_allocation_entries(
        drop_footer(rows, book.rules, with_adjacent_versions(exports)), book
    )

    def sum_allocated(version_col: str) -> Column:
        return zeroifnull(
            F.sum(when(col("source_id") == col(version_col), col("allocated")))
        )

    return (
        explode_version_pairs(entries)
        .groupBy(
            "newer",
            "older",
            allocation.analytic_key("account_id").alias("analytic_key"),
        )
        .agg(
            sum_allocated("older").alias("posted"),
            sum_allocated("newer").alias("corrected"),
        )
        .withColumnsRenamed({"newer": "source_id", "older": "previous_id"})
        .withColumn("correction", col("corrected") - col("posted"))
        .filter(F.abs(F.round("correction", 6)) >= HALF_CENT)
    )


def changed_allocations(
    contracts: DataFrame, old_book: AccountBook, new_book: AccountBook
) -> DataFrame:
    """Return contracts whose allocation differs between two charts of accounts, with both allocations."""
    allocation_json = allocation.allocation_json()
    old_allocations = with_allocation_inputs(contracts, old_book).withColumn(
        "old_allocation", allocation_json
    )
    return (
        new_book.with_codes(old_allocations)
        .select(
            *ROW_KEY,
            with_optimizer_barrier(
                "old_allocation", allocation_json.alias("new_allocation")
            ),
            terms.amount()
        )
        .filter(col("old_allocation") != col("new_allocation"))
    )
