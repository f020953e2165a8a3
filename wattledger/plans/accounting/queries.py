"""Accounting queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions import terms
from wattledger.ledger import Ledger
from wattledger.operators.accounts import AccountBook, with_partner_as_of
from wattledger.operators.chart import apply_edits, build_index_history
from wattledger.operators.contracts import ROW_KEY
from wattledger.operators.lines import to_import_layout, order_lines
from wattledger.plans.accounting import reports


def business_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract as internal or external, and report whether the residual account receives a share."""
    ledger = Ledger(spark, data_dir)
    return (
        ledger.book()
        .with_business_unit(ledger.contracts())
        .select(*ROW_KEY, "is_internal", "bu_id", "residual_id")
    )


def analytic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each contract's business unit, deal type, product, partner and residual account."""
    ledger = Ledger(spark, data_dir)
    coded = ledger.book().with_codes(ledger.contracts())
    return coded.select(
        *ROW_KEY,
        "bu_id",
        "type_id",
        "product_id",
        "partner_id",
        "residual_id",
        "partner_from"
    )


def split_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each commission between the partner's account and the residual account."""
    ledger = Ledger(spark, data_dir)
    return reports.split_allocation(ledger.contracts(), ledger.book())


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's billable line, with its commission allocation as JSON."""
    ledger = Ledger(spark, data_dir)
    return reports.product_lines(ledger.contracts(), ledger.book())


def note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's note line, with seven labelled fields."""
    return reports.note_lines(Ledger(spark, data_dir).contracts())


def suppress_repeated_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each contract's client only where it changes within the export."""
    return (
        Ledger(spark, data_dir)
        .numbered_contracts()
        .select(*ROW_KEY, "client", terms.shown_client())
    )


def project_import_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the accounting system's 13-column schema, for loaders that cannot read workbooks."""
    ledger = Ledger(spark, data_dir)
    return to_import_layout(order_lines(ledger.numbered_contracts(), ledger.book()))


def sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales orders that the import will create, with their totals."""
    return reports.sales_orders(Ledger(spark, data_dir).numbered_contracts())


def allocation_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commission allocations that need review before posting."""
    ledger = Ledger(spark, data_dir)
    return reports.allocation_exceptions(ledger.contracts(), ledger.book())


def correcting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts to post per analytic key when a corrected export replaces its previous version."""
    ledger = Ledger(spark, data_dir)
    return reports.correcting_entries(
        ledger.table("contract_rows"), ledger.deliveries(), ledger.book()
    )


def chart_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that must be reposted after edits to the chart of accounts."""
    ledger = Ledger(spark, data_dir)
    edited_book = AccountBook(
        apply_edits(ledger.index(), ledger.table("chart_edits")),
        ledger.table("label_aliases"),
    )
    return reports.changed_allocations(ledger.contracts(), ledger.book(), edited_book)


def partner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged contract's partner using the chart of accounts as of its export's receipt time."""
    ledger = Ledger(spark, data_dir)
    history = build_index_history(ledger.index(), ledger.table("chart_edits"))
    contracts = ledger.contracts(ledger.deliveries())
    resolved = with_partner_as_of(
        contracts, "received_at", history, ledger.table("label_aliases")
    )
    return resolved.select(*ROW_KEY, "received_at", "partner_id", "partner_from")
