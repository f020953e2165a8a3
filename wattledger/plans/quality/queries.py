"""Data quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.quality import reports
from wattledger.sources.tables import read_table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each export's output line count and its input row counts by outcome."""
    ledger = Ledger(spark, data_dir)
    return reports.run_summary(ledger.table("contract_rows"), ledger.deliveries())


def footer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find real contracts that footer removal drops, and filler rows that it retains."""
    return reports.footer_losses(read_table(spark, data_dir, "contract_rows"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export's billed amount with the control total in its footer."""
    return reports.control_totals(read_table(spark, data_dir, "contract_rows"))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is blank or unparseable, per sending agency."""
    ledger = Ledger(spark, data_dir)
    return reports.field_quality(ledger.table("contract_rows"), ledger.deliveries())


def zeroed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commissions billed as 0 because they contain thousands separators, currency symbols or text."""
    return reports.zeroed_amounts(Ledger(spark, data_dir).contracts())


def term_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose dates and duration are inconsistent."""
    return reports.term_mismatches(Ledger(spark, data_dir).contracts())


def swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supply dates that were probably entered month first, so the import outputs the wrong date."""
    return reports.swapped_dates(Ledger(spark, data_dir).contracts())


def share_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that deviate from the introducer's usual share."""
    return reports.share_deviations(Ledger(spark, data_dir).contracts())


def commission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commissions that are outliers relative to the energy sold, e.g. from a misplaced decimal separator."""
    return reports.commission_outliers(Ledger(spark, data_dir).contracts())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header spellings in use, to detect renamed columns that the import ignores."""
    return reports.header_drift(read_table(spark, data_dir, "sheet_rows"))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that were uploaded more than once and would be imported twice."""
    return reports.duplicate_uploads(read_table(spark, data_dir, "export_files"))
