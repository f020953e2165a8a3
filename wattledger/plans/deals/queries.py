"""Deal queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.deals import reports

RENEWAL_CAMPAIGN_START = date(2026, 1, 1)


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals billed more than once even after corrected exports have replaced their earlier versions."""
    ledger = Ledger(spark, data_dir)
    return reports.double_billing(ledger.table("contract_rows"), ledger.deliveries())


def overlapping_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supply periods that begin while the same meter is still under contract."""
    return reports.overlapping_deals(Ledger(spark, data_dir).contracts())


def supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps between each meter's contracts."""
    return reports.supply_gaps(Ledger(spark, data_dir).contracts())


def renewals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose latest contract expires in the year of the renewal campaign."""
    return reports.renewals_due(
        Ledger(spark, data_dir).contracts(), RENEWAL_CAMPAIGN_START
    )


def supplier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supplier retention and switching between each meter's consecutive deals."""
    return reports.supplier_switches(Ledger(spark, data_dir).numbered_contracts())


def deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each deal's commission terms."""
    ledger = Ledger(spark, data_dir)
    return reports.deal_history(ledger.table("contract_rows"), ledger.deliveries())


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals that each corrected export added, removed or changed."""
    ledger = Ledger(spark, data_dir)
    return reports.export_changes(ledger.table("contract_rows"), ledger.deliveries())


def near_duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that contain nearly the same deals, regardless of file name."""
    return reports.near_duplicate_exports(Ledger(spark, data_dir).contracts())
