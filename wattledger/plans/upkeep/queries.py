"""Entry points that run the chart of accounts maintenance reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.upkeep import reports


def chart_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manually maintained chart to one account per plan and label, reporting conflicts."""
    return Ledger(spark, data_dir).index()


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every deal type, product, introducer and seller to its account, applying aliases."""
    ledger = Ledger(spark, data_dir)
    return reports.label_accounts(ledger.table("contract_rows"), ledger.book())


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels missing from the chart, with the affected contract count and commission."""
    ledger = Ledger(spark, data_dir)
    return reports.unmatched_labels(ledger.contracts(), ledger.book())


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest chart label as the alias target for each misspelled label."""
    return reports.suggest_aliases(
        unmatched_labels(spark, data_dir), Ledger(spark, data_dir).index()
    )


def account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify chart rows as used by the import, unused or shadowed by a later row."""
    ledger = Ledger(spark, data_dir)
    return reports.account_usage(
        ledger.contracts(), ledger.table("chart_accounts"), ledger.book()
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alias as effective, unreachable, dangling or an identity mapping."""
    ledger = Ledger(spark, data_dir)
    return reports.alias_audit(
        ledger.contracts(), ledger.index(), ledger.table("label_aliases")
    )


def house_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspellings of the broker's name that cause in-house deals to be classified as external."""
    return reports.house_misspellings(Ledger(spark, data_dir).contracts())
