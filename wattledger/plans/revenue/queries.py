"""Entry points that run the revenue reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.revenue import bridge, reports


def analytic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up allocated commission over the four analytic dimensions, with subtotals."""
    ledger = Ledger(spark, data_dir)
    return reports.analytic_rollup(ledger.contracts(), ledger.book())


def partner_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for each introducer, seller and residual account."""
    ledger = Ledger(spark, data_dir)
    return reports.partner_statements(ledger.contracts(), ledger.book())


def supplier_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly commission billed to each energy supplier, with a year-over-year comparison."""
    return reports.supplier_billing(Ledger(spark, data_dir).numbered_contracts())


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by signed commission in each quarter."""
    return reports.top_sellers(Ledger(spark, data_dir).contracts())


def commission_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accrued commission and active contract counts by supply month and product."""
    return reports.commission_accrual(Ledger(spark, data_dir).contracts())


def commission_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly changes in annual recurring commission into new, reactivation, expansion, contraction and churn."""
    return bridge.commission_bridge(Ledger(spark, data_dir).contracts())


def approx_portfolio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meter and customer counts for each introducer."""
    return reports.portfolio_counts(Ledger(spark, data_dir).contracts())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of commission for each product and deal type."""
    return reports.amount_quantiles(Ledger(spark, data_dir).contracts())
