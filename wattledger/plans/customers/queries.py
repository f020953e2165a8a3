"""Customer queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.customers import reports


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer names that share meters, across typos, name changes and acquisitions."""
    return reports.customer_groups(Ledger(spark, data_dir).contracts())


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names that differ by a typo."""
    return reports.similar_customers(Ledger(spark, data_dir).contracts())


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key accounts: customers with at least 0.2 percent of all contracts."""
    return reports.frequent_customers(Ledger(spark, data_dir).contracts())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by meter count, contract count, consumption and commission."""
    return reports.customer_segments(Ledger(spark, data_dir).contracts())
