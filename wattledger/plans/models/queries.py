"""Model training and scoring over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.ledger import Ledger
from wattledger.plans.models import reports


def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the commission of contracts that the import bills as 0."""
    return reports.estimate_amounts(Ledger(spark, data_dir).numbered_contracts())


def predict_deal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the deal type where it is blank or unknown."""
    return reports.predict_deal_types(Ledger(spark, data_dir).contracts())


def predict_supplier_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each deal by the probability that its meter switches supplier at renewal."""
    return reports.predict_switches(Ledger(spark, data_dir).numbered_contracts())
