"""Access to a folder of input tables and the base DataFrames that most queries share."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.accounts import AccountBook
from wattledger.operators.chart import chart_index
from wattledger.operators.contracts import drop_footer, number_contracts
from wattledger.operators.deliveries import deliveries
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.sources.tables import read_table


@dataclass(frozen=True)
class Ledger:
    """Reads the tables defined in `sources.tables` from `data_dir`, using one set of import rules."""

    spark: SparkSession
    data_dir: str
    rules: ImportRules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def contracts(self, exports: DataFrame | None = None) -> DataFrame:
        """Return all contracts or, if `exports` is given, only the matching contracts joined with its columns."""
        return drop_footer(self.table("contract_rows"), self.rules, exports)

    def numbered_contracts(self) -> DataFrame:
        """Return all contracts numbered within their export, for logic that needs line numbers or the previous client."""
        return number_contracts(self.table("contract_rows"), self.rules)

    def deliveries(self) -> DataFrame:
        """Return one row per logged export."""
        return deliveries(self.table("export_log"))

    def index(self) -> DataFrame:
        """Return the chart of accounts, deduplicated to one account per plan and label."""
        return chart_index(self.table("chart_accounts"))

    def book(self) -> AccountBook:
        """Build the account lookup from the chart and its label aliases."""
        return AccountBook(self.index(), self.table("label_aliases"), self.rules)
