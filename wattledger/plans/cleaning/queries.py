"""Cleaning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.layout import FIELDS
from wattledger.ledger import Ledger
from wattledger.operators import contracts, grids
from wattledger.plans.cleaning import reports
from wattledger.rules import ImportRules
from wattledger.sources.tables import read_table


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows before each grid's header row."""
    return grids.skip_preamble(read_table(spark, data_dir, "sheet_rows"))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's column-to-field mapping, including dropped columns."""
    return reports.column_mapping(read_table(spark, data_dir, "sheet_rows"))


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each grid's header for missing and duplicate columns."""
    return grids.validate_headers(read_table(spark, data_dir, "sheet_rows"))


def bind_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the rows of every valid grid to the standard 14-field schema."""
    return grids.bind_headers(read_table(spark, data_dir, "sheet_rows")).drop(
        "row_block"
    )


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the optional columns missing from accepted grids, which the import defaults to blank or 0."""
    return reports.defaulted_fields(read_table(spark, data_dir, "sheet_rows"))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank rows from the raw exports."""
    return contracts.drop_blank_rows(read_table(spark, data_dir, "contract_rows"))


def keep_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's contracts, trimmed and numbered, excluding blank and footer rows."""
    return (
        Ledger(spark, data_dir)
        .numbered_contracts()
        .select(*contracts.ROW_KEY, "contract_no", *FIELDS)
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of a name or label with its normalized lookup key."""
    return reports.label_spellings(read_table(spark, data_dir, "contract_rows")).dropna(
        subset="raw_text"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse commissions from text with a comma or dot as the decimal separator."""
    return reports.parsed_amounts(read_table(spark, data_dir, "contract_rows"))


def parse_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse introducer shares from fractions or percentages."""
    return reports.parsed_shares(read_table(spark, data_dir, "contract_rows"))


def format_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round annual consumption to three decimals and apply French number formatting."""
    return reports.formatted_consumption(read_table(spark, data_dir, "contract_rows"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format signature, start and end dates as dd/MM/yyyy."""
    return reports.formatted_dates(read_table(spark, data_dir, "contract_rows"))


def format_free_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form dates in exported and manually entered rows and format them as dd/MM/yyyy."""
    exported_rows, manual_rows = (
        read_table(spark, data_dir, table).withColumn("origin", lit(table))
        for table in ("contract_rows", "manual_rows")
    )
    return reports.formatted_dates(
        exported_rows.union(manual_rows), ImportRules(free_dates=True), "origin"
    )
