"""Reports on cell and header parsing. `rows` are raw export rows, including blank and footer rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, posexplode, zeroifnull

from wattledger.functions import terms
from wattledger.functions.dates import day_first_text
from wattledger.functions.numbers import french_decimal, rounded
from wattledger.functions.text import label_key, matching_names, null_to_empty
from wattledger.layout import FIELDS, NAME_FIELDS
from wattledger.operators.contracts import ROW_KEY, count_rows, trim_fields
from wattledger.operators.grids import (
    bind_headers,
    get_column_positions,
    field_named,
    get_header_rows,
    with_header_status,
)
from wattledger.operators.lines import with_share
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize

_DATE_TEXT_COLUMNS = {
    "signed_on": "signed_text",
    "starts_on": "start_text",
    "ends_on": "end_text",
}


def label_spellings(rows: DataFrame, fields: Sequence[str] = NAME_FIELDS) -> DataFrame:
    """Return each distinct `raw_text` per `field`, including null, with its `label_key` and `row_count`."""
    return (
        rows.unpivot([], list(fields), "field", "raw_text")
        .groupBy("field", "raw_text")
        .agg(count("*").alias("row_count"))
        .select(
            "field", "raw_text", label_key("raw_text").alias("label_key"), "row_count"
        )
    )


def parsed_amounts(rows: DataFrame) -> DataFrame:
    """Return each row's commission and whether it parsed successfully or defaulted to 0."""
    prices = trim_fields(rows, ["unit_price"])
    return prices.select(
        *ROW_KEY, terms.amount(), terms.price().isNotNull().alias("is_number")
    )


def parsed_shares(rows: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Return each row's initially parsed share and final allocated share as whole percentages."""
    parsed = with_share(trim_fields(rows, ["share"]), rules)
    return parsed.select(*ROW_KEY, "first_pct", col("share_pct").alias("final_pct"))


def formatted_consumption(rows: DataFrame) -> DataFrame:
    """Return each row's annual consumption to three decimals, as a number and as a French-formatted string."""
    parsed = trim_fields(rows, ["annual_mwh"]).select(*ROW_KEY, terms.mwh())
    return parsed.select(
        *ROW_KEY,
        rounded("mwh").alias("mwh"),
        null_to_empty(french_decimal("mwh")).alias("mwh_text")
    )


def formatted_dates(
    rows: DataFrame, rules: ImportRules = DEFAULT_RULES, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` and each row's three dates as dd/MM/yyyy, leaving unparseable dates as entered."""
    date_cols = (
        day_first_text(field, rules).alias(name)
        for field, name in _DATE_TEXT_COLUMNS.items()
    )
    return trim_fields(rows, list(_DATE_TEXT_COLUMNS)).select(
        *passthrough_cols, *ROW_KEY, *date_cols
    )


def column_mapping(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Return each export's headers with their 1-based position and target `field`, which is null if dropped."""
    columns = (
        get_header_rows(grid, rules)
        .select("source_id", posexplode("cells").alias("offset", "header"))
        .dropna()
    )
    return columns.select(
        "source_id",
        (col("offset") + 1).alias("column_no"),
        "header",
        field_named(col("header")).alias("field"),
    )


def defaulted_fields(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """List the optional fields missing from each accepted export, with the count of contracts defaulted to blank."""
    missing_fields = matching_names({field: col(field) == 0 for field in FIELDS})
    headers = materialize(with_header_status(get_header_rows(grid, rules)))
    return (
        get_column_positions(headers)
        .select("source_id", explode(missing_fields).alias("field"))
        .join(
            count_rows(bind_headers(grid, rules, headers), rules), "source_id", "left"
        )
        .select(
            "source_id", "field", zeroifnull("contract_count").alias("contract_count")
        )
    )
