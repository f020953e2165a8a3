"""Validate and load the chart of analytic accounts from workbooks or a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    nullifzero,
    transform,
    when,
)

from wattledger.errors import MissingColumnsError, UnusableInputError
from wattledger.functions.text import trimmed
from wattledger.layout import CHART_HEADERS
from wattledger.operators.accounts import AccountBook
from wattledger.operators.chart import CHART_KEY, chart_index
from wattledger.operators.grids import extract_cells
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize
from wattledger.sources.folders import (
    Folder,
    list_files,
    single_file_listing,
    split_location,
)
from wattledger.sources.published import publish
from wattledger.sources.workbooks import get_file_statuses, scan_sheets

_HEADER_ROW = 1


def _headers() -> Column:
    return transform(coalesce("cells", array()), trimmed)


def validate_charts(sheet_rows: DataFrame) -> DataFrame:
    """Return each chart's `status` ('empty_file', 'unreadable', 'missing_columns' or 'ok') and missing columns."""
    missing_headers = array_join(
        array_except(lit(list(CHART_HEADERS.values())), _headers()), ","
    )
    header_status = when(col("missing_columns") == "", "ok").otherwise(
        "missing_columns"
    )
    return (
        get_file_statuses(sheet_rows, _HEADER_ROW)
        .withColumn(
            "missing_columns", when(isnull("fault"), missing_headers).otherwise("")
        )
        .select(
            "source_id",
            coalesce("fault", header_status).alias("status"),
            "missing_columns",
        )
    )


def chart_rows(sheet_rows: DataFrame) -> DataFrame:
    """Extract the `plan`, `label` and `account_id` rows from the valid chart workbooks."""
    positions = {
        name: nullifzero(array_position(_headers(), header))
        for name, header in CHART_HEADERS.items()
    }
    headers = sheet_rows.filter(col("row_no") == _HEADER_ROW)
    valid_layouts = headers.select(
        "source_id", *(pos.cast("int").alias(name) for name, pos in positions.items())
    ).dropna()
    return extract_cells(sheet_rows.filter(col("row_no") > _HEADER_ROW), valid_layouts)


def read_chart_workbook(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows of one chart workbook. Raises if it is missing, unreadable or lacks a required column."""
    folder, file_name = split_location(spark, location)
    if not folder.is_file(file_name):
        raise UnusableInputError(f"The chart {location} does not exist")
    sheet_rows = materialize(
        scan_sheets(single_file_listing(spark, file_name), sheet=None, folder=folder)
    )
    validation = validate_charts(sheet_rows).first()
    if validation.missing_columns:
        raise MissingColumnsError(
            f"The chart {location}", validation.missing_columns.split(",")
        )
    if validation.status != "ok":
        raise UnusableInputError(
            f"The chart {location} cannot be used: {validation.status}"
        )
    return chart_rows(sheet_rows)


def load_account_book(
    spark: SparkSession,
    chart: str,
    aliases: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> AccountBook:
    """Load a chart (.xlsx or Parquet) and its optional aliases (.csv with a header, or Parquet)."""
    rows = (
        read_chart_workbook(spark, chart)
        if chart.lower().endswith(".xlsx")
        else spark.read.parquet(chart)
    )
    if aliases is None:
        return AccountBook.from_chart(rows, rules=rules)
    is_csv = aliases.lower().endswith(".csv")
    alias_rows = (
        spark.read.csv(aliases, header=True, escape='"')
        if is_csv
        else spark.read.parquet(aliases)
    )
    return AccountBook.from_chart(rows, alias_rows, rules)


def load_chart_versions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Index every valid chart workbook in a folder, write the result to `<output>/index` and return it.

    `source_id` is the path of each chart version. Invalid workbooks are listed with the reason in `<output>/rejected`.
    """
    folder = Folder.at(spark, source)
    sheet_rows = materialize(
        scan_sheets(list_files(spark, folder), sheet=None, folder=folder)
    )
    publish(
        validate_charts(sheet_rows).filter(col("status") != "ok"), output, "rejected"
    )
    index = chart_index(chart_rows(sheet_rows), edition=["source_id"])
    return publish(
        index.select("source_id", *CHART_KEY, "account_id", "row_no"), output, "index"
    )
