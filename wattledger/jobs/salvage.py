"""Recover contracts from rejected uploads, so that commission is not lost to a misnamed sheet or a moved header.

The import requires a specific sheet, a fixed header row and exact headers. This job accepts any row of any sheet
as the header if it contains the required fields, ignoring case, accents and whitespace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import constant_key, label_key, matching_names_csv
from wattledger.jobs.uploads import find_uploads, validate_uploads
from wattledger.layout import FIELD_HEADERS, FIELDS, HEADER_FIELDS, REQUIRED_FIELDS
from wattledger.operators.contracts import ROW_KEY, drop_footer, join_exports
from wattledger.operators.grids import extract_cells
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.folders import Folder
from wattledger.sources.published import publish
from wattledger.sources.workbooks import scan_sheets, get_sheet_grid


def _read_all_sheets(files: DataFrame, inbox: Folder) -> DataFrame:
    """Read the grid of every sheet in each file's `sheet_names`, with its `tab` index and `sheet_name`."""
    sheets = files.select("*", posexplode("sheet_names").alias("tab", "sheet_name"))
    sheets = sheets.withColumn("source_id", struct("source_id", "tab", "sheet_name"))
    return get_sheet_grid(scan_sheets(sheets, col("sheet_name"), inbox)).select(
        "source_id.*", "row_no", "cells"
    )


def find_headers(sheets: DataFrame) -> DataFrame:
    """Find each upload's first row with all required headers, and each field's leftmost column in it (1-based)."""
    location_columns = ["tab", col("row_no").alias("header_row_no"), "sheet_name"]
    cells = sheets.select(
        "source_id", *location_columns, posexplode("cells").alias("offset", "cell")
    ).dropna(subset="cell")
    keyed_cells = cells.select(
        "*", with_optimizer_barrier(label_key("cell").alias("key"))
    )
    field_positions = (
        F.min(
            when(col("key").isin(*map(constant_key, headers)), col("offset") + 1)
        ).alias(field)
        for field, headers in FIELD_HEADERS.items()
    )
    candidates = (
        keyed_cells.filter(col("key").isin(*map(constant_key, HEADER_FIELDS)))
        .groupBy(*cells.columns[:-2])
        .agg(*field_positions)
    )
    first_header = F.min(struct(*candidates.columns[1:])).alias("first")
    return (
        candidates.dropna(subset=list(REQUIRED_FIELDS))
        .groupBy("source_id")
        .agg(first_header)
        .select("source_id", "first.*")
    )


def _extract_contracts_below_header(
    sheets: DataFrame, headers: DataFrame, rules: ImportRules
) -> DataFrame:
    header_locations = headers.select(
        "source_id", col("tab").alias("header_tab"), "header_row_no"
    )
    is_below_header = (col("tab") == col("header_tab")) & (
        col("row_no") > col("header_row_no")
    )
    rows = extract_cells(
        join_exports(sheets, header_locations).filter(is_below_header),
        headers.select("source_id", *FIELDS),
    )
    return drop_footer(rows, rules).select(*ROW_KEY, *FIELDS)


def salvage_uploads(
    spark: SparkSession, source: str, output: str, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Write the contracts of a folder's rejected workbooks to `<output>/contracts`. Source files are not modified.

    Returns one row per rejected file, also stored in `<output>/uploads`, with its `rejected_as` status and a
    `salvaged` flag. Salvaged files also have their header location, `absent_fields`, `contract_count` and `total`.
    """
    with scratch_scope(spark):
        inbox, files = find_uploads(spark, source, output)
        validation_results = validate_uploads(
            scan_sheets(files, rules.upload_sheet, inbox, last_row=rules.header_row),
            rules,
        )
        rejected = materialize(
            validation_results.filter(col("status") != "ok").join(files, "source_id")
        )
        sheets = materialize(_read_all_sheets(rejected, inbox))
        headers = materialize(find_headers(sheets))
        contracts = publish(
            _extract_contracts_below_header(sheets, headers, rules), output, "contracts"
        )

        totals = contracts.groupBy("source_id").agg(
            count("*").alias("count"), F.sum(terms.amount()).alias("total")
        )
        is_salvaged = col("header_row_no").isNotNull()
        report = (
            rejected.join(headers, "source_id", "left")
            .join(totals, "source_id", "left")
            .select(
                "source_id",
                col("status").alias("rejected_as"),
                is_salvaged.alias("salvaged"),
                "sheet_name",
                "header_row_no",
                when(
                    is_salvaged,
                    matching_names_csv({field: isnull(field) for field in FIELDS}),
                ).alias("absent_fields"),
                when(is_salvaged, zeroifnull("count")).alias("contract_count"),
                when(is_salvaged, zeroifnull("total")).alias("total"),
            )
        )
        return publish(report, output, "uploads")
