"""Write workbooks that list each agency's invalid contracts for correction.

Only the latest export of each file is checked, so a contract is no longer listed once its export has been corrected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    floor,
    format_string,
    left,
    lit,
    md5,
    regexp_replace,
)

from wattledger.functions import faults, terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.numbers import french_text
from wattledger.functions.text import matching_names_csv, empty_to_null
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import ROW_KEY, drop_footer
from wattledger.operators.deliveries import deliveries, get_latest_versions
from wattledger.operators.lines import with_allocation_inputs
from wattledger.operators.ordered import sum_before, with_range_block, with_block_window
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.folders import REPORT, Folder
from wattledger.sources.outbox import Outbox
from wattledger.sources.published import publish
from wattledger.sources.workbooks import MAX_SHEET_LINES

# Map each correction sheet column to its header.
SHEET_HEADERS = {
    "item_no": "N°",
    "agency": "Agence",
    "source_id": "Export",
    "row_no": "Ligne",
    "account_name": "Raison sociale",
    "meter_id": "PDL",
    "price_text": "Commission",
    "months_text": "Durée (mois)",
    "mwh_text": "CAR (MWh)",
    "faults": "Anomalies",
}
_NUMERIC_TEXT_COLUMNS = {
    "unit_price": "price_text",
    "duration_months": "months_text",
    "annual_mwh": "mwh_text",
}
_DETAIL_COLUMNS = [
    "account_name",
    "meter_id",
    *_NUMERIC_TEXT_COLUMNS.values(),
    "faults",
]


def find_invalid_contracts(
    contracts: DataFrame, book: AccountBook, *passthrough_columns: str
) -> DataFrame:
    """Return the contracts with an unparseable field, inconsistent terms or an allocation that needs review.

    `faults` lists the failed checks. Numeric fields use French formatting, or keep their raw text if unparseable.
    """
    numeric_columns = with_optimizer_barrier(
        terms.meter(), terms.price(), terms.months(), terms.mwh()
    )
    date_columns = with_optimizer_barrier(
        terms.signed_date(), terms.start_date(), terms.end_date()
    )
    checks = {
        **faults.unparseable_field_checks(),
        **{
            name: days.isNotNull() for name, days in faults.term_mismatch_days().items()
        },
        **faults.allocation_review_checks(book.rules),
    }
    enriched = with_allocation_inputs(
        contracts.select("*", numeric_columns).select("*", date_columns), book
    )
    invalid = enriched.select(
        "*", with_optimizer_barrier(matching_names_csv(checks).alias("faults"))
    ).filter(col("faults") != "")
    formatted_columns = {
        name: french_text(field) for field, name in _NUMERIC_TEXT_COLUMNS.items()
    }
    return invalid.withColumns(formatted_columns).select(
        *ROW_KEY, *passthrough_columns, *_DETAIL_COLUMNS
    )


def build_correction_items(
    rows: DataFrame, log: DataFrame, book: AccountBook
) -> DataFrame:
    """Return the invalid contracts in each file's latest export, with a sequential `item_no` per `agency`."""
    latest_exports = get_latest_versions(deliveries(log), "agency").select(
        "source_id", "agency"
    )
    invalid = materialize(
        find_invalid_contracts(
            drop_footer(rows, book.rules, latest_exports), book, "agency"
        )
    )
    with_blocks = with_range_block(invalid, ["agency"], ROW_KEY)
    numbered = with_block_window(
        with_blocks, ["agency"], "block", ROW_KEY, {"above": sum_before(lit(1))}
    )
    return numbered.select(
        *ROW_KEY, "agency", (col("above") + 1).alias("item_no"), *_DETAIL_COLUMNS
    )


def _workbook_path(max_lines: int) -> Column:
    """Build a path such as 'Nord_Est-3f9a…/corrections-1.xlsx'. The hash prevents folder name collisions."""
    slug = btrim(
        left(regexp_replace("agency", r"[^\p{L}\p{N}]+", "_"), lit(40)), lit("_")
    )
    folder = concat_ws("-", empty_to_null(slug), md5("agency"))
    file_index = floor((col("item_no") - 1) / max_lines)
    return format_string("%s/corrections-%d.xlsx", folder, file_index + 1)


def write_correction_sheets(
    rows: DataFrame,
    log: DataFrame,
    book: AccountBook,
    output: str,
    max_lines: int = MAX_SHEET_LINES,
) -> DataFrame:
    """Write each agency's correction items to its own folder, split into workbooks of at most `max_lines` lines.

    Returns the items with their workbook's `path`, as stored in `<output>/_report/corrections`. After a rerun the
    workbooks contain exactly these items, and obsolete workbooks are moved to `_superseded`.
    """
    folder = Folder.at(rows.sparkSession, output)
    with scratch_scope(rows.sparkSession):
        items = materialize(
            build_correction_items(rows, log, book).withColumn(
                "path", _workbook_path(max_lines)
            )
        )
        headers = {f"{name}_cell": header for name, header in SHEET_HEADERS.items()}
        lines = items.select(
            col("path").alias("source_id"),
            ((col("item_no") - 1) % max_lines + 1).alias("line_pos"),
            lit(max_lines).alias("line_count"),
            *(col(name).cast("string").alias(f"{name}_cell") for name in SHEET_HEADERS),
        )
        targets = items.select(col("path").alias("source_id"), "path").distinct()
        Outbox(folder).deliver(lines, targets, headers, max_lines)
        return publish(items, f"{folder.uri}/{REPORT}", "corrections")
