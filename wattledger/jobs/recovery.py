"""Rebuild billed and allocated amounts from generated import workbooks when the exports or the chart are lost.

This reverses the import layout: each product line is paired with the note line below it, suppressed clients are
forward-filled, labels are stripped from the notes, and the allocation is exploded into its entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.dates import to_date
from wattledger.functions.text import label_value, empty_to_null, trimmed
from wattledger.jobs.uploads import find_uploads
from wattledger.jobs.workbook_import import cells_to_import_columns
from wattledger.layout import IMPORT_HEADERS
from wattledger.operators.contracts import ROW_KEY, join_exports, with_row_block
from wattledger.operators.ordered import (
    last_before,
    next_value,
    sum_before,
    with_block_window,
)
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.published import publish
from wattledger.sources.workbooks import get_file_statuses, scan_sheets

# Note line columns mapped to the ledger columns they populate.
_NOTE_TEXT_COLUMNS = {"title": "account_name", "meter_note": "meter_id"}
_NOTE_DATE_COLUMNS = {
    "signed_note": "signed_date",
    "start_note": "start_date",
    "end_note": "end_date",
}


def extract_sales(lines: DataFrame) -> DataFrame:
    """Return one row per product line, numbered by `sale_no`, with the values parsed from the note line below it.

    If the note line was deleted manually, its text fields are '' and its dates are null.
    """
    is_sale = col("display_type") == ""
    window_columns = {
        "sales_above": sum_before(is_sale.cast("long")),
        "client_above": last_before(empty_to_null("client")),
        "below": next_value(
            struct("display_type", *_NOTE_TEXT_COLUMNS, *_NOTE_DATE_COLUMNS)
        ),
    }

    def note_value(column: str) -> Column:
        return label_value(when(col("below.display_type") != "", col("below")[column]))

    sales = with_block_window(
        with_row_block(lines), ["source_id"], "row_block", ["row_no"], window_columns
    ).filter(is_sale)
    return sales.select(
        "source_id",
        (col("sales_above") + 1).alias("sale_no"),
        coalesce(empty_to_null("client"), "client_above", lit("")).alias("client"),
        "product",
        with_optimizer_barrier(
            *(
                note_value(column).alias(name)
                for column, name in (_NOTE_TEXT_COLUMNS | _NOTE_DATE_COLUMNS).items()
            )
        ),
        "unit_price",
        "allocation",
    ).withColumns(
        {name: to_date(trimmed(name)) for name in _NOTE_DATE_COLUMNS.values()}
    )


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Explode each sale from `extract_sales` into one row per allocation entry, in the order written.

    A sale whose allocation cannot be parsed still produces one row, with a null `entry_no`.
    """
    entries = posexplode_outer(from_json("allocation", "map<string, bigint>"))
    return (
        extract_sales(lines)
        .select("*", entries.alias("entry_no", "analytic_key", "pct"))
        .select(
            "source_id",
            "sale_no",
            "entry_no",
            "client",
            "product",
            *(_NOTE_TEXT_COLUMNS | _NOTE_DATE_COLUMNS).values(),
            "analytic_key",
            "pct",
            (col("unit_price") * col("pct") / 100).alias("allocated"),
        )
    )


def rebuild_ledger(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the ledger entries of every import workbook under a folder to `<output>/ledger` and return them.

    `source_id` is the workbook's path. Files that are corrupt or are not import workbooks are listed with their
    `status` in `<output>/rejected` and do not block the other files.
    """
    with scratch_scope(spark):
        archive, files = find_uploads(spark, source, output)
        scanned = materialize(scan_sheets(files, None, archive, missing=()))
        layout_status = when(
            col("cells") == lit(list(IMPORT_HEADERS.values())), "ok"
        ).otherwise("other_layout")
        statuses = get_file_statuses(scanned, header_row=1).select(
            "source_id", coalesce("fault", layout_status).alias("status")
        )
        statuses = materialize(statuses)
        publish(statuses.filter(col("status") != "ok"), output, "rejected")

        data_rows = scanned.filter((col("row_no") > 1) & (size("cells") > 0))
        lines = join_exports(data_rows, statuses.filter(col("status") == "ok")).select(
            *ROW_KEY, *cells_to_import_columns()
        )
        return publish(build_ledger_entries(lines), output, "ledger")
