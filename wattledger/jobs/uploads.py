"""Read and validate uploaded workbooks, and issue receipts for their senders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from wattledger.errors import UnusableInputError
from wattledger.layout import IMPORT_COLUMNS, LINES_PER_CONTRACT, OUTPUT_SUFFIX
from wattledger.operators.contracts import count_rows
from wattledger.operators.grids import bind_headers, with_header_status
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.folders import (
    REPORT,
    Folder,
    list_files,
    single_file_listing,
    split_location,
)
from wattledger.sources.outbox import Outbox
from wattledger.sources.published import publish, read_published
from wattledger.sources.workbooks import get_file_statuses, scan_sheets, get_sheet_grid

# An upload's sheet names, and the field that each of its header columns maps to.
LAYOUT_COLUMNS = ["sheet_names", "named"]


def file_stem(file_name: Column | str) -> Column:
    """Strip the last extension from a file name, if it has one."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def output_name(file_name: Column | str) -> Column:
    """The name of an export's import workbook: 'Contrats.xlsx' gives 'Contrats_transforme.xlsx'."""
    return concat(file_stem(file_name), lit(OUTPUT_SUFFIX))


def find_uploads(
    spark: SparkSession, source: str, output: str
) -> tuple[Folder, DataFrame]:
    """Return the inbox and its file listing for a folder or a single workbook, excluding a nested `output` folder."""
    parent, name = split_location(spark, source)
    if parent.is_file(name):
        return parent, single_file_listing(spark, name)
    if not parent.exists(name):
        raise UnusableInputError(f"{source} does not exist")
    inbox = Folder.at(spark, source)
    output_folder = Folder.at(spark, output)
    files = list_files(spark, inbox)
    if inbox.holds(output_folder) and inbox != output_folder:
        files = files.filter(
            ~concat(lit(f"{inbox.uri}/"), "path").startswith(f"{output_folder.uri}/")
        )
    return inbox, files


def validate_uploads(
    scanned: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each upload's `status` ('ok' or its first file or header error) with a human-readable `detail`.

    `LAYOUT_COLUMNS` are included so that downstream steps can parse the upload.
    """
    header_detail = (
        when(col("status") == "no_header", f"Row {rules.header_row} holds no header.")
        .when(
            col("status") == "missing_columns",
            format_string("No column for: %s.", "bad_fields"),
        )
        .when(
            col("status") == "duplicate_columns",
            format_string("Several columns for: %s.", "bad_fields"),
        )
    )
    return with_header_status(get_file_statuses(scanned, rules.header_row)).select(
        "source_id",
        coalesce("fault", "status").alias("status"),
        "bad_fields",
        array_size("sheet_names").alias("sheet_count"),
        coalesce("fault_detail", header_detail).alias("detail"),
        *LAYOUT_COLUMNS,
    )


def store_grids(
    spark: SparkSession,
    source: str,
    output: str,
    sheet: str = DEFAULT_RULES.upload_sheet,
) -> DataFrame:
    """Write one sheet of every workbook in a folder to the table `<output>/grids`, and return the table."""
    inbox, files = find_uploads(spark, source, output)
    return publish(get_sheet_grid(scan_sheets(files, sheet, inbox)), output, "grids")


def quarantine_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    sheet: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate every file in a folder and copy the rejected ones to `<output>/<status>/`.

    Returns all validation results, which are also stored in `<output>/_report/uploads`. A file that is removed
    while the job runs keeps its result, is not copied, and does not block the other files.

    After the run, the quarantined copies match the report's rejections exactly: a copy moves to `_superseded` if its
    upload was fixed, has a different error or was removed. A run on a single workbook affects only that workbook.
    """
    with scratch_scope(spark):
        (inbox, files), quarantine = find_uploads(spark, source, output), Folder.at(
            spark, output
        )
        is_single_workbook = inbox != Folder.at(spark, source)
        if quarantine == Folder.at(spark, source):
            raise UnusableInputError(
                "The quarantine needs a folder of its own, or its copies would pass for uploads"
            )
        in_scope = (
            col("source_id") == split_location(spark, source)[1]
            if is_single_workbook
            else lit(True)
        )
        scanned = scan_sheets(
            files, sheet or rules.upload_sheet, inbox, last_row=rules.header_row
        )
        validation_results = materialize(
            validate_uploads(scanned, rules).drop(*LAYOUT_COLUMNS)
        )
        rejected = files.join(
            validation_results.filter(col("status") != "ok"), "source_id"
        )
        copies = rejected.withColumn("path", concat_ws("/", "status", "source_id"))
        Outbox(quarantine, in_scope, record="quarantined").deliver_copies(copies, inbox)

        report_dir = f"{quarantine.uri}/{REPORT}"
        if (
            is_single_workbook
            and (previous_report := read_published(spark, report_dir, "uploads"))
            is not None
        ):
            validation_results = validation_results.unionByName(
                previous_report.filter(~in_scope).select(*validation_results.columns)
            )
        return publish(validation_results, report_dir, "uploads").filter(in_scope)


def issue_receipts(
    uploads: DataFrame, output: str, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Write one JSON receipt per upload (`source_id`, `file_name`, `content`) to `<output>/receipts`, and return them.

    `code` is 200 on success, with the size and name of the output, 400 for an empty file, and 500 for any other
    error, which `detail` explains.
    """
    is_accepted = col("status") == "ok"
    receipt_columns = [
        when(is_accepted, 200)
        .when(col("status") == "empty_file", 400)
        .otherwise(500)
        .alias("code"),
        when(is_accepted, zeroifnull("contract_count") * LINES_PER_CONTRACT).alias(
            "line_count"
        ),
        when(is_accepted, len(IMPORT_COLUMNS)).alias("column_count"),
        when(is_accepted, output_name("file_name")).alias("output_name"),
        "detail",
    ]
    with scratch_scope(uploads.sparkSession):
        scanned = materialize(scan_sheets(uploads, rules.upload_sheet))
        validation_results = materialize(validate_uploads(scanned, rules))
        row_counts = count_rows(
            bind_headers(get_sheet_grid(scanned), rules, validation_results), rules
        )
        validated = (
            uploads.select("source_id", "file_name")
            .join(validation_results, "source_id")
            .join(row_counts, "source_id", "left")
        )
        return publish(
            validated.select("source_id", *receipt_columns), output, "receipts", "json"
        )
