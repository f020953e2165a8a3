"""Convert each CRM export workbook to a sales-order import workbook."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    min_by,
    posexplode,
    raise_error,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

from wattledger.errors import UnusableInputError
from wattledger.functions.text import null_to_empty
from wattledger.jobs.charts import load_account_book
from wattledger.jobs.uploads import (
    LAYOUT_COLUMNS,
    file_stem,
    find_uploads,
    validate_uploads,
)
from wattledger.layout import (
    IMPORT_COLUMNS,
    IMPORT_HEADERS,
    LINES_PER_CONTRACT,
    OUTPUT_SUFFIX,
)
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import number_contracts
from wattledger.operators.grids import bind_headers
from wattledger.operators.lines import order_lines
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, materialized, scratch_scope
from wattledger.sources.folders import (
    REPORT,
    Folder,
    truncate_file_name,
    small_batches,
    split_location,
)
from wattledger.sources.outbox import Outbox
from wattledger.sources.published import publish, read_published
from wattledger.sources.workbooks import (
    MAX_SHEET_LINES,
    get_file_statuses,
    scan_sheets,
    get_sheet_grid,
)


def write_import_workbooks(
    contracts: DataFrame,
    book: AccountBook,
    targets: DataFrame,
    outbox: Outbox,
    max_lines: int = MAX_SHEET_LINES,
) -> DataFrame:
    """Write the order lines of each export in `targets` (`source_id`, `path`) as a workbook.

    Returns each export's `status` ('written' or 'too_large'), `output_path`, `line_count`, `header`
    and `price_total`, all computed during the write.
    """
    with_line_count = contracts.withColumn(
        "line_count", col("contract_count") * LINES_PER_CONTRACT
    )
    # Oversized exports will be rejected, so keep only their first contract, which is enough to report the line count.
    with_line_count = with_line_count.filter(
        (col("line_count") <= max_lines) | (col("contract_no") == 1)
    )
    lines = order_lines(with_line_count, book, "line_count").select(
        "source_id", "line_pos", "line_count", *IMPORT_COLUMNS
    )
    # Label normalization and sheet rendering both run in Python. Materialize between them so no task holds two workers.
    with small_batches(lines.sparkSession), materialized(lines) as materialized_lines:
        write_results = outbox.deliver(
            materialized_lines, targets, IMPORT_HEADERS, max_lines
        )
    return write_results.select(
        "source_id",
        when(col("written"), "written").otherwise("too_large").alias("status"),
        concat(lit(f"{outbox.folder.uri}/"), "path").alias("output_path"),
        "line_count",
        "header",
        col("control_total").alias("price_total"),
    )


def cells_to_import_columns() -> list[Column]:
    """Map the `cells` array of an import workbook row to the 13 order line columns."""

    def parse_cell(position: int, name: str) -> Column:
        text = get("cells", position)
        return (
            text.try_cast("double") if name == "unit_price" else null_to_empty(text)
        ).alias(name)

    return [parse_cell(position, name) for position, name in enumerate(IMPORT_COLUMNS)]


def read_import_workbooks(report: DataFrame, output_folder: Folder) -> DataFrame:
    """Read the order lines at each row's `output_path`, keeping its other columns. A missing workbook is an error."""
    source_key = struct(*report.drop("output_path").columns).alias("source_id")
    files = report.dropna(subset="output_path").select(
        source_key, output_folder.relative("output_path")
    )
    error_message = format_string(
        "The workbook of %s cannot be read back: %s",
        to_json("source_id"),
        "fault_detail",
    )
    is_data_row = when(isnull("fault"), col("row_no") > 1).otherwise(
        raise_error(error_message)
    )
    lines = scan_sheets(files, sheet=None, folder=output_folder, missing=()).filter(
        is_data_row
    )
    return lines.select(
        "source_id.*", (col("row_no") - 1).alias("line_pos"), *cells_to_import_columns()
    )


def _file_name() -> Column:
    return substring_index("path", "/", -1)


def _sibling_output_path(*subfolders: Column) -> Column:
    parent = left("path", length("path") - length(_file_name()))
    return concat(
        parent,
        concat_ws(
            "/", *subfolders, truncate_file_name(file_stem(_file_name()), OUTPUT_SUFFIX)
        ),
    )


def unique_output_path() -> Column:
    """An output path that no other export can have: 'a/b.xlsx' gives 'a/b.xlsx.import/b_transforme.xlsx'."""
    return _sibling_output_path(truncate_file_name(_file_name(), ".import"))


def _with_sibling_output_paths(files: DataFrame, folder: Folder) -> DataFrame:
    """Add an `output_path` next to each input, and exclude the outputs of previous runs.

    Previous outputs are detected by content, not by name. Any other file is an input and is never overwritten.
    If an output path collides with such a file or is shared by two inputs, `unique_output_path` is used instead.
    If that also collides, `output_path` is null.
    """
    path_options = posexplode(
        array(_sibling_output_path(), unique_output_path())
    ).alias("choice", "place")
    candidates = files.select("*", path_options)
    path_counts = materialize(
        candidates.groupBy("place").agg(count("*").alias("wishes"))
    )
    scanned = scan_sheets(
        path_counts.select("place", "place").toDF("source_id", "path"),
        None,
        folder,
        last_row=1,
    )
    is_output = (size("sheet_names") == 1) & (
        col("cells") == lit(list(IMPORT_HEADERS.values()))
    )
    available = get_file_statuses(scanned, header_row=1).filter(
        (col("fault") == "no_file") | is_output
    )
    available = materialize(
        available.select(col("source_id").alias("place")).join(path_counts, "place")
    )

    inputs = candidates.join(
        available.select(col("place").alias("path")), "path", "left_anti"
    ).join(available, "place", "left")
    first_available = min_by("place", when(col("wishes") == 1, col("choice")))
    return materialize(
        inputs.groupBy(*files.columns).agg(first_available.alias("output_path"))
    )


def transform_uploads(
    files: DataFrame, inbox: Folder, outbox: Outbox, book: AccountBook, sheet: str
) -> DataFrame:
    """Write an import workbook for each valid file (`source_id`, `path`, `output_path`).

    Returns the `validate_uploads` result for every file, with the `output_path`, `line_count` and
    `price_total` of those that were written.
    """
    rules = book.rules
    is_accepted = col("status") == "ok"
    scanned = materialize(scan_sheets(files, sheet, inbox))
    validation_results = materialize(validate_uploads(scanned, rules))
    targets = validation_results.filter(is_accepted).join(
        files.select("source_id", col("output_path").alias("path")), "source_id"
    )
    contracts = number_contracts(
        bind_headers(get_sheet_grid(scanned), rules, validation_results), rules
    )
    write_results = write_import_workbooks(
        contracts, book, targets, outbox
    ).withColumnRenamed("status", "outcome")

    def rejection(status: str, detail: str) -> Column:
        return struct(lit(status).alias("status"), lit(detail).alias("detail"))

    result = (
        when(
            col("outcome") == "too_large",
            rejection("too_large", "The order lines do not fit on one sheet."),
        )
        .when(
            is_accepted & isnull("outcome"),
            rejection("name_taken", "Other files have the names for its result."),
        )
        .otherwise(struct("status", "detail"))
    )
    report = validation_results.join(write_results, "source_id", "left")
    return report.withColumns({"status": result.status, "detail": result.detail}).drop(
        "outcome", "header", *LAYOUT_COLUMNS
    )


def import_workbooks(
    spark: SparkSession,
    source: str,
    chart: str,
    output: str | None = None,
    sheet: str | None = None,
    aliases: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Transform the workbook at `source`, or every workbook under that folder, and return the stored report.

    `sheet` defaults to the working copy. `output` is a folder or, for a single workbook, may be the .xlsx file
    to write. If it is omitted, each output is written next to its input. A rejected export is reported with its
    reason and does not block the others. The report is stored as the table `_report/uploads` in the output folder.

    After the run, the folder's import workbooks match the report exactly: a workbook moves to `_superseded` if its
    upload is now rejected or was removed. A run on a single workbook affects only that workbook.
    """
    with scratch_scope(spark):
        inbox, files = find_uploads(spark, source, output or source)
        book = load_account_book(spark, chart, aliases, rules)
        output_folder = Folder.at(spark, output) if output else inbox
        is_single_workbook = inbox != Folder.at(spark, source)
        in_scope = (
            col("source_id") == split_location(spark, source)[1]
            if is_single_workbook
            else lit(True)
        )
        replace_condition = in_scope
        if output_folder == inbox:
            files = _with_sibling_output_paths(files, inbox)
        elif output_folder == Folder.at(spark, source):
            raise UnusableInputError(f"The result would overwrite {source}")
        elif is_single_workbook and output_folder.uri.lower().endswith(".xlsx"):
            # Uploads with the same name may come from different folders, so match what to replace on the output path.
            in_scope = coalesce(col("output_path") == output_folder.uri, in_scope)
            output_folder, name = split_location(spark, output)
            files, replace_condition = (
                files.withColumn("output_path", lit(name)),
                col("path") == name,
            )
        else:
            files = files.withColumn("output_path", unique_output_path())
        report = transform_uploads(
            files,
            inbox,
            Outbox(output_folder, replace_condition),
            book,
            sheet or rules.working_sheet,
        )
        report_dir = f"{output_folder.uri}/{REPORT}"
        if (
            is_single_workbook
            and (previous_report := read_published(spark, report_dir, "uploads"))
            is not None
        ):
            other_uploads = (
                report.limit(0)
                .unionByName(previous_report, allowMissingColumns=True)
                .filter(~in_scope)
            )
            report = report.unionByName(
                other_uploads.join(report, "output_path", "left_anti")
            )
        return publish(report, report_dir, "uploads").filter(in_scope)
