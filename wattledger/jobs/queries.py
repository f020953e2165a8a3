"""Run the batch jobs on a folder of input tables. Each job writes to scratch space and returns its output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, hour, lit, unix_date

from wattledger.errors import UnusableInputError
from wattledger.jobs import (
    charts,
    close,
    corrections,
    merges,
    repairs,
    salvage,
    table_import,
    uploads,
    workbook_import,
)
from wattledger.layout import OUTPUT_SUFFIX
from wattledger.ledger import Ledger
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import create_scratch_folder
from wattledger.sources.archive import archive_id_from_path, restore_archive
from wattledger.sources.folders import Folder, write_files
from wattledger.sources.outbox import Outbox
from wattledger.sources.tables import read_table, table_path
from wattledger.sources.workbooks import scan_sheets

BACKLOG_BATCHES = 2


def restore_latest_chart(spark: SparkSession, data_dir: str) -> str:
    """Restore the latest valid chart of accounts workbook and return its path.

    If none is valid, the latest is restored anyway so that the import fails with that version's error.
    """
    latest_chart = (
        validate_chart_files(spark, data_dir)
        .orderBy(col("status") != "ok", desc("chart_id"))
        .first()
    )
    if latest_chart is None:
        raise UnusableInputError(f"There is no chart workbook in {data_dir}")
    chart_file = read_table(spark, data_dir, "chart_files").filter(
        col("chart_id") == latest_chart.chart_id
    )
    folder = Folder(create_scratch_folder(spark))
    write_files(chart_file.withColumn("path", lit("chart.xlsx")), folder)
    return f"{folder.uri}/chart.xlsx"


def _join_upload_metadata(
    report: DataFrame, archive: DataFrame, *columns: str
) -> DataFrame:
    """Join a report on restored files to the archive, returning each upload's `source_id`, `output_name` and `columns`."""
    joined = report.withColumn("source_id", archive_id_from_path()).join(
        archive.select("source_id", "file_name"), "source_id"
    )
    return joined.select(
        "source_id", uploads.output_name("file_name").alias("output_name"), *columns
    )


def read_written_lines(report: DataFrame, archive: DataFrame, output: str) -> DataFrame:
    """Read the order lines from the workbooks in `output` that `report` lists for the archived uploads."""
    return workbook_import.read_import_workbooks(
        _join_upload_metadata(report, archive, "output_path"), Folder(output)
    )


def order_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert export rows to ordered product and note lines, allocating each commission across accounts."""
    source, chart, aliases = (
        table_path(data_dir, n)
        for n in ("contract_rows", "chart_accounts", "label_aliases")
    )
    return table_import.import_rows(
        spark, source, chart, create_scratch_folder(spark), aliases
    )


def order_import_free_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import on manually maintained exports, formatting free-form dates day first on the note lines."""
    source, chart, aliases = (
        table_path(data_dir, n)
        for n in ("manual_rows", "chart_accounts", "label_aliases")
    )
    return table_import.import_rows(
        spark,
        source,
        chart,
        create_scratch_folder(spark),
        aliases,
        ImportRules(free_dates=True),
    )


def order_import_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import on raw grids, mapping each grid's columns from its own header row."""
    source, chart, aliases = (
        table_path(data_dir, n)
        for n in ("sheet_rows", "chart_accounts", "label_aliases")
    )
    return table_import.import_grids(
        spark, source, chart, create_scratch_folder(spark), aliases
    )


def order_import_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every uploaded workbook to an import workbook and read back the written lines."""
    archive = read_table(spark, data_dir, "export_files")
    output_dir = create_scratch_folder(spark)
    report = workbook_import.import_workbooks(
        spark,
        restore_archive(archive),
        restore_latest_chart(spark, data_dir),
        output_dir,
        sheet=DEFAULT_RULES.upload_sheet,
        aliases=table_path(data_dir, "label_aliases"),
    )
    return read_written_lines(report, archive, output_dir)


def order_import_copy_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each upload's working copy sheet, write the output next to it, and return totals per accepted upload."""
    archive = read_table(spark, data_dir, "export_files")
    report = workbook_import.import_workbooks(
        spark,
        restore_archive(archive),
        restore_latest_chart(spark, data_dir),
        aliases=table_path(data_dir, "label_aliases"),
    )
    return _join_upload_metadata(
        report.filter(col("status") == "ok"), archive, "line_count", "price_total"
    )


def write_import_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an import workbook for every export that is logged or has rows, unless it exceeds the sheet row limit."""
    ledger = Ledger(spark, data_dir)
    exports = (
        ledger.table("export_log")
        .select("source_id")
        .union(ledger.table("contract_rows").select("source_id"))
    )
    targets = exports.distinct().withColumn(
        "path", concat(col("source_id").cast("string"), lit(OUTPUT_SUFFIX))
    )
    outbox = Outbox(Folder(create_scratch_folder(spark)))
    write_results = workbook_import.write_import_workbooks(
        ledger.numbered_contracts(), ledger.book(), targets, outbox
    )
    return write_results.drop("output_path")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the import sheet of every upload as a grid of text cells, preserving row positions."""
    inbox = restore_archive(read_table(spark, data_dir, "export_files"))
    return uploads.store_grids(spark, inbox, create_scratch_folder(spark)).withColumn(
        "source_id", archive_id_from_path()
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload and quarantine those that cannot be imported."""
    inbox = restore_archive(read_table(spark, data_dir, "export_files"))
    validation_results = uploads.quarantine_uploads(
        spark, inbox, create_scratch_folder(spark)
    )
    return validation_results.withColumn("source_id", archive_id_from_path()).drop(
        "detail"
    )


def salvage_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover contracts from uploads that were rejected for an invalid sheet name or header."""
    inbox = restore_archive(read_table(spark, data_dir, "export_files"))
    return salvage.salvage_uploads(
        spark, inbox, create_scratch_folder(spark)
    ).withColumn("source_id", archive_id_from_path())


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt per upload with the size and name of its output, or an error code and message."""
    return uploads.issue_receipts(
        read_table(spark, data_dir, "export_files"), create_scratch_folder(spark)
    )


def validate_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each chart workbook for its three required columns."""
    chart_files = read_table(spark, data_dir, "chart_files").withColumnRenamed(
        "chart_id", "source_id"
    )
    return charts.validate_charts(
        scan_sheets(chart_files, sheet=None)
    ).withColumnRenamed("source_id", "chart_id")


def chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid version of the chart from its workbook into one lookup table."""
    folder = restore_archive(read_table(spark, data_dir, "chart_files"), "chart_id")
    index = charts.load_chart_versions(spark, folder, create_scratch_folder(spark))
    return index.withColumn("source_id", archive_id_from_path()).withColumnRenamed(
        "source_id", "chart_id"
    )


def typed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store contracts with typed columns, and quarantine those with unparseable values."""
    return table_import.store_typed_contracts(
        read_table(spark, data_dir, "contract_rows"), create_scratch_folder(spark)
    )


def repair_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fields from each contract's terms and the same meter's nearest contract, and list those filled."""
    return repairs.store_repaired_contracts(
        read_table(spark, data_dir, "contract_rows"), create_scratch_folder(spark)
    )


def correction_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write workbooks listing each agency's invalid contracts and their errors, and return the rows."""
    ledger = Ledger(spark, data_dir)
    rows = ledger.table("contract_rows")
    export_log = ledger.table("export_log")
    return corrections.write_correction_sheets(
        rows, export_log, ledger.book(), create_scratch_folder(spark)
    ).drop("path")


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed, earned, deferred and unbilled commission by account and month for the month-end close."""
    ledger = Ledger(spark, data_dir)
    rows = ledger.table("contract_rows")
    export_log = ledger.table("export_log")
    return close.close_books(
        rows, export_log, ledger.book(), create_scratch_folder(spark)
    )


def batch_by_received_at(backlog: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Split rows into numbered batches by `received_at`."""
    epoch_hour = unix_date(col("received_at").cast("date")) * 24 + hour("received_at")
    return merges.split_into_batches(backlog, epoch_hour, BACKLOG_BATCHES)


def order_import_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in the order received, so that corrected exports replace their earlier versions."""
    ledger = Ledger(spark, data_dir)
    table = merges.CurrentOrderLines(spark, create_scratch_folder(spark), ledger.book())
    for batch_no, log_batch in batch_by_received_at(ledger.table("export_log")):
        table.apply(batch_no, log_batch, ledger.table("contract_rows"))
    return table.read()


def deal_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, in the order received, into a register of the latest state of each deal."""
    ledger = Ledger(spark, data_dir)
    register = merges.DealRegister(spark, create_scratch_folder(spark))
    for batch_no, log_batch in batch_by_received_at(ledger.table("export_log")):
        register.apply(batch_no, log_batch, ledger.table("contract_rows"))
    return register.read()


def chart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed of inserts, account ID updates and deletes to the stored chart index."""
    ledger = Ledger(spark, data_dir)
    chart = merges.StoredChart(spark, create_scratch_folder(spark))
    chart.start_from(ledger.index())
    for batch_no, edits in merges.split_into_batches(
        ledger.table("chart_edits"), col("edit_id"), BACKLOG_BATCHES
    ):
        chart.apply(batch_no, edits)
    return chart.read()
