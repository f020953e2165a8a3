"""Queries that replay a folder of input tables through the streaming jobs. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.charts import load_account_book
from wattledger.jobs.queries import (
    batch_by_received_at,
    restore_latest_chart,
    read_written_lines,
)
from wattledger.ledger import Ledger
from wattledger.scratch import create_scratch_folder
from wattledger.sources.archive import restore_archive
from wattledger.sources.folders import Folder
from wattledger.sources.stored import UpsertTable
from wattledger.sources.tables import read_table, table_path
from wattledger.streaming import monitors
from wattledger.streaming.feeds import replay_table_as_stream
from wattledger.streaming.inbox import Inbox, get_report_table
from wattledger.streaming.row_import import IncrementalOrderLines
from wattledger.streaming.sinks import append_to_parquet, upsert_aggregates


def _compute_final_totals(totals_df: DataFrame, *key_columns: str) -> DataFrame:
    folder = create_scratch_folder(totals_df.sparkSession)
    table = UpsertTable(totals_df.sparkSession, folder, key_columns)
    upsert_aggregates(totals_df, table, f"{folder}/_checkpoint").awaitTermination()
    return table.read()


def order_import_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform uploads as they arrive in a folder, across a stream restart, and return the order lines written."""
    archive_df = read_table(spark, data_dir, "export_files")
    inbox = create_scratch_folder(spark)
    outbox = create_scratch_folder(spark)
    account_book = load_account_book(
        spark,
        restore_latest_chart(spark, data_dir),
        table_path(data_dir, "label_aliases"),
    )
    for _, batch_df in batch_by_received_at(archive_df):
        restore_archive(batch_df, into=inbox)
        Inbox(spark, inbox, outbox, account_book).watch().awaitTermination()
    report_table = get_report_table(spark, Folder(outbox))
    report_df = (
        report_table.read()
        if report_table.exists()
        else spark.createDataFrame([], "source_id string, output_path string")
    )
    return read_written_lines(report_df, archive_df, outbox)


def order_lines_row_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update order lines as each export's rows arrive across batches and out of order."""
    incremental_lines = IncrementalOrderLines(
        spark, create_scratch_folder(spark), Ledger(spark, data_dir).book()
    )
    incremental_lines.follow(
        replay_table_as_stream(spark, data_dir, "contract_rows")
    ).awaitTermination()
    return incremental_lines.read()


def stream_partner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of each partner's commission."""
    rows_df = replay_table_as_stream(spark, data_dir, "contract_rows")
    return _compute_final_totals(
        monitors.aggregate_partner_totals(rows_df, Ledger(spark, data_dir).book()),
        "partner_id",
    )


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each agency's weekly export volume and delivery delays."""
    return _compute_final_totals(
        monitors.aggregate_weekly_deliveries(
            replay_table_as_stream(spark, data_dir, "export_log")
        ),
        "week_start",
        "agency",
    )


def stream_new_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deals across exports so that each is emitted for billing exactly once."""
    folder = create_scratch_folder(spark)
    deals_df = monitors.deduplicate_deals(
        replay_table_as_stream(spark, data_dir, "contract_rows")
    )
    append_to_parquet(
        deals_df, f"{folder}/deals", f"{folder}/_checkpoint"
    ).awaitTermination()
    return spark.read.schema(deals_df.schema).parquet(f"{folder}/deals")


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows with the delivery log to find exports that appear in only one of the two."""
    rows_df = replay_table_as_stream(spark, data_dir, "contract_rows")
    log_df = replay_table_as_stream(spark, data_dir, "export_log")
    return _compute_final_totals(
        monitors.reconcile_deliveries(rows_df, log_df), "source_id"
    )
