"""Streaming workbook import that watches a folder and transforms each upload as it arrives."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from wattledger.errors import UnusableInputError
from wattledger.jobs.charts import load_account_book
from wattledger.jobs.workbook_import import unique_output_path, transform_uploads
from wattledger.operators.accounts import AccountBook
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize_observed, scratch_scope
from wattledger.sources.folders import CHECKPOINT, REPORT, Folder
from wattledger.sources.outbox import BatchOutbox
from wattledger.sources.stored import AppendOnlyTable
from wattledger.streaming.arrivals import stream_new_files
from wattledger.streaming.sinks import start, has_uncommitted_batch

MAX_FILES_PER_BATCH = 100_000


def get_report_table(spark: SparkSession, outbox: Folder) -> AppendOnlyTable:
    """The Parquet table `_report/arrivals` of an output folder, which records what became of each upload."""
    return AppendOnlyTable(spark, f"{outbox.uri}/{REPORT}/arrivals")


class Inbox:
    """Processes a folder of uploads, writing their import workbooks and `report` to an output folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        account_book: AccountBook,
        sheet: str | None = None,
        resends: bool = False,
    ):
        self.spark = spark
        self.inbox = Folder.at(spark, source)
        outbox = Folder.at(spark, output)
        if not self.inbox.exists():
            raise UnusableInputError(f"{self.inbox.uri} does not exist")
        if self.inbox.holds(outbox):
            raise UnusableInputError(
                "The output folder must lie outside the watched folder"
            )
        self.outbox = outbox
        self.report = get_report_table(spark, outbox)
        self.book = account_book
        self.sheet = sheet or account_book.rules.upload_sheet
        self.resends = resends

    def watch(
        self,
        every: str | None = None,
        files_per_batch: int = MAX_FILES_PER_BATCH,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start processing uploads, in chunks of about `files_per_batch` to limit the work lost on interruption."""
        is_first_batch = True

        def process_batch(files_df: DataFrame, _: int) -> None:
            nonlocal is_first_batch
            # Only the first batch can contain processed uploads, after an interrupted batch or a lost checkpoint.
            if is_first_batch and self.report.exists():
                files_df = self._unanswered(files_df)
            with scratch_scope(self.spark):
                files_df, metrics = materialize_observed(files_df, files=count("*"))
                num_chunks = math.ceil(metrics["files"] / files_per_batch)
                for chunk_no in range(num_chunks):
                    self._answer(
                        files_df.filter(
                            pmod(F.hash("path"), lit(num_chunks)) == chunk_no
                        )
                    )
            is_first_batch = False

        writer = stream_new_files(
            self.spark, self.inbox, self.resends
        ).writeStream.foreachBatch(process_batch)
        # The deduplication state key depends on `resends`, so the two modes cannot share a checkpoint.
        checkpoint = (
            checkpoint
            or f"{self.outbox.uri}/{CHECKPOINT}{'/resends' if self.resends else ''}"
        )
        if not every and has_uncommitted_batch(self.spark, checkpoint):
            # With a Python source, `availableNow` runs a single batch, so this run only replays the uncommitted one.
            start(self.spark, writer, checkpoint).awaitTermination()
        return start(self.spark, writer, checkpoint, every)

    def _unanswered(self, files_df: DataFrame) -> DataFrame:
        """Return the files not yet in the report. A report row with a null `version` matches every version."""
        processed_df = self.spark.read.schema(
            "source_id string, version string"
        ).parquet(self.report.folder.uri)
        join_condition = files_df["source_id"] == processed_df["source_id"]
        if self.resends:
            join_condition &= processed_df["version"].isNull() | (
                files_df["version"] == processed_df["version"]
            )
        return files_df.join(processed_df, join_condition, "left_anti")

    def _answer(self, files_df: DataFrame) -> None:
        with scratch_scope(self.spark):
            files_df = files_df.withColumn("output_path", unique_output_path())
            outbox = BatchOutbox(self.outbox, resent=files_df if self.resends else None)
            outcomes_df = transform_uploads(
                files_df, self.inbox, outbox, self.book, self.sheet
            )
            versions_df = files_df.select("source_id", "version")
            self.report.append(
                self.report.next_batch_no(), outcomes_df.join(versions_df, "source_id")
            )


def watch_inbox(
    spark: SparkSession,
    source: str,
    chart: str,
    output: str,
    sheet: str | None = None,
    aliases: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    checkpoint: str | None = None,
    resends: bool = False,
) -> StreamingQuery:
    """Write an import workbook under `output` for each new file under `source`.

    Every upload, rejected or not, gets one row in the report (see `get_report_table`), even if the checkpoint is lost.
    Files must arrive atomically and are read once, so a corrected export needs a new path. The chart is read at startup.

    With `resends`, a file whose size or modification time changes counts as a new upload and gets its own report row.
    Its previous workbook is moved to `_superseded`, even if the new upload is rejected, so that a withdrawn version
    cannot be billed. If a file is overwritten several times between two polls, only the latest version is processed.
    """
    inbox = Inbox(
        spark,
        source,
        output,
        load_account_book(spark, chart, aliases, rules),
        sheet,
        resends,
    )
    return inbox.watch(every, files_per_batch, checkpoint)
