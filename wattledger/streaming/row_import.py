"""Incremental import for exports whose rows arrive across batches and out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.text import empty_to_null, trimmed
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import (
    ROW_KEY,
    drop_blank_rows,
    number_contracts,
    filter_by_exports,
    with_row_block,
)
from wattledger.operators.lines import order_lines
from wattledger.rules import ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.stored import UpsertTable, AppendOnlyTable
from wattledger.streaming.sinks import start

_BLOCK_KEY_COLUMNS = ["source_id", "row_block"]


def _summarize_blocks(rows_df: DataFrame) -> DataFrame:
    """Return each row block's row count (`rows`), `first_row_no`, and `last` non-empty client with its row number."""
    client = empty_to_null(trimmed("client"))
    client_row = when(client.isNotNull(), struct("row_no", client.alias("client")))
    grouped = with_row_block(rows_df).groupBy(*_BLOCK_KEY_COLUMNS)
    return grouped.agg(
        count("*").alias("rows"),
        F.min("row_no").alias("first_row_no"),
        F.max(client_row).alias("last"),
    )


def _find_stale_blocks(
    summaries_df: DataFrame, batch_no: int, rules: ImportRules
) -> DataFrame:
    """Return the blocks whose order lines a batch may change, each with its `rows_above` and `client_above`.

    New rows shift all subsequent lines. Among earlier rows, only those previously treated as the footer can change.
    An export's stale blocks are therefore always its trailing blocks.
    """
    blocks_df = summaries_df.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.sum("rows").alias("rows"),
        F.sum(when(col("arrived_in") == batch_no, col("rows")).otherwise(0)).alias(
            "new_rows"
        ),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last").alias("last"),
    )
    export_window = Window.partitionBy("source_id")
    cumulative_window = export_window.orderBy("row_block")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    existing_row_count = F.sum(col("rows") - col("new_rows"))
    at_or_after_old_footer = (
        existing_row_count.over(export_window)
        - existing_row_count.over(cumulative_window)
        < rules.footer_rows
    )
    return blocks_df.select(
        *_BLOCK_KEY_COLUMNS,
        "first_row_no",
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_above"),
        F.max("last").over(preceding_window)["client"].alias("client_above"),
        (
            (F.sum("new_rows").over(cumulative_window) > 0) | at_or_after_old_footer
        ).alias("is_stale"),
    ).filter("is_stale")


class IncrementalOrderLines:
    """Maintains the order lines for all rows received so far in the Parquet table `<location>/lines`.

    Rows are stored in a table rather than in per-key streaming state, which would hold a whole export in one
    task. A second table summarises the row blocks, so a batch reads and recomputes only the blocks that it may
    have changed. When an export arrives in order, only its last blocks are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        account_book: AccountBook,
        partitions: int | None = None,
    ):
        self.book = account_book
        self.checkpoint = f"{location}/_checkpoint"
        self.rows = AppendOnlyTable(spark, f"{location}/rows")
        self.blocks = AppendOnlyTable(spark, f"{location}/blocks")
        self.lines = UpsertTable(
            spark, f"{location}/lines", _BLOCK_KEY_COLUMNS, partitions=partitions
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a batch of rows and upsert the order lines of the affected exports."""
        if self.lines.has_batch(batch_no):
            return
        with scratch_scope(batch_df.sparkSession):
            batch_df = drop_blank_rows(batch_df)
            new_blocks_df = materialize(
                _summarize_blocks(batch_df).withColumn(
                    "arrived_in", lit(batch_no).cast("long")
                )
            )
            self.rows.append(batch_no, batch_df.sortWithinPartitions(*ROW_KEY))
            self.blocks.append(batch_no, new_blocks_df)

            summaries_df = filter_by_exports(
                self.blocks.read(), new_blocks_df.select("source_id").distinct()
            )
            stale_blocks_df = materialize(
                _find_stale_blocks(summaries_df, batch_no, self.book.rules)
            )
            first_block = F.min(
                struct("first_row_no", "rows_above", "client_above")
            ).alias("first")
            tail_starts_df = materialize(
                stale_blocks_df.groupBy("source_id")
                .agg(first_block)
                .select("source_id", "first.*")
            )
            tail_rows_df = filter_by_exports(
                self.rows.read(), tail_starts_df.select("source_id", "first_row_no")
            )
            # The recomputed tail is the whole export or at least `footer_rows` long, so it contains the full footer.
            contracts_df = number_contracts(
                tail_rows_df, self.book.rules, tail_starts_df.drop("first_row_no")
            ).withColumns(
                {
                    "contract_no": col("contract_no") + col("rows_above"),
                    "previous_client": coalesce("previous_client", "client_above"),
                }
            )
            self.lines.upsert(
                batch_no,
                order_lines(contracts_df, self.book, "row_block"),
                cleared=stale_blocks_df,
                all_cleared=True,
            )

    def follow(
        self, rows_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of export rows."""
        return start(
            rows_df.sparkSession,
            rows_df.writeStream.foreachBatch(self.apply),
            self.checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the stored order lines."""
        return self.lines.read().drop("row_block")
