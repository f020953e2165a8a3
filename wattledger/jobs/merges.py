"""Incrementally updated tables. Batches are idempotent, and results do not depend on how the input is batched."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, least, lit, struct, zeroifnull

from wattledger.functions import terms
from wattledger.operators.accounts import AccountBook
from wattledger.operators.chart import (
    CHART_KEY,
    edits_to_states,
    index_to_states,
    latest_states,
    states_to_index,
)
from wattledger.operators.contracts import (
    ROW_KEY,
    drop_footer,
    number_contracts,
    row_block,
    filter_by_exports,
    select_with_deal_key,
)
from wattledger.operators.deliveries import (
    EXPORT_ORDER,
    deliveries,
    get_latest_versions,
)
from wattledger.operators.lines import order_lines
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.stored import UpsertTable, AppendOnlyTable

CHART_PARTITIONS = 4


def split_into_batches(
    rows: DataFrame, order_col: Column, num_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split a backlog into `num_batches` numbered batches covering equal-width ranges of the numeric `order_col`."""
    low, high = rows.agg(
        zeroifnull(F.min(order_col)), zeroifnull(F.max(order_col))
    ).first()
    batch_col = least(
        floor((order_col - float(low)) * num_batches / float(high - low + 1)) + 1,
        lit(num_batches),
    )
    return (
        (batch_no, rows.filter(batch_col == batch_no))
        for batch_no in range(1, num_batches + 1)
    )


class CurrentOrderLines:
    """Order lines from the latest export of each `file_path`, stored in the Parquet table `<location>/lines`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        book: AccountBook,
        partitions: int | None = None,
    ):
        self.book = book
        self.lines = UpsertTable(
            spark, f"{location}/lines", ["file_path"], row_block(), partitions
        )
        self.versions = UpsertTable(spark, f"{location}/versions", ["file_path"])

    def apply(self, batch_no: int, log: DataFrame, rows: DataFrame) -> None:
        """Apply a batch of log rows. `rows` must contain the exports they refer to.

        A newer version replaces all lines for its path, even if it is empty. An older version is ignored.
        """
        # Versions are written last, so a retry after a partial failure selects the same exports.
        if self.versions.has_batch(batch_no):
            return
        new_exports = get_latest_versions(deliveries(log))
        if self.versions.exists():
            stored_versions = self.versions.read().select(
                "file_path", struct(*EXPORT_ORDER).alias("stored")
            )
            is_newer = isnull("stored") | (struct(*EXPORT_ORDER) > col("stored"))
            new_exports = (
                new_exports.join(stored_versions, "file_path", "left")
                .filter(is_newer)
                .drop("stored")
            )
        with scratch_scope(rows.sparkSession):
            new_exports = materialize(new_exports)
            contracts = number_contracts(
                filter_by_exports(rows, new_exports.select("source_id")),
                self.book.rules,
                new_exports,
            )
            lines = order_lines(contracts, self.book, "file_path")
            self.lines.upsert(batch_no, lines, cleared=new_exports, all_cleared=True)
            self.versions.upsert(batch_no, new_exports)

    def read(self) -> DataFrame:
        """Return the stored order lines."""
        return self.lines.read()


def _latest_deal_state(sightings: DataFrame) -> DataFrame:
    latest_record = F.max(
        struct(*EXPORT_ORDER, "row_no", "account_name", "end_date", "amount")
    ).alias("last")
    return (
        sightings.groupBy(*terms.DEAL_KEY)
        .agg(
            latest_record,
            F.min("first_seen").alias("first_seen"),
            F.sum("times_seen").alias("times_seen"),
        )
        .select(*terms.DEAL_KEY, "last.*", "first_seen", "times_seen")
    )


class DealRegister:
    """The latest state, first-seen time and occurrence count of every deal, stored in `<location>/deals`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: ImportRules = DEFAULT_RULES,
        partitions: int | None = None,
    ):
        self.rules = rules
        self.deals = UpsertTable(
            spark, f"{location}/deals", terms.DEAL_KEY, partitions=partitions
        )
        self.merged_exports = AppendOnlyTable(spark, f"{location}/exports")

    def apply(self, batch_no: int, log: DataFrame, rows: DataFrame) -> None:
        """Merge a batch of log rows, skipping exports already merged. `rows` must contain the batch's exports."""
        # Merged exports are recorded last, so a retry after a partial failure selects the same exports.
        if self.merged_exports.has_batch(batch_no):
            return
        new_exports = deliveries(log).select(*EXPORT_ORDER)
        if self.merged_exports.exists():
            new_exports = new_exports.join(
                self.merged_exports.read(), "source_id", "left_anti"
            )
        with scratch_scope(rows.sparkSession):
            new_exports = materialize(new_exports)
            deal_updates = select_with_deal_key(
                drop_footer(
                    materialize(filter_by_exports(rows, new_exports)), self.rules
                ),
                "export_time",
                *ROW_KEY,
                "account_name",
                terms.end_date(),
                terms.amount(),
                col("export_time").alias("first_seen"),
                lit(1).alias("times_seen"),
            )
            self.deals.merge(batch_no, deal_updates, _latest_deal_state)
            self.merged_exports.append(batch_no, new_exports.select("source_id"))

    def read(self) -> DataFrame:
        """Return the stored deals."""
        return self.deals.read().drop("export_time")


class StoredChart:
    """A chart index updated from a change feed of edits, stored in the Parquet table `<location>/index`.

    A state table keeps each label's latest edit, including tombstones, so that a late-arriving edit cannot undo it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.index = UpsertTable(
            spark, f"{location}/index", CHART_KEY, partitions=CHART_PARTITIONS
        )
        self.states = UpsertTable(
            spark, f"{location}/states", CHART_KEY, partitions=CHART_PARTITIONS
        )

    def start_from(self, index: DataFrame) -> None:
        """Store the initial index snapshot as batch 0."""
        self._merge(0, index_to_states(index))

    def apply(self, batch_no: int, edits: DataFrame) -> None:
        """Apply a batch of inserts, account ID updates and deletes."""
        self._merge(batch_no, edits_to_states(edits))

    def _merge(self, batch_no: int, changes: DataFrame) -> None:
        # The index is written last, so a retry after a partial failure derives it from the same states.
        if self.index.has_batch(batch_no):
            return
        with scratch_scope(changes.sparkSession):
            changes = materialize(changes)
            self.states.merge(batch_no, changes, latest_states)
            affected_states = self.states.read().join(changes, CHART_KEY, "left_semi")
            self.index.upsert(
                batch_no, states_to_index(affected_states), cleared=affected_states
            )

    def read(self) -> DataFrame:
        """Return the stored index, with the `edit_id` of the edit in effect for each edited label."""
        return self.index.read()
