"""Plain partitioned Parquet tables that merges and streams update incrementally.

Spark, PyArrow or any other Parquet reader sees each current row exactly once, without depending on this
library. Partitions are written to a hidden staging path and then renamed into place, so an interrupted job leaves
no partial partition and replayed batches are detected. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from wattledger.operators.lookups import Lookup
from wattledger.partitions import target_task_count
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.published import OutputFolder

PARTITIONS_PER_TASK = 2
# Once partitions average this many files, a batch compacts the partitions that it rewrites.
FILES_PER_PARTITION = 4

_BATCH = "batch_no"
_HASH = "key_hash_mod_"
_APPLIED = "_applied"


class _BatchedTable:
    """A table that commits each numbered batch once. Batch numbers must be non-negative and increasing."""

    _batches_in = ""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = OutputFolder(spark, location)
        self.folder.require_own("")

    def next_batch_no(self) -> int:
        """Return the lowest batch number that the table still accepts."""
        name_parts = (
            name.partition("=") for name in self.folder.names(self._batches_in)
        )
        return (
            max(
                (int(value) for column, _, value in name_parts if column == _BATCH),
                default=-1,
            )
            + 1
        )

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch is already committed."""
        return batch_no < self.next_batch_no()

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.next_batch_no() > 0

    def _accept(self, staging_path: str, batch_no: int) -> None:
        self.folder.mark("")
        self.folder.rename(staging_path, f"{self._batches_in}/{_BATCH}={batch_no}")

    def _partitioned_rows(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.folder.uri}")
        return self.spark.read.parquet(self.folder.uri)


class AppendOnlyTable(_BatchedTable):
    """An append-only table with one `batch_no=N` partition per batch."""

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch of rows, unless it is already committed."""
        if not self.has_batch(batch_no):
            self._accept(self.folder.draft(df), batch_no)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches do not change the returned DataFrame."""
        return self._partitioned_rows().drop(_BATCH)


class UpsertTable(_BatchedTable):
    """A table in which each batch replaces all rows for the keys it contains. Keys must not be null.

    Rows are hash-partitioned by key, as in `key_hash_mod_16=3`, and a batch reads and rewrites only the affected
    partitions. This works like Spark's dynamic partition overwrite, except that old partitions are archived in
    `_superseded` and an interrupted commit resumes from the newly written partitions instead of recomputing them.

    `partitions` sets the partition count of a new table (by default a few per task) and cannot be changed later.
    It should far exceed the number of keys per batch. For skewed keys, pass a `spread_by` column to salt them with.
    """

    _batches_in = _APPLIED

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        spread_by: Column | None = None,
        partitions: int | None = None,
    ):
        super().__init__(spark, location)
        self.key, self.spread_by = list(key), spread_by
        names = self.folder.names() + self.folder.names(self._last_accepted())
        partition_columns = (
            name.partition("=")[0] for name in names if name.startswith(_HASH)
        )
        self._column = next(
            partition_columns,
            f"{_HASH}{partitions or PARTITIONS_PER_TASK * target_task_count(spark)}",
        )

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch is already committed. Writer only: first completes any interrupted commit."""
        self._move_in()
        return super().has_batch(batch_no)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions of the keys in `near`.

        Consume the result before the next batch is applied.
        """
        df = self._partitioned_rows()
        if near is not None:
            df = df.filter(col(self._column).isin(self._partitions_of(near)))
        return df.drop(self._column)

    def upsert(
        self,
        batch_no: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
        all_cleared: bool = False,
    ) -> None:
        """Replace all rows for the keys in `df`, unless the batch is already committed.

        Existing rows for the keys in `cleared` are deleted even if `df` has no replacements. Set `all_cleared` if
        `cleared` includes every key in `df`. This avoids materializing `df` first to determine its keys.
        """
        if self.has_batch(batch_no):
            return
        with scratch_scope(self.spark):
            key_dfs = [] if cleared is None else [cleared]
            if not (key_dfs and all_cleared):
                df = materialize(df)
                key_dfs.append(df)
            keys = Lookup.stored(
                reduce(
                    DataFrame.union, (key_df.select(*self.key) for key_df in key_dfs)
                ).distinct()
            )
            updated, affected_partitions = self._placed(df), self._partitions_of(
                keys.table
            )
            if self.exists():
                updated = updated.unionByName(
                    self._without(affected_partitions, keys).select(*updated.columns)
                )
            else:
                affected_partitions.append(0)
            self._accept(self._draft(updated, affected_partitions), batch_no)
        self._move_in()

    def merge(
        self,
        batch_no: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge `changes` into a table with one row per key, inserting new keys and updating existing ones.

        `combine` reduces the changes and existing rows, which have the same columns, to one row per key.
        """
        if self.has_batch(batch_no):
            return
        with scratch_scope(self.spark):
            if self.exists():
                changes = materialize(combine(changes))
                changes = changes.unionByName(
                    self.read(near=changes).join(changes, self.key, "left_semi")
                )
            self.upsert(batch_no, combine(changes))

    def _partition(self) -> Column:
        # Cast to string so that a key has the same hash whether it arrives as int or bigint.
        key_columns = (col(name).cast("string") for name in self.key)
        return pmod(
            xxhash64(*key_columns), lit(int(self._column.removeprefix(_HASH)))
        ).cast("int")

    def _partitions_of(self, keys: DataFrame) -> list[int]:
        return keys.agg(collect_set(self._partition())).first()[0]

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to limit the number of files per partition."""
        return df.withColumn(self._column, self._partition()).hint(
            "rebalance", self._column
        )

    def _without(self, affected_partitions: list[int], keys: Lookup) -> DataFrame:
        """Return the rows in `affected_partitions` that do not match `keys`, ready to write like `_placed` output.

        These rows are already partitioned, so they are shuffled only if neither the removed nor the retained keys
        can be broadcast, or to compact the small files left by earlier batches.
        """
        existing = self._partitioned_rows().filter(
            col(self._column).isin(affected_partitions)
        )
        how = "anti"
        if not keys.is_small:
            existing_keys = materialize(existing.select(*self.key).distinct())
            keys = Lookup.stored(existing_keys.join(keys.table, self.key, "semi"))
            if (
                not keys.is_small
                and (
                    retained_keys := Lookup.stored(
                        existing_keys.join(keys.table, self.key, "anti")
                    )
                ).is_small
            ):
                keys, how = retained_keys, "semi"
        if keys.is_small:
            join_on = (
                [existing[name].eqNullSafe(keys.table[name]) for name in self.key]
                if how == "semi"
                else self.key
            )
            retained = existing.join(keys.hinted(), join_on, how)
            partition_count = sum(
                name.startswith(_HASH) for name in self.folder.names()
            )
            return (
                retained
                if len(existing.inputFiles()) < FILES_PER_PARTITION * partition_count
                else self._placed(retained)
            )
        if self.spread_by is None:
            return self._placed(existing.join(keys.table, self.key, how))
        salted = existing.withColumn("_slice", F.hash(self.spread_by))
        return self._placed(keys.join_by_part(salted, self.key, "_slice", how))

    def _draft(self, df: DataFrame, affected_partitions: list[int]) -> str:
        """Stage the next version of `affected_partitions`. A partition with no remaining rows is an empty folder."""
        staging_path = self.folder.draft(df, partition_by=self._column)
        expected_dirs = {
            f"{self._column}={partition}" for partition in affected_partitions
        }
        written_dirs = {
            name for name in self.folder.names(staging_path) if name.startswith(_HASH)
        }
        if not written_dirs <= expected_dirs:
            raise ValueError("Some rows have keys that are not among the cleared ones.")
        for name in expected_dirs - written_dirs:
            if name.endswith("=0"):
                # Partition 0 always has a file so that readers can infer the schema of an empty table.
                df.drop(self._column).limit(0).write.parquet(
                    f"{self.folder.uri}/{staging_path}/{name}"
                )
            else:
                self.folder.make_folder(f"{staging_path}/{name}")
        return staging_path

    def _last_accepted(self) -> str:
        return f"{_APPLIED}/{_BATCH}={self.next_batch_no() - 1}"

    def _move_in(self) -> None:
        committed_path = self._last_accepted()
        for name in self.folder.names(committed_path):
            if name.startswith(_HASH):
                self.folder.rename(f"{committed_path}/{name}", name)
