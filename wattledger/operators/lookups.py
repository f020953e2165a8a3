"""Many-to-one joins that broadcast small lookup tables and fall back to salting for large ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from wattledger.partitions import target_task_count
from wattledger.scratch import materialize, materialize_observed

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20
SALTS = 64


def _row_bytes(table: DataFrame) -> Column:
    size = lit(8 * len(table.columns)).cast("long")
    for index, field in enumerate(table.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(table[index]), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += coalesce(octet_length(table[index].cast("string")), lit(0))
    return size


def _within_broadcast_limits(rows: int, size: int | None) -> bool:
    return rows <= MAX_BROADCAST_ROWS and (size or 0) <= MAX_BROADCAST_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's row count and byte size, computed on the executors, fit the broadcast limits."""
    return _within_broadcast_limits(
        *table.agg(count("*"), F.sum(_row_bytes(table))).first()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast limits. Intended for join keys without skew."""
    return broadcast(table) if fits_broadcast(table) else table


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, computed and sized once for use in many-to-one joins."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Create a lookup in memory if the table fits the broadcast limits, otherwise in shared storage."""
        # A single task measures the first rows and returns all of them if they fit, or none otherwise.
        head = table.limit(MAX_BROADCAST_ROWS + 1).coalesce(1)
        window = Window.partitionBy(spark_partition_id())
        row_count = count("*").over(window)
        size_bytes = F.sum(_row_bytes(head)).over(window)
        flagged = head.withColumn(
            "_fits",
            (row_count <= MAX_BROADCAST_ROWS) & (size_bytes <= MAX_BROADCAST_BYTES),
        )
        if (arrow_table := flagged.filter("_fits").drop("_fits").toArrow()).num_rows:
            return cls(
                table.sparkSession.createDataFrame(arrow_table, table.schema),
                is_small=True,
            )
        return cls(materialize(table), is_small=False)

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup in shared storage, measuring it during the write. Use for tables that grow with the data."""
        materialized, metrics = materialize_observed(
            table, rows=count("*"), size=F.sum(_row_bytes(table))
        )
        return cls(materialized, _within_broadcast_limits(**metrics))

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small. Intended for join keys without skew."""
        return broadcast(self.table) if self.is_small else self.table

    def join_by_part(
        self, rows: DataFrame, on: Sequence[str], part: str, how: str = "inner"
    ) -> DataFrame:
        """Join the lookup to `rows`, using a broadcast join if it is small and `salted_join` otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, part, how)

    def join_by_block(
        self, rows: DataFrame, on: Sequence[str], block: str, last_block: str
    ) -> DataFrame:
        """Inner-join a lookup containing each key's `last_block` to rows with a 0-based `block` index.

        If the lookup is too large to broadcast, each of its rows is replicated once per block of its key, capped
        at the task count. Unlike `salted_join`, this needs no extra pass over `rows` to find the distinct blocks.
        """
        if self.is_small:
            return rows.join(broadcast(self.table.drop(last_block)), list(on))
        num_salts = target_task_count(rows.sparkSession)
        zero = lit(0).cast("long")
        max_salt = least(greatest(last_block, zero), lit(num_salts - 1))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(zero, max_salt))
        ).drop(last_block)
        salted = rows.withColumn("_salt", greatest(block, zero) % num_salts)
        return salted.join(replicated.hint("merge"), [*on, "_salt"]).drop("_salt")

    def subset(self, condition: Column, *columns: Column | str) -> "Lookup":
        """Filter and project the lookup without recomputing its size."""
        return Lookup(self.table.filter(condition).select(*columns), self.is_small)

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        salt_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join the lookup to `rows`. If it is too large to broadcast, salt the join key with a hash of `salt_by`."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        salted = rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(SALTS)))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], part: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table that grows with the data, using the `part` column of `rows` as the salt.

    Each lookup row is replicated once per salt value present for its key, so only skewed keys add overhead.
    """
    replicated = rows.select(*on, part).distinct().join(table, list(on))
    return rows.join(replicated, [*on, part], how)


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], part: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the table's measured size fits the limits, otherwise `salted_join`."""
    return Lookup(table, fits_broadcast(table)).join_by_part(rows, on, part, how)
