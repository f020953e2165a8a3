"""Group integer columns by shard over multiple steps, using little more disk space than one copy of the data.

Between steps, the columns are staged in a Parquet table as compressed chunks, partitioned into a few groups of
shards (lots). A step runs one Spark job per lot. Only that lot is shuffled, and its files are deleted as soon as
its output is written.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.arrays import release_memory, run_bounds
from wattledger.llm.packing import pack_small, unpack_small
from wattledger.scratch import hadoop_path, create_scratch_folder, shuffles_freed

KEY_BITS = 62
MAX_LOTS = 8
MIN_SHARDS_PER_LOT = 8
SHARDS_PER_TASK = 4

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "step": pa.string(),
        "lot": pa.int32(),
        "shard": pa.int32(),
        "columns": pa.list_(pa.binary()),
    }
)
CHUNK_SCHEMA = from_arrow_schema(_CHUNK_ARROW_SCHEMA)


@dataclass(frozen=True)
class Step:
    """The partitioning of a step's input: `shards` equal key ranges, grouped into `lots` partitions."""

    name: str
    shards: int
    lots: int

    @classmethod
    def of(cls, name: str, n_shards: int) -> "Step":
        """Create a step with as many lots as `MIN_SHARDS_PER_LOT` and `MAX_LOTS` allow, and at least one."""
        return cls(
            name, n_shards, max(min(n_shards // MIN_SHARDS_PER_LOT, MAX_LOTS), 1)
        )

    def addressed(
        self, shard_ids: np.ndarray, *packed_columns: list[bytes]
    ) -> pa.Table:
        """Build one chunk per shard id from columns that are already packed."""
        lot_ids = shard_ids * self.lots // self.shards
        return pa.table(
            [
                [self.name] * len(shard_ids),
                lot_ids,
                shard_ids,
                list(zip(*packed_columns)),
            ],
            schema=_CHUNK_ARROW_SCHEMA,
        )

    def pieces(self, keys: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
        """Partition 64-bit columns into chunks by the shard of each row's key, preserving row order within a chunk."""
        shard_ids = (keys >> KEY_BITS - 31) * self.shards >> 31
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        bounds = run_bounds(shard_ids[order])
        return self.addressed(
            shard_ids[order[bounds[:-1]]],
            *(pack_small(column[order], bounds) for column in columns),
        )


def opened(chunks: pa.Table) -> Iterator[np.ndarray]:
    """Unpack each chunk into a matrix with one row per column."""
    arrays = unpack_small(
        packed for columns in chunks["columns"] for packed in columns.as_py()
    )
    return (
        np.stack(list(islice(arrays, len(columns)))) for columns in chunks["columns"]
    )


class StagingArea:
    """A dedicated scratch directory that holds the input chunks of pending steps."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_folder(spark)

    def add(self, chunks: DataFrame) -> None:
        """Append rows with the schema `CHUNK_SCHEMA` to the staging table."""
        with shuffles_freed(self.spark):
            chunks.write.parquet(
                self._folder,
                mode="append",
                partitionBy=["step", "lot"],
                compression="none",
            )

    def take(self, step: Step) -> Iterator[DataFrame]:
        """Yield the chunks of each non-empty lot. A lot's files are deleted when the next lot is requested."""
        for lot in range(step.lots):
            filesystem, path = hadoop_path(
                self.spark, f"{self._folder}/step={step.name}/lot={lot}"
            )
            if filesystem.exists(path):
                yield self.spark.read.schema(CHUNK_SCHEMA[2:]).parquet(path.toString())
                filesystem.delete(path, True)

    def take_shards(self, step: Step) -> Iterator[GroupedData]:
        """Like `take`, but with each lot evenly repartitioned and grouped by shard."""
        shards_per_lot = math.ceil(step.shards / step.lots)
        n_tasks = max(
            math.ceil(shards_per_lot / SHARDS_PER_TASK),
            min(shards_per_lot, self.spark.sparkContext.defaultParallelism),
        )
        return (
            lot_df.repartitionById(n_tasks, "shard").groupBy("shard")
            for lot_df in self.take(step)
        )

    def run(
        self, step: Step, transform: Callable[[pa.Table], Iterator[pa.Table]]
    ) -> None:
        """Consume a step's chunks by applying `transform` to each shard, and stage the output for later steps."""

        def process_shard(chunks: pa.Table) -> pa.Table:
            output = pa.concat_tables(
                [_CHUNK_ARROW_SCHEMA.empty_table(), *transform(chunks)]
            )
            release_memory()
            return output

        for grouped_chunks in self.take_shards(step):
            self.add(grouped_chunks.applyInArrow(process_shard, CHUNK_SCHEMA))
