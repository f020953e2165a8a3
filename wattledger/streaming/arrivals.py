"""A streaming source that emits one row per file in an upload folder.

Spark's built-in file source would miss uploads. It skips names that start with '_' or '.', emits no row for an empty
file, ignores files moved in with an old timestamp, and tracks every path in a single JVM.

This source hashes the folder's top-level names into shards, and an offset holds a digest of each shard's files. In
each micro-batch, the executors list the shards whose digest changed. Files are then deduplicated using Spark's state
store, which is distributed across the executors and saved with the checkpoint.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattledger.partitions import target_task_count
from wattledger.sources.folders import ENTRIES_AT_ONCE, INTERNAL_FILES_PATTERN, Folder

NUM_SHARDS = 256
# Maximum files to inspect per poll. Above this, every shard is marked as changed and listed by the executors.
MAX_POLLED_FILES = 100_000

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "version": pa.string()}
)


def _shard_for_path(path: str) -> str:
    return str(zlib.crc32(path.partition("/")[0].encode()) % NUM_SHARDS)


class FolderReader(DataSourceStreamReader):
    """Emits each new or modified file in a folder at least once, and nothing while the offset is unchanged."""

    def __init__(self, folder: Folder, tasks: int):
        self.folder, self.tasks = folder, tasks

    def _files(self, wanted: Callable[[str], bool] = bool) -> Iterator[dict]:
        entries = self.folder.entries(recursive=True, wanted=wanted)
        return (
            entry
            for entry in entries
            if entry["size"] is not None
            and not re.search(INTERNAL_FILES_PATTERN, entry["path"])
        )

    def initialOffset(self) -> dict[str, int]:
        """Return the offset of an empty folder."""
        return {}

    def latestOffset(self) -> dict[str, int]:
        """Return a digest of each non-empty shard that is independent of listing order."""
        digests, files = {}, self._files()
        for path, version in (
            (file["path"], file["version"]) for file in islice(files, MAX_POLLED_FILES)
        ):
            digest = int.from_bytes(
                hashlib.blake2b(f"{version} {path}".encode(), digest_size=16).digest()
            )
            digests[_shard_for_path(path)] = (
                digests.get(_shard_for_path(path), 0) ^ digest
            )
        return (
            digests
            if next(files, None) is None
            else dict.fromkeys(map(str, range(NUM_SHARDS)), uuid.uuid4().int)
        )

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        """Assign the changed shards to input partitions round-robin."""
        changed_shards = sorted(
            shard for shard, digest in end.items() if start.get(shard) != digest
        )
        return [
            InputPartition(set(changed_shards[task :: self.tasks]))
            for task in range(min(self.tasks, len(changed_shards)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Recursively list the files in the partition's shards."""
        files = self._files(lambda path: _shard_for_path(path) in partition.value)
        return (
            pa.RecordBatch.from_pylist(batch, _FILE_SCHEMA)
            for batch in batched(files, ENTRIES_AT_ONCE)
        )


class FolderSource(DataSource):
    """The `folder_files` data source. Options: `uri` (full folder URI) and `tasks` (maximum number of listing tasks)."""

    @classmethod
    def name(cls) -> str:
        """Return the format name to pass to `readStream.format`."""
        return "folder_files"

    def schema(self) -> StructType:
        """Return the source schema: each file's relative `path`, `size` and `version`."""
        return from_arrow_schema(_FILE_SCHEMA)

    def streamReader(self, schema: StructType) -> FolderReader:
        """Create a stream reader for the configured folder."""
        return FolderReader(Folder(self.options["uri"]), int(self.options["tasks"]))


def stream_new_files(
    spark: SparkSession, folder: Folder, resends: bool = False
) -> DataFrame:
    """Stream the same rows as `list_files`, emitting each path exactly once, in the first batch after it arrives.

    With `resends`, a path is emitted again for each new `version` of its file.
    File contents are not loaded until `scan_sheets` opens them, so a processed upload is never reread.
    """
    spark.dataSource.register(FolderSource)
    files_df = spark.readStream.format(FolderSource.name()).load(
        uri=folder.uri, tasks=target_task_count(spark)
    )
    return files_df.dropDuplicates(
        ["path", "version"] if resends else ["path"]
    ).withColumn("source_id", col("path"))
