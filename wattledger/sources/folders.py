"""List, read and write whole files on shared storage from the executors.

Spark's built-in file index holds every path in one JVM and skips empty files and names that start with '_' or '.'.
An inbox may contain millions of uploads, each of which needs a status, so listing runs as a Spark job instead.
"""

import io
import math
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    octet_length,
    substr,
    substring,
    when,
    zeroifnull,
)

from wattledger.errors import StorageError
from wattledger.partitions import spread, target_task_count
from wattledger.scratch import materialize, qualify_path
from wattledger.sources.published import SUPERSEDED

REPORT = "_report"
CHECKPOINT = "_checkpoint"
RETIRED = f"{SUPERSEDED}/workbooks"
MAX_NAME_BYTES = 255
# Target input size per task. Each file adds `OPENING_BYTES` to account for the cost of opening it.
TASK_BYTES, OPENING_BYTES = 16 << 20, 4 << 10
# Maximum number of bytes fetched from a file in one read.
FETCH_SIZE_BYTES = 16 << 20
# Target Arrow batch size for file contents. A default batch holds thousands of files, copied several times in memory.
CONTENT_BATCH_BYTES = 2 << 20
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_DISTRIBUTED_LISTING_LEVELS = 2
ENTRIES_AT_ONCE = 10_000
# Matches this library's internal files in its output folders. Of those, only archived workbooks have Excel extensions.
INTERNAL_FILES_PATTERN = rf"(?s)(\A|/)(({REPORT}|{CHECKPOINT}|_staging-[0-9a-f]{{32}})/(?!.*\.(?i:xls.)(?!.))|{RETIRED}-[0-9a-f]{{32}}/)"


class _RangeReader(io.RawIOBase):
    """A seekable file reader that fetches only the requested byte ranges."""

    def __init__(self, native_file: pa.NativeFile):
        self._stored = native_file
        self._size = native_file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = min(
            max((0, self._position, self._size)[whence] + offset, 0), self._size
        )
        return self._position

    def read(self, size: int = -1) -> bytes:
        start = self._position
        if (
            size := self.seek(self._size if size < 0 else start + size) - start
        ) > FETCH_SIZE_BYTES:
            raise MemoryError("its table of contents is too long")
        try:
            return self._stored.read_at(size, start)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._stored.close()


def _is_symlink_cycle(link: Path) -> bool:
    """Return whether traversing the symlink's target would reach the same symlink again."""
    return any(
        parent.resolve().is_relative_to(link.resolve()) for parent in link.parents
    )


def _get_size_and_mtime(entry: os.DirEntry) -> tuple[int | None, int | None]:
    """Return the size and modification time of a file, or (None, None) for a folder.

    Broken and cyclic symlinks are listed as empty files so that they still get a status.
    """
    if entry.is_symlink() and (
        not os.path.exists(entry) or _is_symlink_cycle(Path(os.fsdecode(entry)))
    ):
        return 0, entry.stat(follow_symlinks=False).st_mtime_ns
    return (
        (None, None)
        if entry.is_dir()
        else (entry.stat().st_size, entry.stat().st_mtime_ns)
    )


@dataclass(frozen=True)
class Folder:
    """A serializable folder handle for use in tasks. All paths passed to its methods are relative to the folder."""

    uri: str
    # Directory for temporary files before they are renamed to their final path.
    staging: str = ""

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Return the folder at `location`, resolved the same way as in Spark."""
        return cls(qualify_path(spark, location).rstrip("/"))

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, root = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", self.uri, re.DOTALL
        ).groups("")
        if scheme == "file":
            return fs.LocalFileSystem(), root
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(root)}"
        )

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"{path!r} lies outside {self.uri}")
        filesystem, root = self._opened
        return filesystem, posixpath.join(root, path)

    def relative(self, uri: str) -> Column:
        """Convert a column of full URIs to a `path` column relative to this folder."""
        return substr(uri, lit(len(self.uri) + 2)).alias("path")

    def holds(self, other: "Folder") -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def exists(self, path: str = "") -> bool:
        """Return whether a file or folder exists at `path`."""
        filesystem, location = self._locate(path)
        return filesystem.get_file_info(location).type != fs.FileType.NotFound

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        filesystem, location = self._locate(path)
        return filesystem.get_file_info(location).is_file

    def _children(
        self, path: str, wanted: Callable[[str], bool]
    ) -> Iterator[tuple[str, int | None, int | None]]:
        filesystem, location = self._locate(path)
        if filesystem.type_name != "local":
            listing = filesystem.get_file_info(
                fs.FileSelector(location, allow_not_found=True)
            )
            children = (
                (posixpath.join(path, info.base_name), info.size, info.mtime_ns)
                for info in listing
            )
            yield from (child for child in children if wanted(child[0]))
            return
        # Use scandir because PyArrow loads the whole directory listing eagerly. Files may be deleted during the scan.
        with suppress(FileNotFoundError), os.scandir(location.encode()) as listing:
            for entry in listing:
                if wanted(
                    child := posixpath.join(path, entry.name.decode(errors="replace"))
                ):
                    with suppress(FileNotFoundError):
                        yield child, *_get_size_and_mtime(entry)

    def entries(
        self,
        path: str = "",
        recursive: bool = False,
        wanted: Callable[[str], bool] = bool,
    ) -> Iterator[dict]:
        """Yield the `path` and `size` (None for a folder) of each entry in `path`, one directory at a time.

        The `wanted` predicate filters direct children only. A file's `version` changes whenever its
        size or modification time does.
        """
        for child, size, mtime in self._children(path, wanted):
            yield {"path": child, "size": size, "version": f"{size}@{mtime}"}
            if recursive and size is None:
                yield from self.entries(child, recursive)

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading. Small files are loaded into memory; large files use range reads."""
        filesystem, location = self._locate(path)
        # Opening a named pipe would block indefinitely, waiting for a writer.
        if filesystem.type_name == "local" and not os.path.isfile(location.encode()):
            raise FileNotFoundError(f"There is no regular file at {location}")
        native_file = filesystem.open_input_file(location)
        if native_file.size() > FETCH_SIZE_BYTES:
            return _RangeReader(native_file)
        with native_file:
            return io.BytesIO(native_file.read())

    def write(self, path: str, content: bytes | BinaryIO) -> None:
        """Create or replace a file atomically, so that a retried or lost task leaves no partial file at `path`."""
        temp_path = posixpath.join(self.staging, f".{uuid.uuid4().hex}.partial")
        (filesystem, _), (_, location) = self._locate(path), self._locate(temp_path)
        filesystem.create_dir(posixpath.dirname(location))
        with filesystem.open_output_stream(location, compression=None) as stream:
            shutil.copyfileobj(
                io.BytesIO(content) if isinstance(content, bytes) else content,
                stream,
                FETCH_SIZE_BYTES,
            )
        self.move(temp_path, path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file to `new_path`, overwriting any existing file."""
        (filesystem, source), (_, target) = self._locate(path), self._locate(new_path)
        filesystem.create_dir(posixpath.dirname(target))
        if filesystem.type_name == "hdfs" and self.exists(new_path):
            # HDFS cannot rename onto an existing file, so copy instead. A task retry repairs an interrupted copy.
            filesystem.copy_file(source, target)
        else:
            filesystem.move(source, target)

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Write through a per-run staging directory, deleted on exit along with any files left by lost tasks."""
        staging = f"_staging-{uuid.uuid4().hex}"
        filesystem, location = self._locate(staging)
        filesystem.create_dir(location)
        try:
            yield replace(self, staging=staging)
        finally:
            filesystem.delete_dir(location)


def split_location(spark: SparkSession, location: str) -> tuple[Folder, str]:
    """Split `location` into its parent folder and base name."""
    parent, name = posixpath.split(qualify_path(spark, location))
    return Folder(parent), name


def truncate_file_name(stem: Column, suffix: str = "") -> Column:
    """Join `stem` and `suffix`. If the name exceeds `MAX_NAME_BYTES`, truncate the stem and append its hash."""
    name = concat(stem, lit(suffix))
    truncated_name = concat(substring(stem, 1, 48), lit("~"), md5(stem), lit(suffix))
    return when(octet_length(name) <= MAX_NAME_BYTES, name).otherwise(truncated_name)


def single_file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-row file listing for `path`."""
    return spark.range(1, numPartitions=1).select(
        lit(path).alias("source_id"), lit(path).alias("path")
    )


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list the `path` and `size` of every file, using the path as its `source_id`.

    Only this library's internal files, such as reports, checkpoints and staged files, are excluded. The top
    levels are listed one at a time and repartitioned so that subfolders are traversed in parallel. The listing
    is materialized eagerly, so files that arrive later do not change the result.
    """

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null()
            folder_paths = batch["path"].filter(batch["size"].is_null()).to_pylist()
            children = (
                entry
                for path in folder_paths
                for entry in folder.entries(path, recursive)
            )
            yield from (
                pa.RecordBatch.from_pylist(chunk, batch.schema)
                for chunk in batched(children, ENTRIES_AT_ONCE)
            )

    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(None).cast("long").alias("size")
    )
    for _ in range(_DISTRIBUTED_LISTING_LEVELS):
        entries = spread(
            entries.mapInArrow(
                partial(expand_folders, recursive=False), entries.schema
            ),
            "path",
        )
    files = entries.mapInArrow(
        partial(expand_folders, recursive=True), entries.schema
    ).dropna()
    return materialize(
        files.filter(~col("path").rlike(INTERNAL_FILES_PATTERN))
    ).withColumn("source_id", col("path"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on the file count and, if the column is present, the total `size`."""
    size = zeroifnull("size") if "size" in files.columns else lit(0)
    file_count, total_bytes = files.agg(
        count("*"), zeroifnull(F.sum(size + OPENING_BYTES))
    ).first()
    task_count = max(
        math.ceil(total_bytes / TASK_BYTES), target_task_count(files.sparkSession)
    )
    return files.repartition(max(min(task_count, file_count), 1))


def for_each(rows: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` on the values of each row. Unlike `foreach`, this reuses the running Arrow workers."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                action(*(value.as_py() for value in values))
        yield from ()

    rows.mapInArrow(apply_action, rows.schema).write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def small_batches(spark: SparkSession, size: int | None = None) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `size` bytes, which defaults to `CONTENT_BATCH_BYTES`."""
    previous_size = spark.conf.get(BATCH_SIZE_SETTING, None)
    size = size or CONTENT_BATCH_BYTES
    spark.conf.set(BATCH_SIZE_SETTING, size)
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(BATCH_SIZE_SETTING)
        elif previous_size != str(size):
            spark.conf.set(BATCH_SIZE_SETTING, previous_size)


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's `content` to its `path`. Each task buffers a few megabytes, or one large file, at a time."""
    with small_batches(files.sparkSession), folder.staged() as target:
        for_each(files.select("path", "content"), target.write)
