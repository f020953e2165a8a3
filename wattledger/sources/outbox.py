"""Commit a job's workbooks to a folder as a unit, so that consumers never import failed or stale output.

Tasks first write to a staging directory. Once all files are staged, stale workbooks are archived in
`_superseded` and the staged files are moved into place. A manifest table in `_report` tells the next run which
files this library manages. All steps run on the executors and are idempotent, so an interrupted job can be rerun.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from wattledger.partitions import spread
from wattledger.scratch import materialize
from wattledger.sources.folders import (
    REPORT,
    RETIRED,
    Folder,
    repartition_files,
    for_each,
    small_batches,
)
from wattledger.sources.published import publish, read_published
from wattledger.sources.stored import AppendOnlyTable
from wattledger.sources.workbooks import MAX_SHEET_LINES, write_sheets


def content_digest(content: BinaryIO) -> str:
    """Return the SHA-256 digest that identifies a file's content in the manifest."""
    hasher = hashlib.sha256()
    while chunk := content.read(1 << 20):
        hasher.update(chunk)
    return hasher.hexdigest()


@dataclass(frozen=True)
class _DeliveryTasks:
    """Executor-side file operations for one run, used within a `Folder.staged` context."""

    folder: Folder
    attic: str = field(default_factory=lambda: f"{RETIRED}-{uuid.uuid4().hex}")

    def _draft_of(self, path: str) -> str:
        path_hash = hashlib.sha256(path.encode()).hexdigest()
        return f"{self.folder.staging}/{path_hash[:2]}/{path_hash}"

    def draft(self, path: str, content: bytes) -> None:
        self.folder.write(self._draft_of(path), content)

    def draft_copy(self, path: str, origin: Folder, source_path: str) -> str | None:
        """Stage a copy of a file and return its digest, or None if the source file no longer exists."""
        try:
            content = origin.open(source_path)
        except (FileNotFoundError, NotADirectoryError):
            return None
        with content:
            self.folder.write(self._draft_of(path), content)
        return self._digest(self._draft_of(path))

    def _digest(self, path: str) -> str:
        with self.folder.open(path) as content:
            return content_digest(content)

    def _holds(self, path: str, digest: str) -> bool:
        return self.folder.is_file(path) and self._digest(path) == digest

    def _save_other(self, path: str, digest: str) -> None:
        """Keep a copy of what is about to be replaced by other bytes, such as a workbook that was edited by hand."""
        try:
            content = self.folder.open(path)
        except FileNotFoundError:
            return
        with content:
            if content_digest(content) != digest:
                content.seek(0)
                self.folder.write(f"{self.attic}/{path}", content)

    def place(self, path: str, digest: str) -> None:
        self._save_other(path, digest)
        try:
            self.folder.move(self._draft_of(path), path)
        except FileNotFoundError:
            # Another attempt of this task may have already moved the file.
            if not self._holds(path, digest):
                raise

    def retire(self, path: str, digest: str) -> None:
        # Leave the file in place if it has been replaced or modified externally.
        with suppress(FileNotFoundError):
            if self._holds(path, digest):
                self.folder.move(path, f"{self.attic}/{path}")


def _run_on_executors(workbooks: DataFrame, step: Callable[[str, str], None]) -> None:
    for_each(spread(workbooks.select("path", "digest"), "path"), step)


@dataclass(frozen=True, eq=False)
class Outbox:
    """The destination for a run's workbooks.

    `replaces` selects which workbooks from previous runs are superseded: all, none, or those whose `source_id`
    matches a condition. They are tracked in the manifest table named by `record`, so jobs that share a folder
    but use different manifests do not affect each other's files.
    """

    folder: Folder
    replaces: Column | bool = True
    record: str = "written"

    def deliver(
        self,
        lines: DataFrame,
        targets: DataFrame,
        headers: dict[str, str],
        max_lines: int = MAX_SHEET_LINES,
    ) -> DataFrame:
        """Run `write_sheets`, commit its workbooks and return its materialized result.

        If writing fails, the existing output is unchanged.
        """
        with small_batches(lines.sparkSession):
            return self._commit(
                lambda delivery: write_sheets(
                    lines, targets, headers, delivery.draft, max_lines
                )
            )

    def deliver_copies(self, files: DataFrame, origin: Folder) -> DataFrame:
        """Copy each file from its `source_id` path in `origin` to its `path` in the outbox, committing all or none.

        Returns each file's `source_id`, `path` and `digest`. The last two are null if the source no longer exists.
        """
        inputs = repartition_files(files).select("source_id", "path")

        def stage_files(delivery: _DeliveryTasks) -> DataFrame:
            def copy_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    digests = [
                        delivery.draft_copy(row["path"], origin, row["source_id"])
                        for row in batch.to_pylist()
                    ]
                    yield batch.append_column("digest", pa.array(digests, pa.string()))

            copies = inputs.mapInArrow(
                copy_partition, "source_id string, path string, digest string"
            )
            return copies.withColumn("path", when(isnotnull("digest"), col("path")))

        return self._commit(stage_files)

    def _commit(self, stage_files: Callable[[_DeliveryTasks], DataFrame]) -> DataFrame:
        with self.folder.staged() as staged_folder:
            delivery = _DeliveryTasks(staged_folder)
            results = materialize(stage_files(delivery))
            staged_files = results.dropna(subset="path").select(
                col("source_id").cast("string"), "path", "digest"
            )
            if self.replaces is not False:
                self._take_over(delivery, staged_files)
            _run_on_executors(staged_files, delivery.place)
        return results

    def _take_over(self, delivery: _DeliveryTasks, staged_files: DataFrame) -> None:
        """Archive stale workbooks, then update the manifest. This order keeps every published file tracked."""
        report_dir = f"{self.folder.uri}/{REPORT}"
        manifest = staged_files
        if (
            previous := read_published(
                staged_files.sparkSession, report_dir, self.record
            )
        ) is not None:
            previous = previous.join(
                staged_files.select("path", col("digest").alias("successor")),
                "path",
                "left",
            )
            is_stale = isnotnull("successor") | lit(self.replaces)
            _run_on_executors(
                previous.filter(is_stale & ~col("digest").eqNullSafe(col("successor"))),
                delivery.retire,
            )
            manifest = staged_files.unionByName(
                previous.filter(~is_stale).drop("successor")
            )
        publish(manifest, report_dir, self.record)


@dataclass(frozen=True, eq=False)
class BatchOutbox(Outbox):
    """An outbox for one micro-batch, which replaces the previous workbooks of the `resent` uploads (by `source_id`).

    The manifest is append-only, so each batch writes only its own rows regardless of history size. Stale rows are
    harmless because a workbook is archived only if its current digest matches the recorded one.
    """

    record: str = "delivered"
    resent: DataFrame | None = None

    def _take_over(self, delivery: _DeliveryTasks, staged_files: DataFrame) -> None:
        manifest = AppendOnlyTable(
            staged_files.sparkSession, f"{self.folder.uri}/{REPORT}/{self.record}"
        )
        if self.resent is not None and manifest.exists():
            previous = (
                manifest.read().join(self.resent, "source_id", "left_semi").distinct()
            )
            _run_on_executors(
                previous.join(staged_files, ["path", "digest"], "left_anti"),
                delivery.retire,
            )
        manifest.append(manifest.next_batch_no(), staged_files)
