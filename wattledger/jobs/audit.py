"""Reconcile a folder of import workbooks against the import's manifest before billing.

An import never removes a manually edited workbook, and cannot detect workbooks that were copied in or lost.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from wattledger.errors import UnusableInputError
from wattledger.layout import OUTPUT_SUFFIX
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.folders import REPORT, Folder, repartition_files, list_files
from wattledger.sources.outbox import BatchOutbox, Outbox, content_digest
from wattledger.sources.published import publish, read_published


def current_workbooks(spark: SparkSession, outbox: Folder) -> DataFrame:
    """Return the `source_id`, `path` and `digest` of the active workbooks recorded by a batch or streaming import."""
    table_names = (Outbox.record, BatchOutbox.record, "arrivals")
    manifest, stream_manifest, arrivals = (
        read_published(spark, f"{outbox.uri}/{REPORT}", name) for name in table_names
    )
    if stream_manifest is None or arrivals is None:
        if manifest is None:
            raise UnusableInputError(
                f"No import has recorded its workbooks in {outbox.uri}"
            )
        return manifest
    latest_statuses = arrivals.groupBy("source_id").agg(
        max_by("status", "batch_no").alias("status")
    )
    streamed = stream_manifest.groupBy("source_id", "path").agg(
        max_by("digest", "batch_no").alias("digest")
    )
    streamed = streamed.join(
        latest_statuses.filter(col("status") == "ok"), "source_id", "left_semi"
    )
    return streamed if manifest is None else streamed.unionByName(manifest).distinct()


def _compute_digests(files: DataFrame, folder: Folder) -> DataFrame:
    """Return each `path` with its content digest in `found`, which is null if the file no longer exists."""

    def hash_file(path: str) -> str | None:
        try:
            with folder.open(path) as content:
                return content_digest(content)
        except FileNotFoundError:
            return None

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "found",
                pa.array(map(hash_file, batch["path"].to_pylist()), pa.string()),
            )

    return (
        repartition_files(files)
        .select("path")
        .mapInArrow(hash_partition, "path string, found string")
    )


def audit_workbooks(spark: SparkSession, output: str) -> DataFrame:
    """Write the `state` of each workbook in an output folder to `_report/audit`, without modifying any workbook.

    Active workbooks are 'intact', 'edited' or 'missing', and carry their upload's `source_id`. Any other file
    named like an import workbook is 'unrecorded'. Only active workbooks are read, on the executors.
    """
    outbox = Folder.at(spark, output)
    with scratch_scope(spark):
        expected = materialize(current_workbooks(spark, outbox))
        files = list_files(spark, outbox).drop("source_id")
        actual = _compute_digests(files.join(expected, "path", "left_semi"), outbox)
        digest_matches = col("found") == col("digest")
        state = (
            when(digest_matches, "intact")
            .when(~digest_matches, "edited")
            .otherwise("missing")
        )
        states = expected.join(actual, "path", "left").select(
            "path", state.alias("state"), "source_id"
        )
        unrecorded = files.filter(col("path").endswith(OUTPUT_SUFFIX)).join(
            expected, "path", "left_anti"
        )
        unrecorded = unrecorded.select("path", lit("unrecorded").alias("state"))
        return publish(
            states.unionByName(unrecorded, allowMissingColumns=True),
            f"{outbox.uri}/{REPORT}",
            "audit",
        )
