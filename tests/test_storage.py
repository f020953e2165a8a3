"""Tests for table storage, folder operations and scratch space."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, substring_index

from tests.comparing import read_rows_and_check_readers, to_sorted_tuples
from wattledger import scratch
from wattledger.errors import UnusableInputError
from wattledger.sources import folders
from wattledger.sources.archive import archive_id_from_path, restore_archive
from wattledger.sources.folders import (
    Folder,
    repartition_files,
    list_files,
    write_files,
)
from wattledger.sources.published import OutputFolder, publish
from wattledger.sources.stored import FILES_PER_PARTITION, UpsertTable, AppendOnlyTable


def test_publish_exposes_no_duplicates_after_failure_and_rerun(spark, tmp_path):
    def get_reader_row_counts() -> set[int]:
        recursive_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        return {
            spark.read.parquet(f"{tmp_path}/ids").count(),
            recursive_df.count(),
            pq.read_table(tmp_path).num_rows,
        }

    publish(spark.range(3), tmp_path, "ids")
    with pytest.raises(PySparkException):
        publish(
            spark.range(100).filter(assert_true(col("id") < 90).isNull()),
            tmp_path,
            "ids",
        )
    assert get_reader_row_counts() == {3}
    assert publish(spark.range(5), tmp_path, "ids").count() == 5
    assert get_reader_row_counts() == {5}
    assert [
        pq.read_table(version_dir).num_rows
        for version_dir in (tmp_path / "_superseded").iterdir()
    ] == [3]


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    (tmp_path / "ids/notes.txt").write_text("someone else's file")
    with pytest.raises(UnusableInputError, match="already exists"):
        publish(spark.range(3), tmp_path, "ids")
    assert [path.name for path in tmp_path.rglob("*")] == ["ids", "notes.txt"]


@pytest.mark.parametrize("spread", [False, True])
def test_upsert_replaces_rows_by_key_and_ignores_replayed_batches(
    spark, tmp_path, as_if_large, spread
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        col("value") % 2 if spread else None,
        partitions=3,
    )

    def upsert_batch(
        batch_no: int, rows: list[tuple], cleared: str = ""
    ) -> list[tuple]:
        cleared_keys_df = spark.createDataFrame(zip(cleared), "key string")
        table.upsert(
            batch_no,
            spark.createDataFrame(rows, "key string, value int"),
            cleared_keys_df,
        )
        return read_rows_and_check_readers(table)

    upsert_batch(1, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
    assert upsert_batch(2, [("a", 5)], cleared="bz") == [("a", 5), ("c", 4)]
    assert (
        upsert_batch(2, [("c", 99)])
        == upsert_batch(1, [("c", 99)])
        == [("a", 5), ("c", 4)]
    )
    assert upsert_batch(3, [("a", 6), ("a", 7)]) == [("a", 6), ("a", 7), ("c", 4)]
    assert upsert_batch(4, [("b", 8)], cleared="c") == [("a", 6), ("a", 7), ("b", 8)]
    assert upsert_batch(5, [], cleared="a") == [("b", 8)]
    assert upsert_batch(6, [("d", 9)]) == [("b", 8), ("d", 9)]
    assert upsert_batch(7, [("d", 10)]) == upsert_batch(8, []) == [("b", 8), ("d", 10)]
    assert upsert_batch(9, [], cleared="bd") == []


def numbered(spark, keys: range, value: str):
    return spark.range(keys.start, keys.stop).withColumn("value", lit(value))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), ["id"], partitions=8).upsert(
        0, numbered(spark, range(100), "old")
    )
    old_files = set(tmp_path.glob("key_hash*/*.parquet"))
    reopened_table = UpsertTable(spark, str(tmp_path), ["id"], partitions=5)
    reopened_table.upsert(1, numbered(spark, range(7, 8), "new"))
    assert (
        len(
            {
                file.parent
                for file in old_files ^ set(tmp_path.glob("key_hash*/*.parquet"))
            }
        )
        == 1
        < len(old_files)
    )
    assert read_rows_and_check_readers(reopened_table) == [
        (n, "new" if n == 7 else "old") for n in range(100)
    ]


@pytest.mark.parametrize("first_replaced", [2, 20, 38])
def test_upsert_above_broadcast_threshold_preserves_unmatched_rows(
    spark, tmp_path, monkeypatch, first_replaced
):
    monkeypatch.setattr("wattledger.operators.lookups.MAX_BROADCAST_ROWS", 5)
    table = UpsertTable(spark, str(tmp_path), ["id"], partitions=2)
    updates_df = numbered(spark, range(first_replaced, 60), "new")
    table.upsert(0, numbered(spark, range(40), "old"))
    table.upsert(1, updates_df, cleared=updates_df, all_cleared=True)
    assert read_rows_and_check_readers(table) == [
        (n, "old" if n < first_replaced else "new") for n in range(60)
    ]


def test_upsert_rejects_rows_outside_cleared_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], partitions=2)
    table.upsert(0, numbered(spark, range(10), "old"))
    with pytest.raises(ValueError, match="not among the cleared"):
        table.upsert(
            1,
            numbered(spark, range(1), "new"),
            cleared=spark.range(0),
            all_cleared=True,
        )
    assert read_rows_and_check_readers(table) == [(n, "old") for n in range(10)]


def test_upsert_limits_files_per_partition(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], partitions=1)
    for n in range(FILES_PER_PARTITION + 1):
        table.upsert(n, numbered(spark, range(n, n + 1), "new"))
        assert len(list(tmp_path.glob("key_hash*/*.parquet"))) <= FILES_PER_PARTITION
    assert table.read().count() == FILES_PER_PARTITION + 1


@pytest.mark.parametrize("renames", [0, 1, 2, 4])
def test_merge_interrupted_between_renames_recovers_without_duplicates(
    spark, tmp_path, renames
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def rename_with_interrupt(*args) -> None:
        if len(completed_renames) == renames:
            raise InterruptedError
        original_rename(*args)
        completed_renames.append(args)
        if len(completed_renames) == renames:
            raise InterruptedError

    def merge_batch(batch_no: int) -> UpsertTable:
        table = UpsertTable(spark, str(tmp_path), ["id"], partitions=3)
        table.merge(
            batch_no, spark.range(20).withColumn("n", lit(1).cast("long")), sum_by_id
        )
        return table

    merge_batch(0)
    original_rename = OutputFolder.rename
    completed_renames = []
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "rename", rename_with_interrupt)
        merge_batch(1)
    ids_after_interrupt = pq.read_table(tmp_path)["id"].to_pylist()
    assert len(ids_after_interrupt) == len(set(ids_after_interrupt))
    assert read_rows_and_check_readers(merge_batch(1)) == [(n, 2) for n in range(20)]


def test_append_is_idempotent_and_unmanaged_folder_is_rejected(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/ids")
    for batch_no, row_count in [(0, 2), (0, 9), (3, 0), (4, 1), (2, 9)]:
        table.append(batch_no, spark.range(row_count))
    assert read_rows_and_check_readers(table) == [(0,), (0,), (1,)]
    with pytest.raises(UnusableInputError, match="already exists"):
        UpsertTable(spark, str(tmp_path), ["id"])


def test_failed_write_task_is_retried_and_leaves_no_partial_file(spark, tmp_path):
    class FailsOnFirstAttempt(Folder):
        def write(self, path: str, content: bytes) -> None:
            if TaskContext.get().attemptNumber() == 0 and path.endswith("5"):
                (tmp_path / self.staging / f"{path}.partial").write_bytes(content[:1])
                raise OSError("the executor was lost")
            Folder.write(self, path, content)

    files_df = spark.range(10, 40).selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )
    write_files(files_df, FailsOnFirstAttempt(f"file:{tmp_path}"))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        str(n): str(n) for n in range(10, 40)
    }


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def for_each_spy(df, action) -> None:
        sizes_df = df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        batch_sizes.extend(size for (size,) in to_sorted_tuples(sizes_df))
        original_for_each(df, action)

    original_for_each = folders.for_each
    batch_sizes = []
    spark.conf.unset(conf_key := "spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(folders, "for_each", for_each_spy)
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) path", "binary(rpad(id, 100000)) content"
    )
    write_files(files_df, Folder(f"file:{tmp_path}"))
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [100_000] * 200
    assert max(batch_sizes) < 4 << 20
    assert spark.conf.get(conf_key, None) is None


def test_restore_archive_sanitizes_only_unsafe_file_names(spark):
    safe_names = [
        "_hidden.xlsx",
        ".c.xlsx",
        "a:b.xlsx",
        "Contrats d'avril (1) 50%.XLSX",
    ]
    name_map = {name: name for name in safe_names} | {
        "../../x.xlsx": "..%2F..%2Fx.xlsx",
        "": "%",
        "..": "%..",
        "a\0": "a%00",
    }
    rows = [(n, name, b"") for n, name in enumerate([*name_map, "é" * 200])]
    folder = Folder(
        restore_archive(
            spark.createDataFrame(
                rows, "source_id long, file_name string, content binary"
            )
        )
    )
    restored_df = list_files(spark, folder).select(
        archive_id_from_path(), substring_index("path", "/", -1)
    )
    *untruncated_rows, (_, truncated_name) = to_sorted_tuples(restored_df)
    assert untruncated_rows == list(
        enumerate(name_map.values())
    ) and truncated_name.startswith("é" * 48 + "~")


def test_list_files_excludes_only_internal_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "ENTRIES_AT_ONCE", 2)
    upload_paths = [
        ".c.xlsx",
        "_mars.xlsx",
        "_nord/a/b/c/_d",
        "_report/kept.XLSX",
        *(f"flat/{n}" for n in range(7)),
    ]
    folder = Folder(f"file:{tmp_path}")
    for path in [
        *upload_paths,
        "_report/uploads/_SUCCESS",
        "x/_checkpoint/0",
        f"_staging-{'0' * 32}/.1.partial",
    ]:
        folder.write(path, b"")
    folder.write(f"_superseded/workbooks-{'0' * 32}/a_transforme.xlsx", b"")
    assert to_sorted_tuples(list_files(spark, folder), "path") == list(
        zip(upload_paths)
    )


def test_repartition_files_scales_partition_count_with_file_sizes(spark):
    def count_partitions(file_count: int, file_size: int) -> int:
        return repartition_files(
            spark.range(file_count).withColumn("size", lit(file_size))
        ).rdd.getNumPartitions()

    assert [
        count_partitions(1, 1 << 30),
        count_partitions(50, 100),
        count_partitions(50, folders.TASK_BYTES // 2),
    ] == [1, 4, 26]


@pytest.mark.parametrize("path", ["../x", "/x", "a/../../x"])
def test_folder_rejects_path_traversal(tmp_path, path):
    with pytest.raises(ValueError, match="outside"):
        Folder(f"file:{tmp_path}").write(path, b"")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_folder = Folder(scratch.create_scratch_folder(spark))
    with pytest.raises(InterruptedError), scratch.scratch_scope(spark):
        scoped_folder = Folder(scratch.create_scratch_folder(spark))
        raise InterruptedError
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
