"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_FOLDER = f"wattledger-{uuid.uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and fully qualified Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as resolved by Spark."""
    return hadoop_path(spark, location)[1].toString()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder only in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing `scratch_scope` exits or, without one, at application exit."""
    parent = _scope.get() or f"{get_shared_root(spark)}/{_PROCESS_FOLDER}"
    filesystem, path = hadoop_path(spark, f"{parent}/{uuid.uuid4().hex}")
    filesystem.mkdirs(path)
    if _scope.get() is None:
        filesystem.deleteOnExit(path.getParent())
    return path.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block. DataFrames backed by it become unusable."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, path = hadoop_path(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for pipelines that materialize every step."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputation and truncate its lineage."""
    location = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` until the block exits. Unlike `scratch_scope`, this keeps other data written in the block."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        rows.write.parquet(f"{folder}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    finally:
        filesystem, path = hadoop_path(rows.sparkSession, folder)
        filesystem.delete(path, True)


def materialize_observed(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    result = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return result, observation.get
