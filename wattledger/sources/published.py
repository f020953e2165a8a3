"""Publish complete results as plain Parquet or JSON folders that any reader can open.

A result is written to a hidden staging path and then published with a single rename. Readers see the complete output
of one run, or briefly no output between two renames, but never partial output or a mix of two runs.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import UnusableInputError
from wattledger.scratch import hadoop_path

# Table readers skip names that start with an underscore.
OWNER_MARK = "_WATTLEDGER"
DRAFTS = "_drafts"
SUPERSEDED = "_superseded"


class OutputFolder:
    """An output folder accessed through Spark's Hadoop file system. Its contents are never deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self._filesystem, self._root = hadoop_path(spark, location)
        self.uri = self._root.toString()

    def _at(self, path: str):
        return self._root.suffix(f"/{path}")

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._filesystem.exists(self._at(path))

    def names(self, path: str = "") -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        entries = (
            self._filesystem.listStatus(self._at(path)) if self.exists(path) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def require_own(self, path: str) -> None:
        """Raise if `path` contains non-hidden entries but lacks this library's ownership marker."""
        if not self.exists(f"{path}/{OWNER_MARK}") and any(
            name[0] not in "_." for name in self.names(path)
        ):
            raise UnusableInputError(
                f"{self.uri}/{path} already exists, and is not the result of an earlier run"
            )

    def mark(self, path: str) -> None:
        """Create this library's ownership marker in a folder."""
        self._filesystem.createNewFile(self._at(f"{path}/{OWNER_MARK}"))

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._filesystem.mkdirs(self._at(path))

    def draft(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> str:
        """Write `df` to a hidden staging path and return that path."""
        staging_path = f"{DRAFTS}/{uuid.uuid4().hex}"
        df.write.save(
            f"{self.uri}/{staging_path}", file_format, partitionBy=partition_by
        )
        return staging_path

    def rename(self, path: str, new_path: str) -> None:
        """Move a folder with a single rename, first archiving anything at `new_path` in `SUPERSEDED`."""
        target = self._at(new_path)
        if self._filesystem.exists(target):
            self.rename(new_path, f"{SUPERSEDED}/{new_path}-{uuid.uuid4().hex}")
        self._filesystem.mkdirs(target.getParent())
        if not self._filesystem.rename(self._at(path), target):
            raise OSError(f"Could not rename {self.uri}/{path} to {target}")


def publish(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish `df` as the table `<output_dir>/<name>` and return a DataFrame that reads it back.

    The previous version is archived in `<output_dir>/_superseded`. Data not written by this library is never replaced.
    """
    folder = OutputFolder(df.sparkSession, output_dir)
    folder.require_own(name)
    staging_path = folder.draft(df, file_format)
    folder.mark(staging_path)
    folder.rename(staging_path, name)
    return df.sparkSession.read.load(f"{folder.uri}/{name}", file_format, df.schema)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """Read the latest published version of a Parquet table, or return None if there is none."""
    folder = OutputFolder(spark, output_dir)
    return (
        spark.read.parquet(f"{folder.uri}/{name}")
        if folder.exists(f"{name}/{OWNER_MARK}")
        else None
    )
