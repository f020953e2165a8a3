"""Restore uploads from an archive table to a folder so that file-based jobs can reprocess them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    replace,
    split_part,
    when,
    xxhash64,
)

from wattledger.scratch import create_scratch_folder
from wattledger.sources.folders import Folder, truncate_file_name, write_files

# Uploads are sharded across this many folders so that tasks can list them in parallel.
NUM_SHARDS = 256


def restored_path(id_column: str) -> Column:
    """Build `<shard>/<id>/<file_name>`, escaping the sender-supplied file name to prevent path traversal."""
    name = col("file_name")
    for character in "/\\\0":
        name = replace(name, lit(character), lit(f"%{ord(character):02X}"))
    name = when(name.isin("", ".", ".."), concat(lit("%"), name)).otherwise(
        truncate_file_name(name)
    )
    shard = pmod(xxhash64(id_column), lit(NUM_SHARDS))
    return concat_ws("/", shard.cast("string"), col(id_column).cast("string"), name)


def archive_id_from_path(path_column: str = "source_id") -> Column:
    """Extract the archive id from a restored file's path."""
    return split_part(path_column, lit("/"), lit(2)).cast("long")


def restore_archive(
    archive: DataFrame, id_column: str = "source_id", into: str | None = None
) -> str:
    """Write each row's `content` to a file under `into` (default: a new scratch folder) and return the folder URI."""
    folder = Folder.at(
        archive.sparkSession, into or create_scratch_folder(archive.sparkSession)
    )
    write_files(archive.withColumn("path", restored_path(id_column)), folder)
    return folder.uri
