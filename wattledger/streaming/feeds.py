"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wattledger.scratch import create_scratch_folder
from wattledger.sources.folders import Folder
from wattledger.sources.tables import SCHEMAS, read_table

DEFAULT_REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file that arrives with a timestamp over a week old.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream, for example for a backfill.

    Rows are hash-partitioned into batches, so an export arrives across several batches and out of order.
    """
    df = read_table(spark, data_dir, table)
    landing_folder = Folder(f"{create_scratch_folder(spark)}/{table}")
    batch_no = pmod(F.hash(*df.columns), lit(num_batches))
    df.withColumn("wave", batch_no).write.parquet(
        landing_folder.uri, partitionBy="wave"
    )
    file_count = sum(
        entry["path"].endswith(".parquet")
        for entry in landing_folder.entries(recursive=True)
    )
    if file_count == 0:
        df.write.parquet(f"{landing_folder.uri}/empty")
    return read_table_stream(
        spark, landing_folder.uri, table, math.ceil(file_count / num_batches)
    )
