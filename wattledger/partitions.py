"""Partitioning and salting helpers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

NUM_SALT_BUCKETS = 1024


def hash_salt(*columns: str) -> Column:
    """Return a salt in [0, `NUM_SALT_BUCKETS`) to split groups with no natural blocks. Deterministic across retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS))


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def target_partition_count(spark: SparkSession, full_partitions: float) -> int:
    """Return the partition count for a workload, using smaller partitions if full-size ones would leave cores idle."""
    return max(
        math.ceil(full_partitions),
        min(math.ceil(16 * full_partitions), 2 * target_task_count(spark)),
        1,
    )


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-heavy rows across all tasks. Spark would otherwise size partitions by bytes."""
    return rows.repartition(target_task_count(rows.sparkSession), *partition_cols)
