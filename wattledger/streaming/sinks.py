"""Shared sinks and helpers for starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattledger.sources.published import OutputFolder
from wattledger.sources.stored import UpsertTable

# Data may arrive arbitrarily late, so state is never evicted and must be kept off the JVM heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval` or, if none is given, processes the available data and stops.

    `STATE_STORE_CONFIG` applies only to this query and does not override settings already set on the session.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def has_uncommitted_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint's latest batch was started but never committed."""
    folder = OutputFolder(spark, checkpoint)
    started_batches, committed_batches = (
        map(int, filter(str.isdigit, folder.names(log_dir)))
        for log_dir in ("offsets", "commits")
    )
    return max(started_batches, default=-1) > max(committed_batches, default=-1)


def upsert_aggregates(
    totals_df: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table`. A new checkpoint requires a new table."""

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has_batch(batch_no):
            # A replayed batch is already stored, but must still be computed for its state to be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_no, batch_df)

    return start(
        totals_df.sparkSession,
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        trigger_interval,
    )


def append_to_parquet(
    df: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    return start(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", output_path),
        checkpoint,
        trigger_interval,
    )
