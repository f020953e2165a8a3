"""Delivery log operators. Exports with the same `file_path` are versions of one file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from wattledger.functions.text import trimmed
from wattledger.operators.ordered import (
    last_before,
    next_value,
    with_range_block,
    with_block_window,
)

# Sort key that orders exports from oldest to newest.
EXPORT_ORDER = ["export_time", "source_id"]


def deliveries(delivery_log: DataFrame) -> DataFrame:
    """Deduplicate by `source_id`, trim `agency` and add `export_time` (`exported_at`, or `received_at` if null)."""
    return delivery_log.dropDuplicates(["source_id"]).withColumns(
        {
            "agency": trimmed("agency"),
            "export_time": coalesce("exported_at", "received_at"),
        }
    )


def get_latest_versions(exports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `export_time`, `source_id` and `extra_columns` from the latest export for each `file_path`."""
    latest = F.max(struct(*EXPORT_ORDER, *extra_columns)).alias("newest")
    return exports.groupBy("file_path").agg(latest).select("file_path", "newest.*")


def with_adjacent_versions(exports: DataFrame) -> DataFrame:
    """Return the nullable `previous_id` and `next_id` of each export whose file has multiple versions."""
    adjacent_ids = {
        "previous_id": last_before(col("source_id")),
        "next_id": next_value(col("source_id")),
    }
    partitioned = with_range_block(
        exports.select("file_path", *EXPORT_ORDER), ["file_path"], EXPORT_ORDER
    )
    windowed = with_block_window(
        partitioned, ["file_path"], "block", EXPORT_ORDER, adjacent_ids
    )
    return windowed.select("source_id", *adjacent_ids).dropna(
        "all", subset=list(adjacent_ids)
    )


def explode_version_pairs(rows: DataFrame) -> DataFrame:
    """Emit each row once per (`newer`, `older`) version pair that its export belongs to.

    Requires the columns from `with_adjacent_versions`. Grouping by the pair then compares two versions
    in one shuffle, without a self-join.
    """

    def build_pair(newer_col: str, older_col: str) -> Column:
        return struct(col(newer_col).alias("newer"), col(older_col).alias("older"))

    pairs = array(
        build_pair("source_id", "previous_id"), build_pair("next_id", "source_id")
    )
    return rows.select("*", inline(pairs)).dropna(subset=["newer", "older"])
