"""Compare hash bucket members in bounded-size tasks and group the matches into connected components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.operators.components import connected_components
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt, target_partition_count, target_task_count
from wattledger.scratch import materialize, materialize_observed

ROWS_PER_SALT = 500
MAX_SALTED_KEYS = 100_000
PARTS_PER_BATCH = 4
# Key columns of a tile, which is a pair of parts within a bucket.
TILE_KEY = ["bucket", "low", "high"]


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which must have an `id`, to a materialized `lookup` whose `size` is the row count per `key`.

    Only the most skewed keys are salted, so only their lookup rows are replicated.
    """
    skewed_keys = (
        lookup.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        skewed_keys.select(key, ceil(col("size") / ROWS_PER_SALT).alias("salts"))
    )
    n_salts = least(
        coalesce("salts", lit(1)), lit(4 * target_task_count(rows.sparkSession))
    )
    left = rows.join(salt_counts, key, "left").withColumn(
        "salt", pmod(xxhash64("id"), n_salts)
    )
    right = lookup.join(salt_counts, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return left.drop("salts").join(right.drop("salts"), [key, "salt"], how).drop("salt")


def _cumulative_tile_weight(low: Column, high: Column) -> Column:
    """Return the total weight of a bucket's tiles before tile (`low`, `high`), ordered by `high` and then `low`."""
    rest_parts = col("rest_parts")
    rest_part_weight = (col("weight") - col("main_weight")) / rest_parts
    main_part_weight = zeroifnull(try_divide("main_weight", "main_parts"))
    main_tiles_weight = ((high - rest_parts) * rest_parts + low) * (
        rest_part_weight + main_part_weight
    )
    return when(high < rest_parts, (high**2 + 2 * low) * rest_part_weight).otherwise(
        rest_parts**2 * rest_part_weight + main_tiles_weight
    )


def cut_into_tiles(members: DataFrame, part_weight: int) -> DataFrame:
    """Tile bucket members (`bucket`, `id`, `group`, `weight`) so each cross-group pair is compared in exactly one tile.

    Members of the same group are already known to match and need no comparison. A large bucket is split into
    parts of about `part_weight`, and each pair of parts forms a tile. The bucket's heaviest group gets dedicated
    parts that are never paired with each other, so a large near-duplicate cluster costs linear work. Large
    buckets are never sampled or truncated.

    Returns `id`, `group`, `part`, the `TILE_KEY` columns and `batch`, the unit of work for one vectorized call.
    Buckets are hashed into a few shards, and each shard's tiles are batched by cumulative weight. A batch therefore
    holds whole tiles weighing at most `PARTS_PER_BATCH` parts plus one tile, regardless of the number of batches.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
        F.max(struct("weight", "size", "group")).alias("main"),
    )
    is_oversized = col("weight") > part_weight

    def count_parts(weight: Column, size: Column) -> Column:
        return least(ceil(weight / part_weight), size)

    rest_part_count = count_parts(
        col("weight") - col("main.weight"), col("size") - col("main.size")
    )
    layout = bucket_stats.filter(col("size") > col("main.size")).select(
        "bucket",
        "size",
        col("weight").cast("double"),
        when(is_oversized, col("main.group")).alias("main_group"),
        when(is_oversized, col("main.weight")).otherwise(0.0).alias("main_weight"),
        when(is_oversized, count_parts(col("main.weight"), col("main.size")))
        .otherwise(0)
        .alias("main_parts"),
        when(is_oversized, rest_part_count).otherwise(1).alias("rest_parts"),
    )
    main_parts = col("main_parts")
    rest_parts = col("rest_parts")
    n_shards = target_task_count(members.sparkSession)
    bucket_load = _cumulative_tile_weight(lit(0), rest_parts + main_parts)
    shard = pmod(xxhash64("bucket"), lit(n_shards))
    start_offset = (
        F.sum(bucket_load).over(Window.partitionBy(shard).orderBy("bucket"))
        - bucket_load
    )
    layout, metrics = materialize_observed(
        layout.withColumn("start", start_offset),
        load=greatest(F.sum(bucket_load), lit(1)),
    )
    batch_weight = metrics["load"] / target_partition_count(
        members.sparkSession, metrics["load"] / PARTS_PER_BATCH / part_weight
    )

    in_main_group = col("group").eqNullSafe(col("main_group"))
    id_hash = xxhash64("id")
    replicated = salted_join(
        members.select("bucket", "id", "group"), layout, "bucket"
    ).select(
        "*",
        when(in_main_group, rest_parts + pmod(id_hash, main_parts))
        .otherwise(pmod(id_hash, rest_parts))
        .alias("part"),
        explode(
            sequence(
                lit(0), rest_parts + when(in_main_group, 0).otherwise(main_parts) - 1
            )
        ).alias("other"),
    )
    tiled = replicated.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    batch_in_shard = floor(
        (col("start") + _cumulative_tile_weight(col("low"), col("high"))) / batch_weight
    )
    return tiled.select(
        "id",
        "group",
        "part",
        *TILE_KEY,
        (batch_in_shard * n_shards + shard).alias("batch"),
    )


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each node `id` in the edges (`a`, `b`) with `component_id`, the minimum id in its connected component."""
    nodes = connected_components(edges).withColumn("part", hash_salt("node"))
    min_ids = Lookup.stored(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return min_ids.join_by_part(nodes, ["component"], "part").select(
        col("node").alias("id"), "component_id"
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate by non-null `fingerprint`, materializing the row with the lowest `id` and the row count as `size`."""
    value_aggs = [
        min_by(name, "id").alias(name)
        for name in rows.columns
        if name not in ("fingerprint", "id")
    ]
    by_fingerprint = rows.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    return materialize(
        by_fingerprint.agg(
            F.min("id").alias("id"), count("*").alias("size"), *value_aggs
        )
    )


def expand_duplicates(
    rows: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row (`id`, `fingerprint`) with its representative's `component_id` and a `kept` flag.

    Other columns of `representatives` are populated for rows with a duplicate or a match, and are null otherwise.
    """
    matched = representatives.join(components, "id", "left").filter(
        (col("size") > 1) | col("component_id").isNotNull()
    )
    component_or_id = coalesce("component_id", "id")
    lookup = materialize(matched.withColumn("component_id", component_or_id).drop("id"))
    labeled = salted_join(rows, lookup, "fingerprint", "left").withColumn(
        "component_id", component_or_id
    )
    return labeled.withColumn("kept", col("id") == col("component_id"))
