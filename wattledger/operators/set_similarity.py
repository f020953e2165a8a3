"""An exact Jaccard similarity join for sets of any size.

Identical sets are deduplicated to one representative. Prefix filtering then pairs representatives only if
they share one of their rarest items (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008), so a frequent item does not pair every set containing it. Sets are stored as rows
throughout and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from wattledger.operators.lookups import broadcast_or_salted_join
from wattledger.operators.ordered import (
    group_aggregate,
    sum_before,
    with_group_totals,
    with_block_window,
)
from wattledger.partitions import NUM_SALT_BUCKETS, hash_salt, spread
from wattledger.scratch import materialize

TILE_ROWS = 256


def _fan_out(
    rows: DataFrame, members: DataFrame, group: str, size: str, member_col: str
) -> DataFrame:
    """Join each row to its group's members, salting in proportion to group size. Both sides need the `size` column."""
    num_salts = ceil(col(size) / TILE_ROWS)
    replicated = rows.withColumn("tile", explode(sequence(lit(0), num_salts - 1)))
    salted = members.withColumn("tile", pmod(xxhash64(member_col), num_salts))
    join_keys = [group, size, "tile"]
    return (
        spread(replicated, *join_keys)
        .join(spread(salted, *join_keys).hint("merge"), join_keys)
        .drop("tile")
    )


def _add_side_suffix(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def _meets_threshold(intersection_size: Column, threshold: Fraction) -> Column:
    union_size = col("size_a") + col("size_b") - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _group_identical_sets(items: DataFrame) -> DataFrame:
    """Return each `set` with its `size`, its representative (`model`) and the count of identical sets (`copies`)."""
    fingerprints = items.groupBy("set").agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), "item")).alias("low_hash"),
        bit_xor(xxhash64(lit(2), "item")).alias("high_hash"),
    )
    aggregates = {
        "model": group_aggregate(F.min, col("set")),
        "copies": group_aggregate(F.sum, lit(1)),
    }
    set_groups = with_group_totals(
        fingerprints, ["size", "low_hash", "high_hash"], ["set"], aggregates
    )
    return set_groups.select("set", "size", "model", "copies")


def _find_candidate_pairs(shared_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair representatives that share an item with enough items remaining, rarest first, to reach `threshold`."""
    freq_bucket = floor(log2("holders")) * NUM_SALT_BUCKETS + hash_salt("item")
    counts = {"before": sum_before(lit(1)), "total": group_aggregate(F.sum, lit(1))}
    prefix_items = (
        with_block_window(
            shared_items.withColumn("rarity", freq_bucket),
            ["model"],
            "rarity",
            ["rarity", "item"],
            counts,
        )
        .select(
            "item",
            "holders",
            "model",
            "size",
            "copies",
            (col("total") - col("before")).alias("left"),
        )
        .filter(
            col("left") * threshold.denominator >= col("size") * threshold.numerator
        )
    )
    prefix_a, prefix_b = (
        _add_side_suffix(prefix_items, side, "model", "size", "copies", "left")
        for side in "ab"
    )
    is_candidate = (col("model_a") < col("model_b")) & _meets_threshold(
        least("left_a", "left_b"), threshold
    )
    candidates = _fan_out(prefix_a, prefix_b, "item", "holders", "model_b").filter(
        is_candidate
    )
    return candidates.drop("item", "holders", "left_a", "left_b").distinct()


def find_similar_sets(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with Jaccard `similarity` of at least `threshold`, and their `shared_count`.

    `items` has one row per `set` (a short ID) and `item`. Duplicate rows are ignored.
    """
    items = materialize(items.select("set", "item").distinct())
    set_groups = materialize(_group_identical_sets(items))
    representatives = set_groups.filter(col("set") == col("model"))
    rep_items = broadcast_or_salted_join(
        items.withColumn("part", hash_salt("item")), representatives, ["set"], "part"
    )
    with_frequency = with_group_totals(
        rep_items, ["item"], ["model"], {"holders": group_aggregate(F.sum, lit(1))}
    )
    shared_items = materialize(
        with_frequency.filter(col("holders") > 1).drop("set", "part")
    )

    candidates = _find_candidate_pairs(shared_items, threshold)
    items_a = _add_side_suffix(
        shared_items.select("model", "size", "item"), "a", "model", "size"
    )
    similar_pairs = (
        _fan_out(candidates, items_a, "model_a", "size_a", "item")
        .join(
            _add_side_suffix(shared_items, "b", "model"),
            ["model_b", "item"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_count"))
        .filter(_meets_threshold(col("shared_count"), threshold))
    )
    self_pairs = representatives.filter(col("copies") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for name in ("model", "size", "copies")
            for side in "ab"
        ),
        col("size").alias("shared_count"),
    )

    pairs = similar_pairs.unionByName(self_pairs)
    for side in "ab":
        members = _add_side_suffix(
            set_groups.drop("size"), side, "set", "model", "copies"
        )
        pairs = _fan_out(
            pairs, members, f"model_{side}", f"copies_{side}", f"set_{side}"
        )
    return pairs.filter(
        (col("model_a") != col("model_b")) | (col("set_a") < col("set_b"))
    ).select(
        least("set_a", "set_b").alias("set_a"),
        greatest("set_a", "set_b").alias("set_b"),
        "shared_count",
        (
            col("shared_count") / (col("size_a") + col("size_b") - col("shared_count"))
        ).alias("similarity"),
    )
