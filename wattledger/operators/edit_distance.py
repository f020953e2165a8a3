"""An exact Levenshtein distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one intact, near its original position (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore only compared within the bucket of a shared
segment. Common tokens in business names ('BOULANGERIE', 'SARL') skew these buckets, so oversized buckets are
split recursively before comparison: the shared segment is removed and the remainder is segmented again.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    split,
    substr,
    when,
    xxhash64,
)

from wattledger.operators.lookups import broadcast_or_salted_join
from wattledger.partitions import hash_salt, spread
from wattledger.scratch import materialize

# A bucket is split further if it exceeds either limit: comparisons per member or total members.
MAX_CHECKS_PER_MEMBER = 64
MAX_BUCKET_MEMBERS = 100_000


def _entries(
    texts: DataFrame, within: Sequence[str], is_probe: bool, length_diffs: range
) -> DataFrame:
    """Assign each string to one initial bucket per `size`, the length of the indexed strings it could match."""
    size = F.length("text") - col("excess")
    # Parity bitmask: one bit per character, set if its count is odd. An edit flips at most two bits.
    parity = aggregate(
        split("text", ""),
        lit(0).cast("long"),
        lambda acc, char: acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(char))
        ),
    )
    return (
        texts.select(
            *within, "text", parity.alias("parity"), lit(is_probe).alias("is_probe")
        )
        .withColumn("excess", explode(lit(list(length_diffs))))
        .withColumns(
            {"bucket": xxhash64(size, *within), "rest": col("text"), "size": size}
        )
        .filter(col("size") >= 0)
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket each entry by its segments, storing the string with that segment removed in `rest`."""
    rest, size, length_diff, segment, shift, start, length = map(
        col, ("rest", "size", "excess", "segment", "shift", "start", "length")
    )

    def get_offset(segment_index: Column | int) -> Column:
        return floor(size * segment_index / (max_edits + 1)).cast("int")

    # At least one intact segment has no more edits than segments on either side, which bounds its shift.
    max_shift = when(col("is_probe"), segment).otherwise(0)
    in_range = (
        (F.abs(length_diff - shift) <= max_edits - segment)
        & (start >= 0)
        & (start + length <= size + length_diff)
    )
    updated_columns = {
        "bucket": xxhash64("bucket", segment, rest.substr(start + 1, length)),
        "rest": concat(left(rest, start), substr(rest, start + length + 1)),
        "size": size - length,
        "head": xxhash64(left(rest, get_offset(1))),
        "tail": xxhash64(right(rest, size - get_offset(max_edits))),
    }
    return (
        entries.withColumn("segment", explode(lit(list(range(max_edits + 1)))))
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .withColumns(
            {
                "start": get_offset(segment) + shift,
                "length": get_offset(segment + 1) - get_offset(segment),
            }
        )
        .filter(in_range)
        .withColumns(updated_columns)
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, max_checks: int
) -> DataFrame:
    """Return the buckets that exceed the comparison limits and can still be split.

    A bucket is `covered` when all its members also share their first or last segment, because that
    segment's bucket already finds every pair among them.
    """
    members = count("*")
    probes = count_if("is_probe")
    is_oversized = (
        probes * (members - probes).cast("double") > members * max_checks
    ) | (members > MAX_BUCKET_MEMBERS)
    segment = F.max("segment")
    same_head, same_tail = (F.min(name) == F.max(name) for name in ("head", "tail"))
    covered = (
        (probes == 0)
        | (probes == members)
        | ((segment > 0) & (same_head | (same_tail & (segment < max_edits))))
    )
    buckets = entries.filter(col("size") > max_edits).groupBy("bucket")
    return (
        buckets.agg(is_oversized.alias("too_full"), covered.alias("covered"))
        .filter("too_full")
        .drop("too_full")
    )


def _find_close_pairs(
    entries: DataFrame, within: Sequence[str], max_edits: int, max_checks: int
) -> DataFrame:
    leaf_entries = []
    entries = materialize(spread(entries, "text").withColumn("part", hash_salt("text")))
    while not entries.isEmpty():
        segmented = _split_into_segments(entries, max_edits)
        oversized_buckets = materialize(
            _find_oversized_buckets(segmented, max_edits, max_checks)
        )
        flagged = broadcast_or_salted_join(
            segmented, oversized_buckets, ["bucket"], "part", "left"
        )
        leaf_entries.append(flagged.filter(isnull("covered")))
        entries = materialize(
            spread(
                flagged.filter(~col("covered")).select(*entries.columns), "text"
            ).distinct()
        )

    columns = [*within, "bucket", "text", "parity"]
    final_entries = reduce(
        DataFrame.union,
        (df.select(*columns, "is_probe") for df in [entries, *leaf_entries]),
    )
    probes = final_entries.filter("is_probe").select(*columns)
    indexed = (
        final_entries.filter(~col("is_probe"))
        .select(*columns)
        .toDF(*within, "bucket", "match", "match_parity")
    )
    may_match = (
        bit_count(col("parity").bitwiseXOR(col("match_parity"))) <= 2 * max_edits
    )
    distance = when(col("text") == col("match"), 0).when(
        may_match, levenshtein("text", "match", max_edits)
    )
    # Force a sort-merge join: Spark estimates both sides at their pre-split size and could wrongly broadcast one.
    candidate_pairs = probes.join(indexed.hint("merge"), [*within, "bucket"])
    return candidate_pairs.select(
        *within, "text", "match", distance.alias("distance")
    ).filter(col("distance") >= 0)


def fuzzy_join(
    texts: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    within: Sequence[str] = (),
    max_checks: int = MAX_CHECKS_PER_MEMBER,
) -> DataFrame:
    """Pair each `text` with every `match` from `candidates` at an edit `distance` of at most `max_edits`.

    Both inputs must have distinct `text` values. Only rows with equal `within` columns are matched.
    """
    probes = _entries(texts, within, True, range(-max_edits, max_edits + 1))
    entries = probes.union(_entries(candidates, within, False, range(1)))
    return _find_close_pairs(entries, within, max_edits, max_checks).distinct()


def fuzzy_self_join(
    texts: DataFrame, max_edits: int, max_checks: int = MAX_CHECKS_PER_MEMBER
) -> DataFrame:
    """Return all pairs `text_a` < `text_b` of distinct `text` values at an edit `distance` of at most `max_edits`."""
    texts = materialize(texts)
    entries = _entries(texts, (), True, range(max_edits + 1)).union(
        _entries(texts, (), False, range(1))
    )
    return (
        _find_close_pairs(entries, (), max_edits, max_checks)
        .filter(col("text") != col("match"))
        .select(
            least("text", "match").alias("text_a"),
            greatest("text", "match").alias("text_b"),
            "distance",
        )
        .distinct()
    )
