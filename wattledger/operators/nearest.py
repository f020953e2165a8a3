"""Fill null values from the nearest row in time within the same group, using a bidirectional as-of join."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    datediff,
    desc,
    isnotnull,
    isnull,
    last,
    max_by,
    struct,
    when,
)

from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt


def with_nearest(
    df: DataFrame,
    group_col: str,
    date_col: str,
    fields: Sequence[str],
    rank: Sequence[str],
) -> DataFrame:
    """Add `nearest_<field>` where a field is null, holding the group's nearest non-null value by date, if any.

    Ties between equidistant dates go to the earlier date. Within a date, the row with the highest `rank` column
    values is used. Rows with a null group or date are neither filled nor used as a source of fill values.
    `df` is scanned several times, so materialize it first.

    Rows are first aggregated to one per group and date, so window partition size is bounded by the number of
    dates regardless of group size. Only rows with missing values are then joined to the result.
    """
    has_nulls = reduce(operator.or_, map(isnull, fields))
    has_keys = isnotnull(group_col) & isnotnull(date_col)
    top_ranked = (
        max_by(field, when(isnotnull(field), struct(*rank))).alias(field)
        for field in fields
    )
    daily_df = (
        df.filter(has_keys)
        .groupBy(group_col, date_col)
        .agg(bool_or(has_nulls).alias("_has_gap"), *top_ranked)
    )

    def get_nearest(field: str) -> Column:
        dated_value = when(isnotnull(field), struct(date_col, field))
        earlier, later = (
            last(dated_value, ignorenulls=True).over(
                Window.partitionBy(group_col).orderBy(sort_order(date_col))
            )
            for sort_order in (asc, desc)
        )
        use_later = earlier.isNull() | (
            datediff(later[date_col], date_col) < datediff(date_col, earlier[date_col])
        )
        return (
            when(use_later, later[field])
            .otherwise(earlier[field])
            .alias(f"nearest_{field}")
        )

    lookup = Lookup.stored(
        daily_df.select(
            group_col, date_col, "_has_gap", *map(get_nearest, fields)
        ).filter("_has_gap")
    )
    incomplete_df = df.filter(has_keys & has_nulls).withColumn(
        "_part", hash_salt(*rank)
    )
    filled_df = lookup.join_by_part(incomplete_df, [group_col, date_col], "_part").drop(
        "_part", "_has_gap"
    )
    nearest_if_null = {
        f"nearest_{field}": when(isnull(field), col(f"nearest_{field}"))
        for field in fields
    }
    return df.filter(~(has_keys & has_nulls)).unionByName(
        filled_df.withColumns(nearest_if_null), allowMissingColumns=True
    )
