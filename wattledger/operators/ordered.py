"""Window functions for groups that may be too large for one task.

A standard window sends a whole group to one task. Here each group is split into consecutive blocks. The
window runs within each block, and one summary row per block supplies the result for the other blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wattledger.partitions import hash_salt, target_task_count
from wattledger.scratch import materialize


class BlockWindowFunction(NamedTuple):
    """A window function that can be computed block by block."""

    value: Column
    # Aggregates a block to one value, given the value column and the sort key.
    summarize: Callable[[Column, Column], Column]
    # The window function, applied both to a block's rows and to a group's block summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Merges the within-block result with the cross-block result from the summaries.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> BlockWindowFunction:
    """Compute the running sum over the group's preceding rows, or 0 for the first row."""
    return BlockWindowFunction(
        value,
        summarize=lambda values, _: F.sum(values),
        over=lambda values, window: coalesce(
            F.sum(values).over(_preceding_frame(window)), lit(0)
        ),
        combine=lambda within_block, cross_block: within_block + cross_block,
    )


def max_before(value: Column) -> BlockWindowFunction:
    """Compute the running maximum over the group's preceding rows."""
    return BlockWindowFunction(
        value,
        summarize=lambda values, _: F.max(values),
        over=lambda values, window: F.max(values).over(_preceding_frame(window)),
        combine=greatest,
    )


def last_before(value: Column) -> BlockWindowFunction:
    """Get the last non-null value among the group's preceding rows."""
    return BlockWindowFunction(
        value,
        summarize=lambda values, order: max_by(values, when(values.isNotNull(), order)),
        over=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> BlockWindowFunction:
    """Get the next row's value, or null for the group's last row. `value` must not be null."""
    return BlockWindowFunction(
        value,
        summarize=min_by,
        over=lambda values, window: lead(values).over(window),
        combine=coalesce,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> BlockWindowFunction:
    """Apply `F.sum`, `F.min` or `F.max` over the whole group."""
    return BlockWindowFunction(
        value,
        summarize=lambda values, _: agg_func(values),
        over=lambda values, window: agg_func(values).over(_unbounded_frame(window)),
        combine=lambda _, cross_block: cross_block,
    )


def with_block_window(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    columns: dict[str, BlockWindowFunction],
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add `columns`, with the same results as a window partitioned by `group` and ordered by `order`.

    `block` must be non-decreasing in `order`, and neither it nor `group` may be null. The input is
    shuffled once but read twice, so materialize it first if it is expensive to compute.

    `attributes` has one row per group. It is inner-joined to the block summaries, which adds its
    columns without another shuffle of the rows and drops unmatched groups.
    """
    block_keys = [*group, block]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    summaries = rows.groupBy(*block_keys).agg(
        *(
            func.summarize(func.value, sort_key).alias(name)
            for name, func in columns.items()
        )
    )
    group_window = Window.partitionBy(*group).orderBy(block)
    cross_block = summaries.select(
        *block_keys,
        *(
            func.over(col(name), group_window).alias(f"_{name}")
            for name, func in columns.items()
        ),
    )
    if attributes is not None:
        cross_block = cross_block.join(attributes.hint("merge"), list(group))

    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    within_block = rows.withColumns(
        {name: func.over(func.value, block_window) for name, func in columns.items()}
    )
    combined = {
        name: func.combine(col(name), col(f"_{name}")) for name, func in columns.items()
    }
    # Use a sort-merge join: the window has already sorted the rows, and the summaries grow with the data.
    return (
        within_block.join(cross_block.hint("merge"), block_keys)
        .withColumns(combined)
        .drop(*(f"_{name}" for name in columns))
    )


def with_group_totals(
    rows: DataFrame,
    group: Sequence[str],
    salt_by: Sequence[str],
    columns: dict[str, BlockWindowFunction],
) -> DataFrame:
    """Add `group_aggregate` columns to unordered groups, salting each group with a hash of `salt_by`."""
    salted = rows.withColumn("_part", hash_salt(*salt_by))
    return with_block_window(salted, group, "_part", ["_part"], columns).drop("_part")


def with_range_block(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize rows with a `block` column for `with_block_window`, when their order has no natural blocks.

    Blocks are equal-sized range partitions on `group` and `order`, so large groups are split despite skewed or
    tied timestamps, while small groups stay together. The input is computed twice, to sample the range boundaries.
    """
    partitioned = rows.repartitionByRange(
        target_task_count(rows.sparkSession), *group, *order
    )
    return materialize(partitioned.withColumn("block", spark_partition_id()))
