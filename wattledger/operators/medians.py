"""Distributed exact medians. Spark's built-in median holds all of a group's distinct values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, lit, log2

from wattledger.operators.ordered import group_aggregate, sum_before, with_block_window

_BANDS_PER_DOUBLING = 1024
_SMALLEST_DOUBLE = 5e-324


def exact_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` of each group's finite values, averaging the middle two for an even count.

    Distinct values are ranked within narrow logarithmic buckets, which distribute positive values
    across tasks. Values <= 0 share one bucket.
    """
    log_bucket = floor(
        log2(greatest(value_col, lit(_SMALLEST_DOUBLE))) * _BANDS_PER_DOUBLING
    )
    frequency = col("count")
    count_below = col("below")
    total_count = col("total")
    ranked = with_block_window(
        rows.groupBy(*group_cols, value_col).count().withColumn("band", log_bucket),
        group_cols,
        block="band",
        order=[value_col],
        columns={
            "below": sum_before(frequency),
            "total": group_aggregate(F.sum, frequency),
        },
    )
    is_middle_value = (count_below * 2 <= total_count) & (
        (count_below + frequency) * 2 >= total_count
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
