"""Build a lookup table from the chart of analytic accounts, and apply edits to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    lit,
    max_by,
    struct,
)

from wattledger.functions import terms
from wattledger.functions.text import trimmed
from wattledger.layout import CHART_HEADERS, MISSING_ID
from wattledger.operators.contracts import require_columns

CHART_KEY = ["plan_key", "label_key"]


def _account_id() -> Column:
    return trimmed(coalesce(col("account_id").cast("string"), lit(MISSING_ID))).alias(
        "account_id"
    )


def select_with_chart_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, the `CHART_KEY` columns and the cleaned `account_id` from chart rows or edits."""
    return df.select(*columns, terms.key("plan"), terms.key("label"), _account_id())


def chart_index(chart: DataFrame, edition: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the chart to one `account_id` per plan and label key, keeping the highest `row_no`.

    `row_count` and `id_count` are the number of rows and distinct ids per key. `edition` lists extra
    grouping columns that distinguish multiple charts.
    """
    require_columns(chart, ["row_no", *CHART_HEADERS], "The chart")
    return (
        select_with_chart_keys(chart, *edition, "row_no")
        .groupBy(*edition, *CHART_KEY)
        .agg(
            max_by("account_id", "row_no").alias("account_id"),
            F.max("row_no").alias("row_no"),
            count("*").alias("row_count"),
            count_distinct("account_id").alias("id_count"),
        )
    )


def edits_to_states(edits: DataFrame) -> DataFrame:
    """Convert each edit to the resulting state of its label."""
    return select_with_chart_keys(edits, "edit_id", "edited_at", "removed")


def index_to_states(index: DataFrame) -> DataFrame:
    """Convert a chart index to the `edits_to_states` schema, as initial states that sort before any edit."""
    return index.select(
        lit(None).cast("long").alias("edit_id"),
        lit(None).cast("timestamp_ntz").alias("edited_at"),
        lit(False).alias("removed"),
        *CHART_KEY,
        "account_id",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each label's latest state by `edited_at`, breaking ties by highest `edit_id`. Tombstones are kept."""
    latest = F.max(struct("edited_at", "edit_id", "removed", "account_id")).alias(
        "latest"
    )
    return states.groupBy(*CHART_KEY).agg(latest).select(*CHART_KEY, "latest.*")


def states_to_index(states: DataFrame) -> DataFrame:
    """Convert latest states to a chart index, dropping removed labels."""
    return states.filter(~col("removed")).select(*CHART_KEY, "account_id", "edit_id")


def apply_edits(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the chart index with all edits applied."""
    return states_to_index(
        latest_states(index_to_states(index).unionByName(edits_to_states(edits)))
    )


def build_index_history(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each label's id over [`valid_from`, `valid_to`). A null bound is open-ended."""
    states = index_to_states(index).unionByName(edits_to_states(edits))
    edit_window = Window.partitionBy(*CHART_KEY).orderBy("edited_at", "edit_id")
    return (
        states.withColumn("valid_to", lead("edited_at").over(edit_window))
        .filter(~col("removed"))
        .select(
            *CHART_KEY, "account_id", col("edited_at").alias("valid_from"), "valid_to"
        )
    )
