"""Column expressions that allocate a commission across analytic accounts.

The expressions use a contract's five analytic codes and its `share_pct`. The partner is allocated
`share_pct`, and the residual account, if any, the remainder up to 100. When both are the same account,
only the remainder is posted: a share of 60 produces a single entry of 40.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    when,
    zeroifnull,
)

from wattledger.functions.text import json_string


def is_partner_residual_account() -> Column:
    """Return whether the partner account is also the residual account."""
    return (col("residual_id") != "") & (col("residual_id") == col("partner_id"))


def _remaining_pct() -> Column:
    return greatest(100 - col("share_pct"), lit(0))


def partner_pct() -> Column:
    """Return the percentage posted to the partner. The value is not clamped."""
    return when(is_partner_residual_account(), _remaining_pct()).otherwise(
        col("share_pct")
    )


def residual_pct() -> Column:
    """Return the percentage posted to the residual account, or null if it has no separate entry."""
    return when(~col("residual_id").isin(lit(""), col("partner_id")), _remaining_pct())


def total_pct() -> Column:
    """Return the sum of the posted percentages, which may differ from 100."""
    return (partner_pct() + zeroifnull(residual_pct())).alias("total_pct")


def analytic_key(account_id: Column | str) -> Column:
    """Concatenate an entry's four analytic dimensions, e.g. '49,11,21,31'. Unknown dimensions are left empty."""
    return concat_ws(",", "bu_id", "type_id", "product_id", account_id)


def allocation_json() -> Column:
    """The split as the accounting system imports it: {"49,11,21,31": 75, "49,11,21,76": 25}."""

    def format_entry(account_col: str, pct: Column) -> Column:
        return concat(
            json_string(analytic_key(account_col)), lit(": "), pct.cast("string")
        )

    entries = concat_ws(
        ", ",
        format_entry("partner_id", partner_pct()),
        format_entry("residual_id", residual_pct()),
    )
    return concat(lit("{"), entries, lit("}"))
