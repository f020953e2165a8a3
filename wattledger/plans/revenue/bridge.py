"""Month-over-month bridge of annual recurring commission.

A deal's rate is its annualized commission, and a customer's balance is the sum of the rates of its active deals.
Instead of being exploded into one row per month, each deal produces two events: a start in its first month and an
end in the month after its last. A balance can only change in a month that has an event.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_format,
    datediff,
    explode,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.dates import first_day, month_index
from wattledger.operators.contracts import ROW_KEY, select_with_deal_key
from wattledger.scratch import materialize

MOVEMENTS = ["won", "won_back", "grown", "shrunk", "lost"]


def _get_deal_rates(contracts: DataFrame) -> DataFrame:
    """Return each deal's `customer`, annualized `rate` and active months, from `since` to `until` (exclusive)."""
    value_columns = ["customer", "amount", "end_date"]
    parsed = contracts.select(
        "*", with_optimizer_barrier(terms.customer(), terms.amount(), terms.end_date())
    )
    is_valid = (
        (col("customer") != "")
        & (col("amount") > 0)
        & (col("end_date") >= col("start_date"))
    )
    latest = F.max(struct(*ROW_KEY, *value_columns)).alias("last")
    deals = (
        select_with_deal_key(parsed, *ROW_KEY, *value_columns)
        .filter(is_valid)
        .groupBy(*terms.DEAL_KEY)
        .agg(latest)
    )
    return deals.select(
        "last.customer",
        (
            col("last.amount") * 365 / (datediff("last.end_date", "start_date") + 1)
        ).alias("rate"),
        month_index("start_date").alias("since"),
        month_index(date_add("last.end_date", 1)).alias("until"),
    ).filter(col("since") < col("until"))


def _aggregate_monthly_movements(rates: DataFrame) -> DataFrame:
    """Aggregate the `MOVEMENTS` and `net_customers` gained for each month that has an event."""
    events = rates.select(
        "customer", "rate", posexplode(array("since", "until")).alias("is_end", "month")
    )
    is_start = col("is_end") == 0
    monthly_changes = events.groupBy("customer", "month").agg(
        F.sum(when(is_start, 1).otherwise(-1)).alias("net_deals"),
        zeroifnull(F.sum(when(is_start, col("rate")))).alias("started"),
        zeroifnull(F.sum(when(~is_start, col("rate")))).alias("ended"),
    )
    # Each window partition has at most one row per month, regardless of the customer's deal count.
    window = Window.partitionBy("customer").orderBy("month")
    customer_months = monthly_changes.withColumns(
        {
            "deals": F.sum("net_deals").over(window),
            "is_new": row_number().over(window) == 1,
        }
    )
    is_active = col("deals") > 0
    was_active = col("deals") > col("net_deals")
    started, ended = col("started"), col("ended")
    amounts = [
        when(col("is_new"), started),
        when(~col("is_new") & ~was_active, started),
        when(was_active & is_active & (started > ended), started - ended),
        when(was_active & is_active & (started < ended), ended - started),
        when(~is_active, ended),
    ]
    return customer_months.groupBy("month").agg(
        F.sum(is_active.cast("int") - was_active.cast("int")).alias("net_customers"),
        *(F.sum(amount).alias(name) for name, amount in zip(MOVEMENTS, amounts)),
    )


def commission_bridge(contracts: DataFrame) -> DataFrame:
    """Return each month's `opening` and `closing` balance, the `MOVEMENTS` between them and the `customer_count`.

    Movements are `won` (new customer), `won_back` (reactivation after at least one inactive month), `grown`
    (expansion), `shrunk` (contraction) and `lost` (churn). Deals are deduplicated, keeping the last contract.
    Months are contiguous from the first active month to the month after the last. Each closing balance is computed
    independently so that rounding errors do not accumulate.
    """
    rates = materialize(_get_deal_rates(contracts))
    periods = rates.groupBy("since", "until").agg(F.sum("rate").alias("rate"))
    active_rates = periods.withColumn(
        "month", explode(sequence("since", col("until") - 1))
    )
    event_months = _aggregate_monthly_movements(rates).join(
        active_rates.groupBy("month").agg(F.sum("rate").alias("closing")),
        "month",
        "left",
    )

    # The unpartitioned window sees at most one row per calendar month. Balances are forward-filled between events.
    month_window = Window.orderBy("month")
    closing = zeroifnull("closing")
    span_end = coalesce(lead("month").over(month_window) - 1, "month")
    spans = event_months.withColumns(
        {
            "customer_count": F.sum("net_customers").over(month_window),
            "opening": lag(closing, default=0.0).over(month_window),
            "shown": sequence("month", span_end),
        }
    )
    is_event_month = col("shown") == col("month")
    return spans.withColumn("shown", explode("shown")).select(
        date_format(first_day("shown"), "yyyy-MM").alias("book_month"),
        "customer_count",
        when(is_event_month, col("opening")).otherwise(closing).alias("opening"),
        *(
            zeroifnull(when(is_event_month, col(name))).alias(name)
            for name in MOVEMENTS
        ),
        closing.alias("closing"),
    )
