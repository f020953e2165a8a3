"""Month-end close: billed and earned revenue per analytic account, and the resulting balances.

A commission is billed when its export is run, but earned daily over the supply period. Revenue that is billed but
not yet earned is `deferred`; revenue that is earned but not yet billed is `unbilled`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.dates import first_day, month_index
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import ROW_KEY, drop_footer
from wattledger.operators.deliveries import (
    EXPORT_ORDER,
    deliveries,
    get_latest_versions,
)
from wattledger.operators.lines import build_allocation_entries
from wattledger.rules import ImportRules
from wattledger.scratch import scratch_scope
from wattledger.sources.published import publish

BALANCE_COLUMNS = ["billed", "earned", "deferred", "unbilled"]


def _deduplicate_billed_contracts(
    rows: DataFrame, exports: DataFrame, rules: ImportRules
) -> DataFrame:
    """Return the contracts in each file's latest export, deduplicated by deal key to keep the earliest billed."""
    columns = [
        *EXPORT_ORDER,
        "row_no",
        "ends_on",
        "share",
        "unit_price",
        *rules.field_plans,
    ]
    contracts = drop_footer(rows, rules, get_latest_versions(exports))
    keyed = contracts.select(
        with_optimizer_barrier(terms.meter(), terms.start_date()), *columns
    )
    fallback_key = when(isnull("meter") | isnull("start_date"), struct(*ROW_KEY))
    return (
        keyed.groupBy(*terms.DEAL_KEY, fallback_key)
        .agg(F.min(struct(*columns)).alias("first"))
        .select("start_date", "first.*")
    )


def monthly_balances(
    rows: DataFrame, exports: DataFrame, book: AccountBook
) -> DataFrame:
    """Compute `BALANCE_COLUMNS` per `account_id` for every `close_month` from its first activity to its last.

    A contract without a valid supply period is earned when it is billed. Entries with the same dates are aggregated
    before being exploded into months. Balances are recomputed for each month, so a settled balance is exactly 0.
    """
    billed_on = trunc(col("export_time").cast("date"), "month")
    has_period = col("start_date") <= col("end_date")
    period_bounds = [
        when(has_period, col(name)).otherwise(billed_on).alias(name)
        for name in ("start_date", "end_date")
    ]
    contracts = _deduplicate_billed_contracts(rows, exports, book.rules).select(
        "*", with_optimizer_barrier(terms.end_date())
    )
    by_period = build_allocation_entries(contracts, book).groupBy(
        "account_id", month_index(billed_on).alias("billed_in"), *period_bounds
    )

    month = col("month")
    billed_in = col("billed_in")
    value = col("value")
    month_range = sequence(
        least(billed_in, month_index("start_date")),
        greatest(billed_in, month_index("end_date")),
    )
    total_days = datediff("end_date", "start_date") + 1

    def supply_days_before(month_idx: Column) -> Column:
        return greatest(
            least(datediff(first_day(month_idx), "start_date"), total_days), lit(0)
        )

    elapsed_days = supply_days_before(month + 1)
    balance_exprs = [
        when(month == billed_in, value),
        when(
            elapsed_days > supply_days_before(month),
            value * (elapsed_days - supply_days_before(month)) / total_days,
        ),
        when(
            (month >= billed_in) & (elapsed_days < total_days),
            value * (total_days - elapsed_days) / total_days,
        ),
        when(
            (month < billed_in) & (elapsed_days > 0), value * elapsed_days / total_days
        ),
    ]
    monthly_totals = (
        by_period.agg(F.sum("allocated").alias("value"))
        .withColumn("month", explode(month_range))
        .groupBy("account_id", "month")
        .agg(
            *(
                F.sum(expr).alias(name)
                for name, expr in zip(BALANCE_COLUMNS, balance_exprs)
            )
        )
    )
    fill_until = coalesce(
        lead(month).over(Window.partitionBy("account_id").orderBy(month)) - 1, month
    )
    gap_filled = monthly_totals.withColumn("until", fill_until).withColumn(
        "closed", explode(sequence(month, "until"))
    )
    return gap_filled.select(
        "account_id",
        date_format(first_day(col("closed")), "yyyy-MM").alias("close_month"),
        *(
            zeroifnull(when(col("closed") == month, col(name))).alias(name)
            for name in BALANCE_COLUMNS
        ),
    )


def close_books(
    rows: DataFrame, log: DataFrame, book: AccountBook, output: str
) -> DataFrame:
    """Write the `monthly_balances` of the logged exports to `<output>/balances`, overwriting any previous close."""
    with scratch_scope(rows.sparkSession):
        return publish(
            monthly_balances(rows, deliveries(log), book), output, "balances"
        )
