"""Commission aggregates. Contracts are not deduplicated.

`contracts` come from `operators.contracts.drop_footer`, or from `number_contracts` where the supplier is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    datediff,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    least,
    lit,
    months_between,
    percentile_approx,
    row_number,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import empty_to_null
from wattledger.operators.accounts import AccountBook
from wattledger.operators.lines import build_allocation_entries

ANALYTIC_AXES = ["bu_id", "type_id", "product_id", "account_id"]
# 2 ** 14 HyperLogLog registers give a standard error under 1 percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def _format_month(month: str) -> Column:
    return date_format(month, "yyyy-MM")


def analytic_rollup(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Roll up allocated commission over the four analytic dimensions; `depth` is how many a row is grouped by."""
    grouped_entries = build_allocation_entries(contracts, book).groupBy(*ANALYTIC_AXES)
    totals = (
        grouped_entries.agg(
            count("*").alias("entries"), F.sum("allocated").alias("allocated")
        )
        .rollup(*ANALYTIC_AXES)
        .agg(
            (len(ANALYTIC_AXES) - bit_count(grouping_id())).alias("depth"),
            F.sum("entries").alias("entry_count"),
            F.sum("allocated").alias("allocated"),
        )
    )
    return totals.select("depth", *ANALYTIC_AXES, "entry_count", "allocated")


def partner_statements(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Aggregate commission by account and signing month ('unknown' if undated), with year-to-date totals."""
    with_month = contracts.withColumn("month", trunc(terms.signed_date(), "month"))
    monthly_totals = (
        build_allocation_entries(with_month, book)
        .groupBy("account_id", "month")
        .agg(
            count("*").alias("contract_count"),
            F.sum("amount").alias("gross"),
            F.sum("allocated").alias("allocated"),
        )
    )
    ytd_window = Window.partitionBy("account_id", F.year("month")).orderBy("month")
    return monthly_totals.select(
        "account_id",
        coalesce(_format_month("month"), lit("unknown")).alias("signing_month"),
        "contract_count",
        "gross",
        "allocated",
        when(col("month").isNotNull(), F.sum("allocated").over(ytd_window)).alias(
            "year_to_date"
        ),
    )


def supplier_billing(contracts: DataFrame) -> DataFrame:
    """Aggregate billed commission by supplier and signing month, with the total for the same month a year earlier."""
    month = trunc(terms.signed_date(), "month").alias("month")
    monthly_totals = (
        contracts.select(
            terms.supplier(),
            with_optimizer_barrier(month),
            terms.meter(),
            terms.mwh(),
            terms.amount(),
        )
        .dropna(subset="month")
        .groupBy("supplier", "month")
        .agg(
            count("*").alias("contract_count"),
            count_distinct("meter").alias("meter_count"),
            zeroifnull(F.sum("mwh")).alias("mwh"),
            F.sum("amount").alias("total"),
        )
    )
    prior_year_window = (
        Window.partitionBy("supplier", F.month("month"))
        .orderBy(F.year("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        "supplier",
        _format_month("month").alias("signing_month"),
        "contract_count",
        "meter_count",
        "mwh",
        "total",
        F.sum("total").over(prior_year_window).alias("prior_year_total"),
    )


def top_sellers(contracts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each quarter's `top_n` sellers by signed commission, comparing to the cent and breaking ties by name."""
    quarter = trunc(terms.signed_date(), "quarter").alias("quarter")
    rank_window = Window.partitionBy("quarter").orderBy(
        F.round("total", 2).desc(), "seller_key"
    )
    quarter_text = date_format("quarter", "yyyy-'Q'Q").alias("signing_quarter")
    return (
        contracts.select(
            with_optimizer_barrier(quarter, terms.key("seller")), terms.amount()
        )
        .filter(col("quarter").isNotNull() & (col("seller_key") != ""))
        .groupBy("quarter", "seller_key")
        .agg(count("*").alias("contract_count"), F.sum("amount").alias("total"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(quarter_text, "place", "seller_key", "contract_count", "total")
    )


def commission_accrual(contracts: DataFrame) -> DataFrame:
    """Return accrued commission and active contract counts per product and month, prorating commission by day.

    Contracts are pre-aggregated by period, so only distinct periods are exploded into months.
    """
    periods = (
        contracts.select(
            terms.key("product"),
            with_optimizer_barrier(terms.start_date(), terms.end_date()),
            terms.amount(),
        )
        .filter(col("start_date") <= col("end_date"))
        .groupBy("product_key", "start_date", "end_date")
        .agg(count("*").alias("contracts"), F.sum("amount").alias("amount"))
    )
    first_month = trunc("start_date", "month")
    max_month_offset = months_between(trunc("end_date", "month"), first_month).cast(
        "int"
    )
    active_days = (
        datediff(least("end_date", last_day("month")), greatest("start_date", "month"))
        + 1
    )
    accrued = col("amount") * active_days / (datediff("end_date", "start_date") + 1)
    return (
        periods.withColumn("later_months", max_month_offset)
        .withColumn("offset", explode(sequence(lit(0), "later_months")))
        .withColumn("month", add_months(first_month, col("offset")))
        .groupBy("product_key", "month")
        .agg(F.sum("contracts").alias("active_count"), F.sum(accrued).alias("accrued"))
        .select(
            "product_key",
            _format_month("month").alias("supply_month"),
            "active_count",
            "accrued",
        )
    )


def portfolio_counts(contracts: DataFrame) -> DataFrame:
    """Estimate distinct meter and customer counts for each introducer, per year and across 'all' years.

    The yearly HyperLogLog sketches are merged for the overall estimate, so contracts are scanned only once.
    """
    year = F.year(terms.signed_date()).alias("year")
    sketches = (
        contracts.select(
            terms.key("introducer"),
            with_optimizer_barrier(year),
            terms.meter(),
            terms.customer(),
        )
        .dropna(subset="year")
        .groupBy("introducer_key", "year")
        .agg(
            count("*").alias("contracts"),
            hll_sketch_agg("meter", SKETCH_BITS).alias("meters"),
            hll_sketch_agg(empty_to_null("customer"), SKETCH_BITS).alias("customers"),
        )
    )
    return (
        sketches.withColumn(
            "signing_year", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("introducer_key", "signing_year")
        .agg(
            F.sum("contracts").alias("contract_count"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("meter_estimate"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def amount_quantiles(contracts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of parseable commissions per product and deal type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = (
        contracts.select(
            terms.key("product"),
            terms.key("deal_type").alias("type_key"),
            with_optimizer_barrier(terms.price()),
        )
        .dropna(subset="price")
        .groupBy("product_key", "type_key")
        .agg(
            count("*").alias("contract_count"),
            percentile_approx(
                "price", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("values"),
        )
    )
    return stats.withColumns(
        {name: col("values")[index] for index, name in enumerate(quantiles)}
    ).drop("values")
