"""Deal reports. A deal is keyed by meter and start date, and may appear many times across exports.

`contracts` come from `operators.contracts.drop_footer`, or from `number_contracts` when the supplier is needed.
`exports` come from `operators.deliveries.deliveries`. After deduplicating by deal key, a meter has at most
one row per calendar day, so a plain window partitioned by meter has bounded partition size.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.numbers import number_or_zero
from wattledger.functions.text import matching_names_csv
from wattledger.layout import FIELDS
from wattledger.operators.contracts import ROW_KEY, drop_footer, select_with_deal_key
from wattledger.operators.deliveries import (
    EXPORT_ORDER,
    explode_version_pairs,
    with_adjacent_versions,
    get_latest_versions,
)
from wattledger.operators.lines import with_share
from wattledger.operators.ordered import (
    last_before,
    max_before,
    next_value,
    group_aggregate,
    sum_before,
    with_group_totals,
    with_range_block,
    with_block_window,
)
from wattledger.operators.set_similarity import find_similar_sets
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def double_billing(
    rows: DataFrame, exports: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Find deals billed more than once in the latest export versions. `excess` sums all amounts but the first."""
    billed = select_with_deal_key(
        drop_footer(rows, rules, get_latest_versions(exports)),
        "export_time",
        *ROW_KEY,
        terms.amount(),
    )
    sort_key = struct(*EXPORT_ORDER, "row_no")
    deal_aggs = {
        "first": group_aggregate(F.min, sort_key),
        "contract_count": group_aggregate(F.sum, lit(1)),
    }
    return (
        with_group_totals(materialize(billed), terms.DEAL_KEY, ROW_KEY, deal_aggs)
        .filter(col("contract_count") > 1)
        .groupBy(*terms.DEAL_KEY, "contract_count")
        .agg(
            count_distinct("source_id").alias("export_count"),
            F.min("first.source_id").alias("first_source_id"),
            F.min("first.row_no").alias("first_row_no"),
            # Sum the duplicates directly: subtracting a very large first amount from the total would lose precision.
            F.sum(when(sort_key != col("first"), col("amount"))).alias("excess"),
        )
    )


def covered_periods(contracts: DataFrame) -> DataFrame:
    """Return each meter's distinct supply periods with `covered_until`, the latest end date of its earlier periods."""
    dated = select_with_deal_key(contracts, with_optimizer_barrier(terms.end_date()))
    periods = dated.filter(col("start_date") <= col("end_date")).distinct()
    coverage_agg = {"covered_until": max_before(col("end_date"))}
    return with_block_window(
        materialize(periods),
        ["meter"],
        "start_date",
        ["start_date", "end_date"],
        coverage_agg,
    )


def overlapping_deals(contracts: DataFrame) -> DataFrame:
    """Find supply periods that begin while the meter is still under an earlier contract."""
    overlapping = covered_periods(contracts).filter(
        col("start_date") <= col("covered_until")
    )
    return overlapping.withColumn(
        "overlap_days", datediff(least("end_date", "covered_until"), "start_date") + 1
    )


def supply_gaps(contracts: DataFrame) -> DataFrame:
    """Find coverage gaps between a meter's contracts, during which it earned no commission."""
    first_day = date_add("covered_until", 1)
    last_day = date_sub("start_date", 1)
    gap_days = datediff(last_day, first_day) + 1
    gaps = covered_periods(contracts).filter(gap_days > 0)
    return gaps.select(
        "meter",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        gap_days.alias("gap_days"),
    )


def renewals_due(contracts: DataFrame, as_of_date: date) -> DataFrame:
    """Find meters whose latest contract ends within a year from `as_of_date`."""
    detail_cols = [*ROW_KEY, "account_name", "seller", "unit_price"]
    latest = F.max(struct("end_date", *detail_cols)).alias("latest")
    days_left = datediff("end_date", lit(as_of_date)).alias("days_left")
    return (
        contracts.select(
            with_optimizer_barrier(terms.meter(), terms.end_date()), *detail_cols
        )
        .filter(col("meter").isNotNull() & (col("end_date") >= as_of_date))
        .groupBy("meter")
        .agg(latest)
        .select("meter", "latest.*")
        .filter(col("end_date") < add_months(lit(as_of_date), 12))
        .select(
            "meter",
            "end_date",
            days_left,
            "account_name",
            terms.key("seller"),
            terms.amount(),
        )
    )


def supplied_deals(contracts: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate to each deal's last contract with a `supplier`, keeping `fields` and adding the meter's `next_supplier`."""
    last_contract = F.max(struct(*ROW_KEY, "supplier", *fields)).alias("last")
    return (
        select_with_deal_key(
            contracts, *ROW_KEY, with_optimizer_barrier(terms.supplier()), *fields
        )
        .filter(col("supplier") != "")
        .groupBy(*terms.DEAL_KEY)
        .agg(last_contract)
        .select(*terms.DEAL_KEY, "last.*")
        .withColumn("next_supplier", _next_deal_value("supplier"))
    )


def _next_deal_value(column: str) -> Column:
    return lead(column).over(Window.partitionBy("meter").orderBy("start_date"))


def supplier_switches(contracts: DataFrame) -> DataFrame:
    """Aggregate meter transitions and annual volume per supplier pair, including same-supplier renewals."""
    transitions = (
        supplied_deals(contracts, "annual_mwh")
        .withColumn("next_mwh", _next_deal_value("annual_mwh"))
        .dropna(subset="next_supplier")
        .groupBy(
            col("supplier").alias("from_supplier"),
            col("next_supplier").alias("to_supplier"),
        )
        .agg(
            count("*").alias("move_count"),
            F.sum(number_or_zero("next_mwh")).alias("mwh"),
        )
    )
    supplier_total = F.sum("move_count").over(Window.partitionBy("from_supplier"))
    return transitions.withColumn("move_share", col("move_count") / supplier_total)


def deal_history(
    rows: DataFrame, exports: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each deal's commission terms, with a new version per export that changes them."""
    value_cols = ["row_no", "unit_price", "share", "introducer"]
    contracts = select_with_deal_key(
        drop_footer(rows, rules, exports), *EXPORT_ORDER, *value_cols
    )
    last_contract = F.max(struct(*value_cols)).alias("last")
    per_export = (
        contracts.groupBy(*terms.DEAL_KEY, *EXPORT_ORDER)
        .agg(last_contract)
        .select("*", "last.*")
    )
    deal_terms = struct(terms.amount(), "share_pct", terms.key("introducer")).alias(
        "terms"
    )
    snapshots = materialize(
        with_share(per_export, rules).select(*terms.DEAL_KEY, *EXPORT_ORDER, deal_terms)
    )
    snapshots = with_range_block(snapshots, terms.DEAL_KEY, EXPORT_ORDER)

    with_previous = with_block_window(
        snapshots,
        terms.DEAL_KEY,
        "block",
        EXPORT_ORDER,
        {"before": last_before(col("terms"))},
    )
    changes = materialize(
        with_previous.filter(~col("terms").eqNullSafe(col("before"))).drop("before")
    )
    version_aggs = {
        "earlier": sum_before(lit(1)),
        "valid_to": next_value(col("export_time")),
    }
    return with_block_window(
        changes, terms.DEAL_KEY, "block", EXPORT_ORDER, version_aggs
    ).select(
        *terms.DEAL_KEY,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "source_id",
        "terms.*",
        col("export_time").alias("valid_from"),
        "valid_to",
    )


def export_changes(
    rows: DataFrame, exports: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Diff each version of a file against the previous one, marking deals as 'added', 'removed' or 'changed'.

    The client is not compared, because grouped reports show it on whichever row comes first.
    """
    compared_fields = [field for field in FIELDS if field != "client"]

    def get_last_record(version_col: str) -> Column:
        return max_by(
            struct(*compared_fields),
            when(col("source_id") == col(version_col), col("row_no")),
        )

    def get_amount(version: str) -> Column:
        return when(
            col(version).isNotNull(), number_or_zero(f"{version}.unit_price")
        ).alias(f"{version}_amount")

    contracts = drop_footer(rows, rules, with_adjacent_versions(exports))
    record_pairs = (
        explode_version_pairs(
            select_with_deal_key(
                contracts, *ROW_KEY, "previous_id", "next_id", *compared_fields
            )
        )
        .groupBy("newer", "older", *terms.DEAL_KEY)
        .agg(
            get_last_record("newer").alias("new"), get_last_record("older").alias("old")
        )
    )
    differences = {
        field: col(f"old.{field}") != col(f"new.{field}") for field in compared_fields
    }
    return record_pairs.filter(~col("old").eqNullSafe(col("new"))).select(
        col("newer").alias("source_id"),
        col("older").alias("previous_id"),
        *terms.DEAL_KEY,
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        matching_names_csv(differences).alias("changed_fields"),
        get_amount("old"),
        get_amount("new"),
    )


def near_duplicate_exports(
    contracts: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find all pairs of exports whose deal sets have a Jaccard similarity of at least `threshold`."""
    deal_key = concat("meter", unix_date("start_date").cast("string")).alias("item")
    pairs = find_similar_sets(
        select_with_deal_key(contracts, "source_id").select(
            col("source_id").alias("set"), deal_key
        ),
        threshold,
    )
    return pairs.withColumnsRenamed({"set_a": "source_a", "set_b": "source_b"})
