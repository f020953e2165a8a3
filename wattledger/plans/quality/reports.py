"""Data quality checks on exports. `rows` are raw input rows; `contracts` come from `operators.contracts.drop_footer`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    day,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    make_date,
    max_by,
    month,
    sha2,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.dates import to_date
from wattledger.functions.faults import (
    TOLERANCE_DAYS,
    term_mismatch_days,
    days_from_expected_end,
)
from wattledger.functions.numbers import (
    finite_or_null,
    to_lenient_number,
    to_meter,
    to_number,
    to_share,
)
from wattledger.functions.text import constant_key, null_to_empty
from wattledger.layout import FIELDS, HEADER_FIELDS, IMPORT_COLUMNS, LINES_PER_CONTRACT
from wattledger.operators.contracts import (
    ROW_KEY,
    count_rows,
    drop_footer,
    is_footer,
    number_rows,
)
from wattledger.operators.lines import with_share
from wattledger.operators.lookups import Lookup
from wattledger.operators.medians import exact_medians
from wattledger.operators.ordered import (
    group_aggregate,
    sum_before,
    with_range_block,
    with_block_window,
)
from wattledger.plans.cleaning.reports import column_mapping
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize

OUTLIER_FACTOR = 10
TOTAL_LABEL = "total"

# Maps each parser to the fields it validates.
_FIELDS_BY_PARSER = {
    to_number: ("unit_price", "annual_mwh", "duration_months"),
    to_share: ("share",),
    to_date: ("signed_on", "starts_on", "ends_on"),
    to_meter: ("meter_id",),
}


def run_summary(
    rows: DataFrame, exports: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Return row counts by category and the output size for each export that is logged or has rows."""
    count_columns = ["input_rows", "blank_rows", "footer_rows", "contract_count"]
    return (
        exports.select("source_id", "file_path")
        .join(count_rows(rows, rules), "source_id", "full")
        .fillna(0, count_columns)
        .withColumn("line_count", col("contract_count") * LINES_PER_CONTRACT)
        .withColumn("column_count", lit(len(IMPORT_COLUMNS)))
    )


def footer_losses(rows: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Find rows misclassified by the fixed-size footer rule.

    A 'lost_contract' is dropped despite having a customer, meter or product; a 'kept_filler' is kept with none.
    """
    has_contract_data = concat("account_name", "meter_id", "product") != ""
    finding = when(has_contract_data, "lost_contract").otherwise("kept_filler")
    misclassified = number_rows(rows, rules).filter(has_contract_data == is_footer())
    return misclassified.select(
        *ROW_KEY, finding.alias("finding"), "client", terms.amount()
    )


def control_totals(rows: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Reconcile each export's billed total with the total printed in its report.

    The printed total is the price on the last row whose client is 'Total'. The `difference` has four components:
    `unreadable_prices` (billed as 0 but recoverable by lenient parsing), `cut_as_footer` (prices on dropped rows),
    `billed_total_rows` (total rows that the footer rule missed) and `unexplained` (the rest, such as later edits).
    """
    price = col("price")
    is_total = lower("client") == TOTAL_LABEL
    components = {
        "unreadable_prices": when(
            ~is_total & price.isNull(), -to_lenient_number("unit_price")
        ),
        "cut_as_footer": when(~is_total & is_footer(), -price),
        "billed_total_rows": when(is_total & ~is_footer(), price),
    }
    difference = col("billed_total") - col("printed_total")
    return (
        number_rows(rows, rules)
        .select("*", terms.price())
        .groupBy("source_id")
        .agg(
            max_by(price, when(is_total & price.isNotNull(), col("row_no"))).alias(
                "printed_total"
            ),
            zeroifnull(F.sum(when(~is_footer(), price))).alias("billed_total"),
            *(
                zeroifnull(F.sum(component)).alias(name)
                for name, component in components.items()
            ),
        )
        .select(
            "source_id",
            "printed_total",
            "billed_total",
            difference.alias("difference"),
            *components,
        )
        .withColumn("unexplained", col("difference") - sum(map(col, components)))
    )


def field_quality(
    rows: DataFrame, exports: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Count blank, unparseable and distinct values per source agency ('' if unknown) and field."""
    agencies = (
        rows.select("source_id")
        .distinct()
        .join(exports.select("source_id", "agency"), "source_id", "left")
    )
    contracts = drop_footer(
        rows, rules, agencies.withColumn("agency", null_to_empty("agency"))
    )
    value_counts = (
        contracts.unpivot("agency", list(FIELDS), "field", "value")
        .groupBy("agency", "field", "value")
        .count()
    )

    is_blank = col("value") == ""
    contract_count = col("count")
    parse_failed = coalesce(
        *(
            when(col("field").isin(*fields), parser("value").isNull())
            for parser, fields in _FIELDS_BY_PARSER.items()
        )
    )
    return value_counts.groupBy("agency", "field").agg(
        F.sum(contract_count).alias("contract_count"),
        F.sum(when(is_blank, contract_count).otherwise(0)).alias("blank_count"),
        F.sum(when(~is_blank & parse_failed, contract_count).otherwise(0)).alias(
            "unreadable_count"
        ),
        count_if(~is_blank).alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def zeroed_amounts(contracts: DataFrame) -> DataFrame:
    """Find commissions billed as 0 because they fail to parse, with the amount recovered by lenient parsing."""
    unparseable = contracts.filter((col("unit_price") != "") & terms.price().isNull())
    recovered = to_lenient_number("unit_price").alias("recovered")
    return unparseable.select(
        *ROW_KEY, col("unit_price").alias("price_text"), recovered
    )


def term_mismatches(contracts: DataFrame) -> DataFrame:
    """Return one row per contract and failed date or duration consistency check, with the discrepancy in days."""
    parsed = contracts.select(
        *ROW_KEY,
        terms.signed_date(),
        terms.start_date(),
        terms.end_date(),
        terms.months(),
    )
    days_off = term_mismatch_days()
    checks = array(
        *(
            struct(lit(name).alias("reason"), days.alias("days_off"))
            for name, days in days_off.items()
        )
    )
    return parsed.select(*ROW_KEY, inline(checks)).dropna(subset="days_off")


def swapped_dates(contracts: DataFrame) -> DataFrame:
    """Find contracts whose period matches their duration only with day and month swapped, as with month-first input.

    The suggested period is the first match after swapping the start date, then the end date, then both.
    """

    def swap_day_month(column: str) -> Column:
        return when(
            day(column) <= 12,
            make_date(year(column), least(day(column), lit(12)), month(column)),
        )

    def match_period(start: str, end: str) -> Column:
        period = struct(col(start).alias("likely_start"), col(end).alias("likely_end"))
        return when(F.abs(days_from_expected_end(start, end)) <= TOLERANCE_DAYS, period)

    likely_period = coalesce(
        match_period("swapped_start", "end_date"),
        match_period("start_date", "swapped_end"),
        match_period("swapped_start", "swapped_end"),
    )
    return (
        contracts.select(
            *ROW_KEY,
            with_optimizer_barrier(
                terms.start_date(), terms.end_date(), terms.months()
            ),
        )
        .filter(
            F.abs(days_from_expected_end("start_date", "end_date")) > TOLERANCE_DAYS
        )
        .withColumns(
            {
                "swapped_start": swap_day_month("start_date"),
                "swapped_end": swap_day_month("end_date"),
            }
        )
        .select("*", with_optimizer_barrier(likely_period.alias("likely")))
        .dropna(subset="likely")
        .select(*ROW_KEY, "start_date", "end_date", "likely.*")
    )


def share_deviations(
    contracts: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Find contracts whose share differs from their introducer's usual share, with the amount `overpaid` in euros.

    The usual share is the one used by more than half of an introducer's contracts, if any. In-house deals are
    excluded because their share goes to the broker, so nobody is overpaid or underpaid.
    """
    shares = materialize(
        with_share(contracts, rules)
        .select(
            *ROW_KEY,
            with_optimizer_barrier(terms.key("introducer")),
            "share_pct",
            terms.amount(),
        )
        .filter(~col("introducer_key").isin("", constant_key(rules.house_name)))
    )
    has_majority = F.max("count") * 2 > F.sum("count")
    usual_shares = (
        shares.groupBy("introducer_key", "share_pct")
        .count()
        .groupBy("introducer_key")
        .agg(when(has_majority, max_by("share_pct", "count")).alias("usual_pct"))
        .dropna()
    )
    overpaid = (
        col("amount") * (col("share_pct").cast("double") - col("usual_pct")) / 100
    )
    return (
        Lookup.of(usual_shares)
        .join(shares, ["introducer_key"], salt_by=ROW_KEY, how="inner")
        .filter(col("share_pct") != col("usual_pct"))
        .select(
            *ROW_KEY,
            "introducer_key",
            "share_pct",
            "usual_pct",
            overpaid.alias("overpaid"),
        )
    )


def commission_outliers(
    contracts: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find contracts whose commission per MWh is more than `factor` times higher or lower than the product median."""
    rate, median = col("rate"), col("median")
    per_mwh = finite_or_null(try_divide("price", col("mwh") * col("months") / 12))
    rates = materialize(
        contracts.select(
            *ROW_KEY,
            terms.key("product"),
            with_optimizer_barrier(terms.price(), terms.mwh(), terms.months()),
        )
        .filter((col("price") > 0) & (col("mwh") > 0) & (col("months") > 0))
        .select(*ROW_KEY, "product_key", per_mwh.alias("rate"))
        .dropna(subset="rate")
    )
    direction = when(rate > median * factor, "high").when(rate < median / factor, "low")
    return (
        Lookup.of(exact_medians(rates, ["product_key"], "rate"))
        .join(rates, ["product_key"], salt_by=ROW_KEY, how="inner")
        .select(
            *ROW_KEY,
            "product_key",
            rate,
            median.alias("median_rate"),
            direction.alias("side"),
        )
        .dropna(subset="side")
    )


def header_drift(grid: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """List all headers in use. For an unmapped header one edit from a known one, `resembles` suggests the field."""

    def score_candidate(header: str, field: str) -> Column:
        distance = levenshtein("header_key", lit(constant_key(header)), 1)
        return when(
            distance >= 0, struct(distance.alias("distance"), lit(field).alias("field"))
        )

    best_match = least(
        *(score_candidate(header, field) for header, field in HEADER_FIELDS.items())
    )
    headers = (
        column_mapping(grid, rules)
        .groupBy("header", "field")
        .agg(
            count_distinct("source_id").alias("export_count"),
            F.min("column_no").alias("first_column"),
            F.max("column_no").alias("last_column"),
        )
    )
    suggested_field = when(isnull("field"), best_match["field"]).alias("resembles")
    keyed_headers = headers.select("*", terms.key("header"))
    return keyed_headers.select(
        "header",
        "field",
        suggested_field,
        "export_count",
        "first_column",
        "last_column",
    )


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that are byte-identical to an earlier one. Only digests are shuffled, not file contents."""
    digests = uploads.select(
        "source_id",
        "received_at",
        sha2("content", 256).alias("digest"),
        length("content").cast("long").alias("size_bytes"),
    ).filter(col("size_bytes") > 0)
    order_by = ["received_at", "source_id"]
    window_columns = {
        "earlier": sum_before(lit(1)),
        "first": group_aggregate(F.min, struct(*order_by)),
    }
    blocked = with_range_block(materialize(digests), ["digest"], order_by)
    duplicates = with_block_window(
        blocked, ["digest"], "block", order_by, window_columns
    ).filter(col("earlier") > 0)
    return duplicates.select(
        "source_id",
        col("first.source_id").alias("first_source_id"),
        col("first.received_at").alias("first_received_at"),
        (col("earlier") + 1).alias("copy_no"),
        "size_bytes",
    )
