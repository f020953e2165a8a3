"""Named data quality checks for contracts, used in reports and correction sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, when

from wattledger.functions import allocation, terms
from wattledger.layout import MISSING_ID
from wattledger.rules import ImportRules

TOLERANCE_DAYS = 1

# Map each raw field to the typed column that `terms` parses it into.
TYPED_FIELDS = {
    "meter_id": "meter",
    "unit_price": "price",
    "duration_months": "months",
    "annual_mwh": "mwh",
    "signed_on": "signed_date",
    "starts_on": "start_date",
    "ends_on": "end_date",
}


def unparseable_field_checks() -> dict[str, Column]:
    """Return a condition per `TYPED_FIELDS` entry, true if the raw field is non-empty but its typed column is null."""
    return {
        field: (col(field) != "") & isnull(column)
        for field, column in TYPED_FIELDS.items()
    }


def days_from_expected_end(start: Column | str, end: Column | str) -> Column:
    """Return the days from the expected end date to `end`, or null unless `months` is a valid whole number."""
    return datediff(end, terms.expected_end(start))


def term_mismatch_days() -> dict[str, Column]:
    """Return the discrepancy in days for each consistency check on the dates and `months`, or null if there is none."""
    term_days = datediff("end_date", "start_date")
    signing_delay = datediff("signed_date", "start_date")
    end_offset = days_from_expected_end("start_date", "end_date")
    return {
        "ends_before_start": when(term_days < 0, term_days),
        "signed_after_start": when(signing_delay > 0, signing_delay),
        "duration_differs": when(F.abs(end_offset) > TOLERANCE_DAYS, end_offset),
    }


def allocation_review_checks(rules: ImportRules) -> dict[str, Column]:
    """Return the conditions that flag an allocation for an accountant's review before posting.

    They require the columns added by `with_allocation_inputs`.
    """
    return {
        "share_reread": col("first_pct") != col("share_pct"),
        "share_out_of_range": ~col("share_pct").between(0, 100),
        "entries_merged": allocation.is_partner_residual_account(),
        "total_not_100": allocation.total_pct() != 100,
        "no_type_account": col("type_id").isin("", MISSING_ID),
        "no_product_account": col("product_id").isin("", MISSING_ID),
        "no_partner_account": col("partner_id").isin(
            "", MISSING_ID, rules.no_partner_id
        ),
    }
