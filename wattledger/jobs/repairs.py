"""Impute missing contract fields from related data, and record which values were imputed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import matching_names_csv, empty_to_null
from wattledger.operators.contracts import ROW_KEY, drop_footer
from wattledger.operators.nearest import with_nearest
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.published import publish

# These fields describe the meter rather than the contract, so they can be copied between contracts on the same meter.
METER_FIELDS = ["account_name", "product", "mwh"]


def repair_contracts(contracts: DataFrame) -> DataFrame:
    """Impute missing contract fields where possible, and list the imputed fields in `filled_fields`.

    A missing start or end date is derived from the other date and a duration in whole months. `METER_FIELDS` are
    copied from the contract on the same meter with the nearest start date, since meters change owners. Ties go to
    the earlier date, then to the last export and row. Copied values are never propagated further.
    """
    text_columns = (
        empty_to_null(field).alias(field) for field in ("account_name", "product")
    )
    typed_columns = with_optimizer_barrier(
        terms.meter(), terms.mwh(), terms.months(), terms.start_date(), terms.end_date()
    )
    derived_dates = {
        "derived_start_date": when(
            isnull("start_date"), terms.expected_start("end_date")
        ),
        "derived_end_date": when(isnull("end_date"), terms.expected_end("start_date")),
    }
    fallbacks = {field: f"derived_{field}" for field in ("start_date", "end_date")}
    with_dates = (
        contracts.select(*ROW_KEY, *text_columns, typed_columns)
        .withColumns(derived_dates)
        .drop("months")
    )
    with_dates = materialize(
        with_dates.withColumns(
            {field: coalesce(field, fallback) for field, fallback in fallbacks.items()}
        )
    )

    fallbacks = {field: f"nearest_{field}" for field in METER_FIELDS} | fallbacks
    return with_nearest(
        with_dates, "meter", "start_date", METER_FIELDS, rank=ROW_KEY
    ).select(
        *ROW_KEY,
        "meter",
        *(
            coalesce(field, fallback).alias(field)
            for field, fallback in fallbacks.items()
        ),
        matching_names_csv(
            {field: isnotnull(fallback) for field, fallback in fallbacks.items()}
        ).alias("filled_fields"),
    )


def store_repaired_contracts(
    rows: DataFrame, output: str, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Repair the contracts in the export rows, write them to `<output>/repaired`, and return them."""
    with scratch_scope(rows.sparkSession):
        return publish(repair_contracts(drop_footer(rows, rules)), output, "repaired")
