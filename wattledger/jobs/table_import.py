"""Import exports that are already stored as tables, either with named columns or as raw grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from wattledger.errors import UnusableInputError
from wattledger.functions import terms
from wattledger.functions.faults import TYPED_FIELDS, unparseable_field_checks
from wattledger.functions.text import matching_names_csv, empty_to_null
from wattledger.jobs.charts import load_account_book
from wattledger.layout import FIELDS, HEADER_FIELDS
from wattledger.operators.contracts import (
    ROW_KEY,
    number_contracts,
    select_standard_fields,
)
from wattledger.operators.grids import bind_headers, check_grid_headers
from wattledger.operators.lines import order_lines
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.published import publish


def rename_headers(rows: DataFrame) -> DataFrame:
    """Rename columns that still have a CRM header to their standard field name."""
    names = [HEADER_FIELDS.get(name, name) for name in rows.columns]
    if duplicate_fields := [field for field in FIELDS if names.count(field) > 1]:
        raise UnusableInputError(
            f"The export table has several columns for: {', '.join(duplicate_fields)}"
        )
    return rows.toDF(*names)


def read_export_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet table of export rows into the 14 standard fields, accepting field names or CRM headers."""
    return select_standard_fields(rename_headers(spark.read.parquet(source)))


def import_rows(
    spark: SparkSession,
    source: str,
    chart: str,
    output: str,
    aliases: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert a Parquet table of export rows to order lines, write them to `<output>/lines`, and return them."""
    rows = read_export_rows(spark, source)
    lines = order_lines(
        number_contracts(rows, rules), load_account_book(spark, chart, aliases, rules)
    )
    return publish(lines, output, "lines")


def import_grids(
    spark: SparkSession,
    source: str,
    chart: str,
    output: str,
    aliases: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert a Parquet table of raw grids to order lines, write them to `<output>/lines`, and return them.

    Exports with an invalid header are listed with the reason in `<output>/rejected`.
    """
    grid = spark.read.parquet(source)
    book = load_account_book(spark, chart, aliases, rules)
    with scratch_scope(spark):
        headers = materialize(check_grid_headers(grid, rules).drop("cells"))
        publish(headers.filter(col("status") != "ok").drop("named"), output, "rejected")
        return publish(
            order_lines(
                number_contracts(bind_headers(grid, rules, headers), rules), book
            ),
            output,
            "lines",
        )


def cast_contracts(rows: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Cast contracts to typed columns, keeping original values in `raw` and listing unparseable fields in `bad_fields`."""
    typed = number_contracts(rows.withColumn("raw", struct(*FIELDS)), rules).select(
        *ROW_KEY,
        terms.supplier(),
        terms.customer(),
        terms.meter(),
        terms.key("product"),
        terms.price(),
        terms.months(),
        terms.mwh(),
        terms.signed_date(),
        terms.start_date(),
        terms.end_date(),
        *TYPED_FIELDS,
        "raw",
    )
    validated = typed.withColumns(
        {
            "customer": empty_to_null("customer"),
            "bad_fields": matching_names_csv(unparseable_field_checks()),
        }
    )
    return validated.drop(*TYPED_FIELDS)


def store_typed_contracts(
    rows: DataFrame, output: str, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Write parseable contracts to `<output>/clean` and the rest to `<output>/quarantine`, and return their union."""
    is_clean = col("bad_fields") == ""
    with scratch_scope(rows.sparkSession):
        typed = materialize(
            cast_contracts(rows, rules).withColumn("raw", when(~is_clean, col("raw")))
        )
        clean = publish(typed.filter(is_clean).drop("raw"), output, "clean")
        quarantined = publish(typed.filter(~is_clean), output, "quarantine")
    return clean.unionByName(quarantined.drop("raw"))
