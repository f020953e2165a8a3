"""Build commission entries and sales-order lines from contracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    rtrim,
    struct,
)

from wattledger.functions import allocation, terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.dates import day_first_text
from wattledger.functions.numbers import french_decimal, to_share, to_whole_percent
from wattledger.functions.text import labelled
from wattledger.layout import IMPORT_COLUMNS, IMPORT_HEADERS, LINES_PER_CONTRACT
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import ROW_KEY
from wattledger.rules import DEFAULT_RULES, ImportRules


def with_share(contracts: DataFrame, rules: ImportRules = DEFAULT_RULES) -> DataFrame:
    """Add `first_pct` (the share as a whole percentage) and `share_pct` (the percentage used for allocation)."""
    return (
        contracts.withColumn("first_pct", to_share("share"))
        .withColumn("first_pct", to_whole_percent("first_pct"))
        .withColumn(
            "share_pct",
            to_whole_percent("first_pct") if rules.reread_share else col("first_pct"),
        )
    )


def with_allocation_inputs(
    contracts: DataFrame, account_book: AccountBook
) -> DataFrame:
    """Add the analytic codes and share columns required by `functions.allocation`."""
    return account_book.with_codes(with_share(contracts, account_book.rules))


def build_allocation_entries(
    contracts: DataFrame, account_book: AccountBook
) -> DataFrame:
    """Return one row per contract and account, with `entry_no`, `account_id`, `pct` and `allocated` (in euros)."""
    entries = array(
        struct(
            col("partner_id").alias("account_id"), allocation.partner_pct().alias("pct")
        ),
        struct(
            col("residual_id").alias("account_id"),
            allocation.residual_pct().alias("pct"),
        ),
    )
    return (
        with_allocation_inputs(contracts.select("*", terms.amount()), account_book)
        .select("*", posexplode(entries).alias("entry_no", "entry"))
        .select("*", "entry.*")
        .drop("entry")
        .filter(col("pct").isNotNull())
        .withColumn("allocated", col("amount") * col("pct") / 100)
    )


def product_line_columns() -> dict[str, Column]:
    """Return the populated columns of a contract's billable line. Requires the output of `with_allocation_inputs`."""
    return {
        "client": col("client"),
        "product": col("product"),
        "title": rtrim(concat(lit("Contrat Energie "), "product")),
        "quantity": lit("1"),
        "unit_price": terms.amount(),
        "allocation": allocation.allocation_json(),
    }


def note_line_columns(rules: ImportRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the populated columns of a contract's note line, with the labels printed on the order.

    Requires the contract fields and `terms.mwh`.
    """
    consumption = coalesce(french_decimal("mwh"), lit("0"))
    return {
        "display_type": lit("NOTE"),
        "title": labelled("RAISON SOCIALE", "account_name"),
        "meter_note": labelled("PDL", "meter_id"),
        "signed_note": labelled(
            "Date de signature", day_first_text("signed_on", rules)
        ),
        "start_note": labelled(
            "Date de début contrat", day_first_text("starts_on", rules)
        ),
        "end_note": labelled(
            "Date de fin de contrat", day_first_text("ends_on", rules)
        ),
        "duration_note": labelled("Durée du contrat (en mois)", "duration_months"),
        "consumption_note": labelled(
            "Consommation annuelle de référence (CAR)", consumption, unit="  MWh/an"
        ),
    }


def order_lines(
    contracts: DataFrame, account_book: AccountBook, *extra_columns: str
) -> DataFrame:
    """Build a product line followed by a note line for each contract, numbered per export by `line_pos`.

    The client is populated only when it changes, which is how the accounting system detects the
    start of a sales order. `extra_columns` are copied from the contract to both lines.
    """

    def build_line(line_no: int, overrides: dict[str, Column]) -> Column:
        cells = {
            **dict.fromkeys(IMPORT_COLUMNS, lit("")),
            "unit_price": lit(None).cast("double"),
            **overrides,
        }
        return struct(
            lit(line_no).alias("line_no"),
            *(cell.alias(name) for name, cell in cells.items())
        )

    common_columns = [*extra_columns, *ROW_KEY, "contract_no"]
    billing_columns = [
        terms.shown_client().alias("client"),
        "share",
        "unit_price",
        *account_book.rules.field_plans,
    ]
    note = build_line(1, note_line_columns(account_book.rules)).alias("note")
    with_note = contracts.select("*", terms.mwh()).select(
        *common_columns, *billing_columns, with_optimizer_barrier(note)
    )
    line_pos = (col("contract_no") - 1) * LINES_PER_CONTRACT + col("line_no") + 1
    return (
        with_allocation_inputs(with_note, account_book)
        .select(
            *common_columns,
            inline(array(build_line(0, product_line_columns()), "note"))
        )
        .select(
            *extra_columns,
            *ROW_KEY,
            "line_no",
            line_pos.alias("line_pos"),
            *IMPORT_COLUMNS
        )
    )


def to_import_layout(lines: DataFrame) -> DataFrame:
    """Select `source_id`, `line_pos` and the 13 import columns, renamed to the accounting system's headers."""
    return lines.select("source_id", "line_pos", *IMPORT_COLUMNS).withColumnsRenamed(
        IMPORT_HEADERS
    )
