"""Typed and derived columns built from a contract's trimmed fields, aliased for use in a `select`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    lit,
    rint,
    when,
)

from wattledger.functions.dates import to_date
from wattledger.functions.numbers import number_or_zero, to_meter, to_number
from wattledger.functions.text import label_key, empty_to_null

# Business key of a deal: one supply period of one meter, which may appear in multiple exports.
DEAL_KEY = ["meter", "start_date"]
MAX_MONTHS = 1200


def amount() -> Column:
    """Return the commission billed by the import, or 0 if the price is unparseable."""
    return number_or_zero("unit_price").alias("amount")


def price() -> Column:
    """Return the commission, or null if unparseable."""
    return to_number("unit_price").alias("price")


def months() -> Column:
    """Return the supply duration in months, or null if unparseable."""
    return to_number("duration_months").alias("months")


def mwh() -> Column:
    """Return the annual consumption, or null if unparseable."""
    return to_number("annual_mwh").alias("mwh")


def signed_date() -> Column:
    """Return the signing date, or null if unparseable."""
    return to_date("signed_on").alias("signed_date")


def start_date() -> Column:
    """Return the first day of supply, or null if unparseable."""
    return to_date("starts_on").alias("start_date")


def end_date() -> Column:
    """Return the last day of supply, or null if unparseable."""
    return to_date("ends_on").alias("end_date")


def _whole_months() -> Column:
    duration = col("months")
    return when(
        duration.between(1, MAX_MONTHS) & (duration == rint(duration)),
        duration.try_cast("int"),
    )


def expected_end(start: Column | str) -> Column:
    """Derive the last day of supply from `start` and `months`. Null unless `months` is a valid whole number."""
    return date_sub(add_months(start, _whole_months()), 1)


def expected_start(end: Column | str) -> Column:
    """Derive the first day of supply from `end` and `months`. Null unless `months` is a valid whole number."""
    return add_months(date_add(end, 1), -_whole_months())


def meter() -> Column:
    """Return the delivery point ID, or null for placeholders and malformed IDs."""
    return to_meter("meter_id").alias("meter")


def key(field: str) -> Column:
    """Return the normalized lookup key of a field, aliased as `<field>_key`."""
    return label_key(field).alias(f"{field}_key")


def customer() -> Column:
    """Return the lookup key of the business that consumes the energy, or '' if it is missing."""
    return label_key("account_name").alias("customer")


def billed_client() -> Column:
    """Return the contract's client, forward-filled where a grouped report lists it only once."""
    return coalesce(empty_to_null("client"), "previous_client", lit("")).alias(
        "billed_client"
    )


def supplier() -> Column:
    """Return the lookup key of `billed_client`, or '' if no client has appeared in the export yet."""
    return label_key(billed_client()).alias("supplier")


def shown_client() -> Column:
    """Return the client if the contract starts a sales order, or '' if it continues the previous order."""
    client = col("client")
    return (
        when(client == col("previous_client"), "")
        .otherwise(client)
        .alias("shown_client")
    )
