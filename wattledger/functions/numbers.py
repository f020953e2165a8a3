"""Parse and format numbers in French and English spreadsheet notation. The parsers expect trimmed text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    signum,
    when,
)

from wattledger.functions.columns import as_column
from wattledger.functions.text import trimmed

# A cast alone would also accept '12f', '0x1p3', 'inf' and 'nan'.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?\z"
# Fast path for the common case, which cannot overflow.
_SIMPLE_NUMBER_PATTERN = r"\A-?\d{1,99}+(?:[.,]\d*+)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def to_number(text: Column | str) -> Column:
    """Parse a finite number with a decimal comma or dot. Other input ('1 200,00', '12 €') returns null."""
    text = as_column(text)
    value = replace(text, lit(","), lit(".")).try_cast("double")
    return when(text.rlike(_SIMPLE_NUMBER_PATTERN), value).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(value)
    )


def number_or_zero(text: Column | str) -> Column:
    """Parse with `to_number`, defaulting to 0 for unparseable input."""
    return coalesce(to_number(text), lit(0.0))


def to_lenient_number(text: Column | str) -> Column:
    """Parse a number, ignoring whitespace, euro signs and thousands separators.

    If both '.' and ',' occur, the first one is treated as the thousands separator.
    """
    cleaned = regexp_replace(text, r"(?U)[\s\x1c-\x1f€]+", "")
    thousands_separator = regexp_extract(
        cleaned, r"(?s)\A[^.,]*+(\.(?=.*,)|,(?=.*\.))", 1
    )
    return to_number(replace(cleaned, thousands_separator))


def to_meter(text: Column | str) -> Column:
    """Return the text if it is a valid meter number (14 digits, not all zeros), otherwise null."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0{14})\d{14}\z"), text)


def to_share(text: Column | str) -> Column:
    """Parse a share without rescaling it, ignoring percent signs. Non-numeric input returns null."""
    return to_number(trimmed(replace(text, lit("%"))))


def to_whole_percent(share: Column | str, default: int = 0) -> Column:
    """Convert a share to an integer percentage, rounding half to even. Values from 0 to 1 are treated as fractions."""
    share = as_column(share)
    percent = rint(when(share.between(0, 1), share * 100).otherwise(share))
    return when(F.abs(share) < 2.0**63, percent.cast("long")).otherwise(default)


def to_percent(text: Column | str, default: int = 0) -> Column:
    """Parse '0.75', '75' or '75 %' as 75. Values are not clamped, and unparseable text returns `default`."""
    return to_whole_percent(to_share(text), default)


def french_decimal(value: Column | str, places: int = 3) -> Column:
    """Format a double with a decimal comma and no thousands separators or trailing zeros. Nulls are preserved.

    Unlike `round` and `bround`, this rounds based on the double's exact binary value.
    """
    value = as_column(value)
    # The JVM formatter treats half a unit in the last decimal place as a tie, even if the double is not an exact tie.
    half_unit = float(f"5e-{places + 1}")
    adjusted = when(
        F.abs(value) == half_unit, signum(value) * round(half_unit, places)
    ).otherwise(value)
    pattern = f"0.{'#' * places}".rstrip(".")
    return replace(
        call_function("format_number", adjusted, lit(pattern)), lit("."), lit(",")
    )


def french_text(text: Column | str, places: int = 3) -> Column:
    """Format numbers in decimal-dot notation with `french_decimal`. Any other text is only trimmed.

    For example, '1234.5678' becomes '1234,568', while '12,3456' and '36 mois' are unchanged. Null becomes ''.
    """
    text = trimmed(text)
    return coalesce(
        when(~text.contains(","), french_decimal(to_number(text), places)), text
    )


def rounded(value: Column | str, places: int = 3) -> Column:
    """Round a double the same way as `french_decimal`."""
    return replace(french_decimal(value, places), lit(","), lit(".")).cast("double")
