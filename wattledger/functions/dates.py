"""Day-first date parsing. The parsers expect trimmed text.

Text is matched by regex and rewritten to year-month-day for a single cast. Trying formats in turn
with `try_to_date` would raise and catch a JVM exception for every format that does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    date_format,
    floor,
    get,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    str_to_map,
    substring,
    transform,
    when,
)

from wattledger.functions.columns import as_column
from wattledger.functions.text import label_key
from wattledger.rules import DEFAULT_RULES, ImportRules

# Matches the years 1678 to 2261.
_YEAR = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(0?[1-9]|[12]\d|3[01])"
_TIME = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"

_ISO_FORMAT = rf"{_YEAR}-\d\d-\d\d"
# The other accepted formats as (regex, replacement) pairs, in priority order.
_NUMERIC_FORMATS = (
    (rf"{_DAY}([/.-]){_MONTH}\2{_YEAR}", "$4-$3-$1"),
    (rf"{_MONTH}([/.-]){_DAY}\2{_YEAR}", "$4-$1-$3"),
    (rf"{_DAY}/{_MONTH}/(\d\d)", "20$3-$2-$1"),
)

# French and English month names and abbreviations, normalized as lookup keys, in calendar order.
_MONTH_NAMES = (
    "JANVIER|JANV|JANUARY|JAN",
    "FEVRIER|FEVR|FEV|FEBRUARY|FEB",
    "MARS|MARCH|MAR",
    "AVRIL|AVR|APRIL|APR",
    "MAI|MAY",
    "JUIN|JUNE|JUN",
    "JUILLET|JUIL|JULY|JUL",
    "AOUT|AUGUST|AUG",
    "SEPTEMBRE|SEPTEMBER|SEPT|SEP",
    "OCTOBRE|OCTOBER|OCT",
    "NOVEMBRE|NOVEMBER|NOV",
    "DECEMBRE|DECEMBER|DEC",
)
_WEEKDAYS = (
    "LUNDI MARDI MERCREDI JEUDI VENDREDI SAMEDI DIMANCHE MONDAY TUESDAY WEDNESDAY THURSDAY FRIDAY SATURDAY SUNDAY"
).split()
# Map each month name to its number. A quarter maps to its first month.
_MONTH_NUMBERS = {
    name: month
    for month, names in enumerate(_MONTH_NAMES, 1)
    for name in names.split("|")
}
_QUARTER_MONTHS = {
    template.format(quarter): 3 * quarter - 2
    for quarter in (1, 2, 3, 4)
    for template in ("Q{}", "T{}", "{}ER TRIMESTRE", "{}E TRIMESTRE", "{}EME TRIMESTRE")
}

_SEPARATOR = "[ ,./-]++"
_FREE_DAY = rf"{_DAY}(?:ER|ST|ND|RD|TH)?"
_FREE_MONTH = rf"(0?[1-9]|1[0-2]|{'|'.join(_MONTH_NUMBERS)})"
_PERIOD = rf"(0?[1-9]|1[0-2]|{'|'.join(_MONTH_NUMBERS | _QUARTER_MONTHS)})"
_WEEKDAY = rf"(?:(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _WEEKDAYS)}){_SEPARATOR})?"
_FREE_TIME = r"(?:(?: |(?<=\d)T)(?:[01]?\d|2[0-3])(?:H[0-5]\d|:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)?)?"
# (regex, replacement) pairs applied to a lookup key, in priority order. Keys contain no lowercase letters, so a date
# rewritten to 'y2025mAVRILd3' matches no later format, and raw input cannot be mistaken for a rewritten date.
_FULL_FORMATS = (
    (_SEPARATOR.join([_FREE_DAY, _FREE_MONTH, _YEAR]), "y$3m$2d$1"),
    (_SEPARATOR.join([_FREE_DAY, _FREE_MONTH, r"(\d\d)"]), "y20$3m$2d$1"),
    (_SEPARATOR.join([_YEAR, _FREE_MONTH, _FREE_DAY]), "y$1m$2d$3"),
    (_SEPARATOR.join([_FREE_MONTH, _FREE_DAY, _YEAR]), "y$3m$1d$2"),
    (_SEPARATOR.join([_FREE_MONTH, _FREE_DAY, r"(\d\d)"]), "y20$3m$1d$2"),
    (rf"{_YEAR}(0\d|1[0-2])(\d\d)", "y$1m$2d$3"),
    (rf"(\d\d)(\d\d){_YEAR}", "y$3m$2d$1"),
    (r"(\d\d)(\d\d)(\d\d)", "y20$3m$2d$1"),
)
_FREE_FORMATS = (
    *(
        (_WEEKDAY + regex + _FREE_TIME, replacement)
        for regex, replacement in _FULL_FORMATS
    ),
    (_PERIOD + _SEPARATOR + _YEAR, "y$2m$1d1"),
    (rf"{_YEAR}(?:{_SEPARATOR}|(?=Q)){_PERIOD}", "y$1m$2d1"),
    (_YEAR, "y$1m1d1"),
)
# Excel serial date (from a date cell that lost its formatting) with an optional time fraction, and its epoch.
_EXCEL_SERIAL = r"\A([1-9]\d{0,5})(?:[.,]\d+)?\z"
_EXCEL_EPOCH = "1899-12-30"


def to_date(text: Column | str) -> Column:
    """Parse d/M/yyyy, yyyy-MM-dd, M/d/yyyy or d/M/yy, ignoring any time. Invalid dates return null."""
    text = as_column(text)
    iso_text = when(text.rlike(rf"\A{_ISO_FORMAT}{_TIME}\z"), substring(text, 1, 10))
    for regex, replacement in _NUMERIC_FORMATS:
        pattern = rf"\A{regex}{_TIME}\z"
        iso_text = iso_text.when(
            text.rlike(pattern), regexp_replace(text, pattern, replacement)
        )
    return iso_text.try_cast("date")


def _date_from_parts(parts: Column) -> Column:
    month_map = str_to_map(
        lit(
            ",".join(
                f"{name}:{n}" for name, n in (_MONTH_NUMBERS | _QUARTER_MONTHS).items()
            )
        )
    )
    year, month, day = (get(parts, index) for index in (1, 2, 3))
    return concat(
        year, lit("-"), coalesce(month_map[month], month), lit("-"), day
    ).try_cast("date")


def _extract_date_parts(key: Column) -> Column:
    for regex, replacement in _FREE_FORMATS:
        key = regexp_replace(key, rf"\A{regex}\z", replacement)
    return split(key, "[ymd]")


def to_free_date(
    text: Column | str, day_numbers: tuple[int, int] = DEFAULT_RULES.day_numbers
) -> Column:
    """Parse the `to_date` formats plus month names, partial or compact dates, and Excel serials within `day_numbers`.

    Matching ignores case, accents and spacing, but must cover the whole text. A full date may have a leading weekday
    and a trailing time. Day-first formats take precedence, a two-digit year is 20yy, and a month, quarter or year
    alone resolves to its first day. Ambiguous or invalid input ('Dec 25', 'fin 2025', '31 avril 2025') returns null.
    """

    def parse_key(key: Column) -> Column:
        serial = regexp_extract(key, _EXCEL_SERIAL, 1).try_cast("int")
        serial_date = when(
            serial.between(*day_numbers), date_add(lit(_EXCEL_EPOCH), serial)
        )
        return coalesce(
            transform(array(_extract_date_parts(key)), _date_from_parts)[0], serial_date
        )

    # Wrapping the long regex chain in `transform` excludes it from codegen. Otherwise the generated code
    # would be too large for the JVM to compile.
    return coalesce(to_date(text), transform(array(label_key(text)), parse_key)[0])


def day_first_text(text: Column | str, rules: ImportRules = DEFAULT_RULES) -> Column:
    """Format a date as dd/MM/yyyy. Text that does not parse under `rules` is returned unchanged."""
    parsed_date = (
        to_free_date(text, rules.day_numbers) if rules.free_dates else to_date(text)
    )
    return coalesce(date_format(parsed_date, "dd/MM/yyyy"), text)


def month_index(date: Column | str) -> Column:
    """Return a date's month as an integer index that is consecutive across years."""
    return F.year(date) * 12 + F.month(date) - 1


def first_day(month: Column | str) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date(
        floor(as_column(month) / 12).cast("int"), pmod(month, lit(12)) + 1, lit(1)
    )
