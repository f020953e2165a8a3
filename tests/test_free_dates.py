"""Compare free-form date parsing on the sample tables with a pure-Python reference parser."""

import calendar
import re
import unicodedata
from contextlib import suppress
from datetime import date, timedelta

import pyarrow.parquet as pq

from tests.comparing import to_sorted_tuples
from wattledger.plans.cleaning.queries import format_free_dates
from wattledger.sources.tables import table_path

FRENCH_MONTHS = "JANVIER FEVRIER MARS AVRIL MAI JUIN JUILLET AOUT SEPTEMBRE OCTOBRE NOVEMBRE DECEMBRE".split()
WEEKDAYS = [
    *"LUNDI MARDI MERCREDI JEUDI VENDREDI SAMEDI DIMANCHE".split(),
    *(day.name for day in calendar.Day),
]
MONTHS = {"JANV": 1, "FEV": 2, "FEVR": 2, "AVR": 4, "JUIL": 7, "SEPT": 9} | {
    name: month.value
    for month, french_name in zip(calendar.Month, FRENCH_MONTHS)
    for name in (
        month.name,
        month.name[:3],
        french_name,
        f"{month.value}",
        f"{month.value:02}",
    )
}
QUARTERS = {
    name: 3 * n - 2
    for n in (1, 2, 3, 4)
    for name in (f"Q{n}", f"T{n}", f"{n}ER_", f"{n}E_", f"{n}EME_")
}
TIME_PATTERN = r"( |(?<=\d)T)([01]?\d|2[0-3])(H[0-5]\d|:[0-5]\d(:[0-5]\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)?$"


def candidate_dates(normalized: str) -> list[tuple]:
    """Return the possible (year, month, day) interpretations of normalized text, in priority order."""
    parts = re.split(r"[ ,./-]+", re.sub(TIME_PATTERN, "", normalized))
    parts = parts[
        len(parts) != 3 and any(parts[0] in (name, name[:3]) for name in WEEKDAYS) :
    ]
    candidates = []
    if len(parts) == 3:
        candidates = [
            parts[::-1],
            parts if len(parts[0]) == 4 else ["", "", ""],
            [parts[2], *parts[:2]],
        ]
    elif len(parts) == 1 and (digits := parts[0]).isdigit() and len(digits) in (6, 8):
        candidates = [
            [digits[:4], digits[4:6], digits[6:]],
            [digits[4:], digits[2:4], digits[:2]],
        ]
    candidates = [
        ("20" * (len(year) == 2) + year, MONTHS.get(month), day)
        for year, month, day in candidates
    ]
    parts = re.split(
        r"[ ,./-]+|(?<=^\d{4})(?=Q)", normalized.replace(" TRIMESTRE", "_")
    )
    if len(parts) == 2:
        candidates += [
            (year, (MONTHS | QUARTERS).get(period), "1")
            for period, year in (parts, parts[::-1])
        ]
    return [*candidates, (normalized, 1, "1")]


def strip_or_empty(text: str | None) -> str:
    normalized = " ".join(
        unicodedata.normalize("NFKD", text or "")
        .encode("ascii", "ignore")
        .decode()
        .upper()
        .split()
    )
    for year, month, day in candidate_dates(normalized):
        day_match = re.fullmatch(r"(\d\d?)(ER|ST|ND|RD|TH)?", day)
        if (
            re.fullmatch(r"\d{4}", year)
            and 1678 <= int(year) <= 2261
            and month
            and day_match
        ):
            with suppress(ValueError):
                return f"{date(int(year), month, int(day_match[1])):%d/%m/%Y}"
    if re.fullmatch(r"[345]\d{4}([.,]\d+)?", normalized):
        return f"{date(1899, 12, 30) + timedelta(int(normalized[:5])):%d/%m/%Y}"
    return (text or "").strip()


def test_formatted_sample_dates_match_reference_parser(spark, data_dir):
    expected = [
        (
            table,
            row["source_id"],
            row["row_no"],
            *(
                strip_or_empty(row[column])
                for column in ("signed_on", "starts_on", "ends_on")
            ),
        )
        for table in ("contract_rows", "manual_rows")
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]
    assert to_sorted_tuples(format_free_dates(spark, data_dir)) == sorted(expected)
