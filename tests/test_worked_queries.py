"""Test the queries on small synthetic datasets against manually calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.comparing import to_sorted_tuples
from tests.samples import (
    ALIASES,
    CHART,
    FOOTER,
    EXAMPLE_EXPORT,
    export,
    expected_example_lines,
    write_tables,
)
from wattledger.catalog import find_queries
from wattledger.layout import FIELDS

M1, M2, M3 = (digit * 14 for digit in "123")
JANUARY = date(2025, 1, 1)
# Maps each query name to its input tables and complete expected output.
CASES: dict[str, tuple[dict, list[tuple]]] = {}


def register_case(name: str, expected: list[tuple], **tables: list[tuple]) -> None:
    CASES[name] = {
        "chart_accounts": CHART,
        "label_aliases": ALIASES,
        **tables,
    }, expected


def exports(fields: str, *contracts_per_export: list[tuple]) -> list[tuple]:
    """Build rows for exports numbered from 1, each with a footer. Contracts start on row 17."""
    rows_per_export = (
        [dict(zip(fields.split(), values)) for values in contracts] + FOOTER
        for contracts in contracts_per_export
    )
    return [
        row
        for source_id, export_rows in enumerate(rows_per_export, 1)
        for row in export(source_id, export_rows)
    ]


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2025, month, day_of_month)


def make_export_log(*deliveries: tuple[str, datetime]) -> list[tuple]:
    """Build an export log from (path, timestamp) pairs, with source IDs from 1. Every entry is duplicated."""
    return [
        (source_id, path, None, None, timestamp)
        for source_id, (path, timestamp) in enumerate(deliveries, 1)
    ] * 2


# Accounting.

EXAMPLE_ROWS = export(1, EXAMPLE_EXPORT)
register_case(
    "split_allocation",
    [
        (1, 17, 0, "31", "49,11,21,31", 75, 925.875),
        (1, 17, 1, "76", "49,11,21,76", 25, 308.625),
        (1, 18, 0, "102", "48,12,22,102", 100, 80.0),
        (1, 19, 0, "0", "49,,,0", 0, 0.0),
        (1, 19, 1, "76", "49,,,76", 100, 0.0),
        (1, 20, 0, "103", "49,13,22,103", 100, 0.0),
        (1, 20, 1, "76", "49,13,22,76", 0, 0.0),
        (1, 21, 0, "76", "49,12,22,76", 40, 4.0),
        (1, 22, 0, "32", "49,,21,32", 150, -7.5),
        (1, 22, 1, "76", "49,,21,76", 0, 0.0),
    ],
    contract_rows=EXAMPLE_ROWS,
)
register_case(
    "allocation_exceptions",
    [
        *(
            (1, 19, f"no_{axis}_account", 0.0, 100)
            for axis in ("partner", "product", "type")
        ),
        (1, 20, "share_reread", 0.0, 100),
        *((1, 21, reason, 10.0, 40) for reason in ("entries_merged", "total_not_100")),
        *(
            (1, 22, reason, -5.0, 150)
            for reason in ("no_type_account", "share_out_of_range", "total_not_100")
        ),
    ],
    contract_rows=EXAMPLE_ROWS,
)
register_case(
    "project_import_layout",
    [(1, n, *line) for n, line in enumerate(expected_example_lines(), 1)],
    contract_rows=EXAMPLE_ROWS,
)
# The block boundary at row 4096 falls in the middle of the first order.
register_case(
    "sales_orders",
    [
        (1, 0, "", 4092, 4093, 2, 2.0),
        (1, 1, "A", 4094, 4097, 4, 4.0),
        (1, 2, "a", 4098, 4098, 1, 1.0),
        (1, 3, "A", 4099, 4099, 1, 1.0),
    ],
    contract_rows=export(
        1,
        [{"client": client, "unit_price": "1"} for client in "  A A aA"] + FOOTER,
        first_row=4092,
    ),
)
register_case(
    "chart_change_impact",
    [(1, 17, '{"49,,,31": 60, "49,,,76": 40}', '{"49,,,101": 60, "49,,,76": 40}', 5.0)],
    contract_rows=exports(
        "introducer seller share unit_price",
        [("Alpha", "Vendeur 1", "60", "5"), ("Vendeur 3",)],
    ),
    chart_edits=[
        (1, day(1), "04 - Niveau", "alpha", None, True),
        (2, day(1), "04 - Niveau", "Vendeur 2", "7", False),
    ],
)
register_case(
    "partner_as_of",
    [
        (1, 17, day(1), "31", "introducer"),
        (2, 17, day(2), "42", "introducer"),
        (3, 17, day(3), "101", "seller"),
    ],
    contract_rows=exports("introducer seller", *[[("Alpha Conseil", "Vendeur 1")]] * 4),
    export_log=make_export_log(("a", day(1)), ("b", day(2)), ("c", day(3))),
    chart_edits=[
        (7, day(2), "04 - Niveau", "Alpha", "42", False),
        (6, day(2), "04 - Niveau", "Alpha", "41", False),
        (1, day(3), "04 - Niveau", "Alpha", None, True),
        (2, day(4), "04 - Niveau", "Alpha", "43", False),
    ],
)
# Billed in February: 180 euros over 90 days (January to March), split 50/50. In May: two contracts with no deal key.
QUARTERLY_CONTRACT = (M1, "1/1/2025", "31/3/2025", "Alpha", "50")
register_case(
    "month_end_close",
    [
        (account, *monthly_row)
        for account, may_amount in (("31", 20.0), ("76", 0.0))
        for monthly_row in [
            ("2025-01", 0.0, 31.0, 0.0, 31.0),
            ("2025-02", 90.0, 28.0, 31.0, 0.0),
            ("2025-03", 0.0, 31.0, 0.0, 0.0),
            ("2025-04", 0.0, 0.0, 0.0, 0.0),
            ("2025-05", may_amount, may_amount, 0.0, 0.0),
        ]
    ],
    contract_rows=exports(
        "meter_id starts_on ends_on introducer share unit_price",
        [(*QUARTERLY_CONTRACT, "999")],
        [(*QUARTERLY_CONTRACT, "180"), (*QUARTERLY_CONTRACT, "999")],
        [
            (*QUARTERLY_CONTRACT, "999"),
            *[(None, "9/9/2025", "8/9/2025", "Alpha", "100", "10")] * 2,
        ],
        [(M2, *QUARTERLY_CONTRACT[1:], "999")],
    ),
    export_log=make_export_log(("a", day(1)), ("a", day(28, 2)), ("b", day(1, 5))),
)

# Chart of accounts maintenance.

register_case(
    "chart_index",
    [
        ("", "", "nan", 6, 1, 1),
        ("P", "01 - X", "", 5, 1, 1),
        ("P", "01- X", "1", 9, 3, 2),
    ],
    chart_accounts=[
        (9, "p", "01-  x", " 1"),
        (3, "P", "01- X", "2"),
        (4, "P", "01- x", "1"),
        (5, "P", "01 - X", " "),
        (6, None, None, None),
    ],
)
register_case(
    "lookup_accounts",
    [
        ("deal_type", "", "", None, 1),
        ("deal_type", "CONQUETE", "CONQUETE (AUTRES)", "11", 1),
        ("introducer", "ALPHA", "NOWHERE", None, 1),
        ("introducer", "ALPHA CONSEIL", "ALPHA", "31", 1),
        ("product", "GAZ", "GAZ", "22", 2),
        ("seller", "", "", "nan", 2),
    ],
    contract_rows=export(
        1, [{"deal_type": "Conquête", "product": "gaz", "introducer": "Alpha Conseil"}]
    )
    + export(2, [{"product": "GAZ", "introducer": "Alpha"}]),
    chart_accounts=[*CHART, (99, "04 - Niveau", " ", None)],
    label_aliases=[*ALIASES, ("04 - Niveau", "ALPHA", "Nowhere")],
)
UNMATCHED_LABEL_ROWS = exports(
    "product introducer seller unit_price",
    [
        ("gas", "Alpha", "Vendeur 1x", "1"),
        ("gas", "Aplha", "", "2"),
        ("Gaz", "Alpha Conseil", "", "4"),
    ],
    [("Gas", "aplha", "Personne", "n.c.")],
)
register_case(
    "unmatched_labels",
    [
        ("introducer", "APLHA", "Aplha", 2, 2, 2.0),
        ("product", "GAS", "gas", 3, 2, 3.0),
        ("seller", "PERSONNE", "Personne", 1, 1, 0.0),
        ("seller", "VENDEUR 1X", "Vendeur 1x", 1, 1, 1.0),
    ],
    contract_rows=UNMATCHED_LABEL_ROWS,
)
register_case(
    "suggest_aliases",
    [
        ("introducer", "APLHA", "ALPHA", "31", 2, 2),
        ("product", "GAS", "GAZ", "22", 1, 3),
        ("seller", "VENDEUR 1X", "VENDEUR 1", "101", 1, 1),
    ],
    contract_rows=UNMATCHED_LABEL_ROWS,
)
register_case(
    "account_usage",
    [
        (8, "03 - NIVEAU", "GAZ", "shadowed", 0, 0.0),
        (9, "03 - NIVEAU", "GAZ", "used", 2, 3.0),
        (10, "04 - NIVEAU", "MAISON ENERGIE AA", "unused", 0, 0.0),
        (11, "04 - NIVEAU", "ALPHA", "used", 1, 1.0),
        (12, "04 - NIVEAU", "BETA COURTAGE", "unused", 0, 0.0),
        (13, "04 - NIVEAU", "VENDEUR 0", "used", 1, 2.0),
    ],
    contract_rows=exports(
        "product introducer seller unit_price",
        [("Gaz", "Alpha Conseil", "Beta Courtage", "1"), ("Gaz", "", "Vendeur 0", "2")],
    ),
    chart_accounts=[row for row in CHART if row[0] == 2 or 8 <= row[0] <= 13],
)
EXPECTED_AUDIT_ROWS = [
    ("01 - BU", "GAZ", "GAZ", "unreachable", 0),
    ("03 - Niveau", "GAZ", "GAZ", "identity", 1),
    ("03 - Niveau", "Gaz", "GAZ", "unreachable", 0),
    ("04 - Niveau", "A", "ALPHA", "effective", 2),
    ("04 - Niveau", "B", "A", "dangling", 0),
]
register_case(
    "alias_audit",
    EXPECTED_AUDIT_ROWS,
    contract_rows=exports("product introducer seller", [("gaz", "a", "à")]),
    label_aliases=[
        (plan, alias, target.lower()) for plan, alias, target, *_ in EXPECTED_AUDIT_ROWS
    ],
)
register_case(
    "house_misspellings",
    [("Maison Énergie", 0, 3, 2, 7.0), ("Masion Energie", 2, 1, 1, 0.0)],
    contract_rows=exports(
        "introducer unit_price",
        [
            ("Maison Énergie", "1"),
            (" Maison Énergie", "2"),
            ("maison energie ",),
            ("Maison Energie AA",),
        ],
        [("Maison Énergie", "4"), ("Masion Energie",)],
    ),
)

# Data quality.

register_case(
    "footer_losses",
    [(1, 18, "lost_contract", "A", 5.0), (2, 17, "kept_filler", "Total", 0.0)],
    contract_rows=export(
        1,
        [
            {"product": "Gaz"},
            {"client": " A", "meter_id": "?", "unit_price": "5"},
            {},
            *FOOTER[:3],
        ],
    )
    + export(2, FOOTER[:1] + FOOTER),
)
PROFILES = {
    "unit_price": (1, 1, 2, 5),
    "share": (2, 1, 2, 4),
    "meter_id": (2, 1, 2, 14),
    "signed_on": (3, 1, 1, 9),
}
register_case(
    "field_quality",
    [
        ("", field, 1, int(field != "unit_price"), 0, *[int(field == "unit_price")] * 2)
        for field in sorted(FIELDS)
    ]
    + [
        ("nord", field, 4, *PROFILES.get(field, (4, 0, 0, 0)))
        for field in sorted(FIELDS)
    ],
    contract_rows=exports(
        "unit_price share meter_id signed_on",
        [("5", "75 %", M1, "30/2/2025"), (" 5 ", "%"), ("1 200",), ("", "", "0")],
        [("1",)],
    ),
    export_log=[(1, "a", " nord ", None, day(1))] * 2,
)
register_case(
    "zeroed_amounts",
    [
        (1, 17, "1 200,50 €", 1200.5),
        (1, 18, "1.200,50", 1200.5),
        (1, 19, "1,200.50", 1200.5),
        (1, 20, "n.c.", None),
    ],
    contract_rows=exports(
        "unit_price",
        list(zip([" 1 200,50 €", "1.200,50", "1,200.50", "n.c.", "0", "1,200"])),
    ),
)
register_case(
    "term_mismatches",
    [
        (1, 18, "duration_differs", 2),
        (1, 19, "duration_differs", -31),
        (1, 19, "ends_before_start", -1),
        (1, 19, "signed_after_start", 3),
    ],
    contract_rows=exports(
        "product starts_on ends_on duration_months signed_on",
        [
            ("Gaz", "31/1/2025", "28/2/2025", "1", "31/1/2025"),
            ("Gaz", "31/1/2025", "1/3/2025", "1"),
            ("Gaz", "2/1/2025", "1/1/2025", "1", "5/1/2025"),
            ("Gaz", "1/1/2025", "1/1/2030", "1,5"),
            ("Gaz", "1/1/2025", "1/1/2030", "1201"),
        ],
    ),
)
register_case(
    "swapped_dates",
    [(1, 17, date(2025, 1, 3), date(2026, 2, 28), date(2025, 3, 1), date(2026, 2, 28))],
    contract_rows=exports(
        "product starts_on ends_on duration_months",
        [
            ("Gaz", "3/1/2025", end_date, "12")
            for end_date in ("28/2/2026", "2/1/2026", "28/6/2026")
        ],
    ),
)
register_case(
    "share_deviations",
    [(1, 19, "ALPHA", 80, 50, 60.0)],
    contract_rows=exports(
        "introducer share unit_price",
        [
            ("Alpha", "50"),
            ("alpha", "0.5"),
            ("Alpha", "80 %", "200"),
            ("Tied", "10"),
            ("Tied", "20"),
        ]
        + [("Maison Energie", share, "200") for share in ("100", "100", "30")],
    ),
)
register_case(
    "commission_outliers",
    [(1, 17, "GAZ", 0.25, 3.0, "low"), (1, 22, "GAZ", 31.0, 3.0, "high")],
    contract_rows=exports(
        "product annual_mwh duration_months unit_price",
        [
            *(
                ("Gaz", "1", "24", price)
                for price in ("0,5", "2", "4", "8", "60", "62", "0")
            ),
            ("Eau", "1", "12", "999"),
        ],
    ),
)
register_case(
    "duplicate_uploads",
    [(1, 2, day(1), 3, 4), (3, 2, day(1), 2, 4)],
    export_files=[
        *(
            (source_id, f"{source_id}.xlsx", day(day_of_month), b"same")
            for source_id, day_of_month in [(1, 2), (2, 1), (3, 1)]
        ),
        *(
            (source_id, "1.xlsx", day(1), content)
            for source_id, content in [(4, b"other"), (5, b""), (6, b"")]
        ),
    ],
)

# Headers.

GRIDS = [
    (1, 15, ["Energie"]),
    (1, 16, ["Energie", None, "Type", "Gestionnaire", "Duré"]),
    (1, 17, ["Gaz"]),
    (2, 16, ["Type", "ENERGIE", "Remarque", "Type"]),
]
register_case("skip_preamble", GRIDS[1:], sheet_rows=GRIDS)
register_case(
    "promote_header",
    [
        *(
            (1, 1, "Energie", "product"),
            (1, 3, "Type", "deal_type"),
            (1, 4, "Gestionnaire", "introducer"),
        ),
        *(
            (1, 5, "Duré", None),
            (2, 1, "Type", "deal_type"),
            (2, 2, "ENERGIE", None),
            (2, 3, "Remarque", None),
        ),
        (2, 4, "Type", "deal_type"),
    ],
    sheet_rows=GRIDS,
)
register_case(
    "default_columns",
    [
        (1, field, 1)
        for field in sorted(set(FIELDS) - {"product", "deal_type", "introducer"})
    ],
    sheet_rows=GRIDS,
)
register_case(
    "header_drift",
    [
        ("Duré", None, "duration_months", 1, 5, 5),
        ("ENERGIE", None, "product", 1, 2, 2),
        ("Energie", "product", None, 1, 1, 1),
        ("Gestionnaire", "introducer", None, 1, 4, 4),
        ("Remarque", None, None, 1, 3, 3),
        ("Type", "deal_type", None, 2, 1, 4),
    ],
    sheet_rows=GRIDS,
)

# Revenue.

register_case(
    "analytic_rollup",
    [
        (0, None, None, None, None, 3, 110.0),
        *((1, "48", None, None, None, 1, 10.0), (1, "49", None, None, None, 2, 100.0)),
        *((2, "48", "", None, None, 1, 10.0), (2, "49", "", None, None, 2, 100.0)),
        *((3, "48", "", "22", None, 1, 10.0), (3, "49", "", "22", None, 2, 100.0)),
        *(
            (4, "48", "", "22", "0", 1, 10.0),
            (4, "49", "", "22", "31", 1, 0.0),
            (4, "49", "", "22", "76", 1, 100.0),
        ),
    ],
    contract_rows=exports(
        "product introducer share unit_price",
        [("Gaz", "Alpha", "0", "100"), ("Gaz", "Maison Energie", "50", "20")],
    ),
)
SIGNED_CONTRACTS = [
    ("31/12/2024", "2"),
    ("1/1/2025", "10"),
    ("31/1/2025", "-4"),
    ("1/12/2025", "20"),
    ("bientôt", "8"),
]
register_case(
    "partner_statements",
    [
        ("0", "2024-12", 1, 2.0, 1.0, 1.0),
        ("0", "2025-01", 2, 6.0, 3.0, 3.0),
        ("0", "2025-12", 1, 20.0, 10.0, 13.0),
        ("0", "unknown", 1, 8.0, 4.0, None),
    ],
    contract_rows=exports(
        "signed_on unit_price introducer share",
        [(*row, "Maison Energie", "50") for row in SIGNED_CONTRACTS],
    ),
)
register_case(
    "supplier_billing",
    [
        ("", "2024-12", 1, 0, 0.0, 2.0, None),
        ("SUD", "2024-12", 1, 1, 1.5, 2.0, None),
        ("SUD", "2025-01", 2, 1, 3.0, 6.0, None),
        ("SUD", "2025-12", 1, 1, 1.5, 20.0, 2.0),
    ],
    contract_rows=exports(
        "signed_on unit_price meter_id annual_mwh client",
        [
            SIGNED_CONTRACTS[0],
            (*SIGNED_CONTRACTS[-1], M2, "9", "Sud"),
            *((*row, M1, "1,5") for row in SIGNED_CONTRACTS),
        ],
    ),
)
register_case(
    "top_sellers",
    [
        ("2025-Q1", 1, "Z", 2, 4.0),
        *(
            ("2025-Q1", rank, seller, 1, 3.0)
            for rank, seller in enumerate("ABCDEFGHI", 2)
        ),
    ]
    + [("2025-Q2", 1, "Z", 1, 1.0)],
    contract_rows=exports(
        "seller unit_price signed_on",
        [(seller, "3", "31/3/2025") for seller in "ABCDEFGHI"]
        + [
            ("J", "3,004", "1/1/2025"),
            ("z", "2", "1/1/2025"),
            ("Z", "2", "1/2/2025"),
            ("Z", "1", "1/4/2025"),
        ]
        + [("", "99", "1/1/2025"), ("K", "99", "")],
    ),
)

# Deals and customers.

register_case(
    "renewals_due",
    [
        (M1, date(2026, 12, 31), 364, "Tie winner", "ZOE", 3.0),
        (M3, date(2026, 1, 1), 0, "", "", 0.0),
    ],
    contract_rows=exports(
        "meter_id ends_on account_name seller unit_price",
        [
            (M2, "1/6/2026"),
            (M2, "1/1/2027"),
            (M1, "31/12/2026", "Loser"),
            (M3, "1/1/2026"),
            ("4" * 14, "31/12/2025"),
        ],
        [(M1, "2026-12-31", " Tie winner", "Zoé", "3"), (M1, "1/2/2026")],
    ),
)
register_case(
    "supplier_switches",
    [("A", "A", 1, 0.0, 0.5), ("A", "B", 1, 7.0, 0.5)],
    contract_rows=exports(
        "meter_id starts_on client annual_mwh",
        [
            (M1, "1/1/2019"),
            (M1, "1/1/2020", "a", "1"),
            (M1, "1/1/2021", "", "?"),
            (M1, "1/1/2025", "C", "2"),
        ],
        [(M1, "2025-01-01", "B", "7"), (M2, "1/1/2026")],
    ),
)
register_case(
    "deal_history",
    [
        (M1, JANUARY, 1, 1, 5.0, 50, "ALPHA", day(1), day(2)),
        (M1, JANUARY, 2, 3, 6.0, 50, "ALPHA", day(2), day(2)),
        (M1, JANUARY, 3, 4, 5.0, 50, "ALPHA", day(2), None),
    ],
    contract_rows=exports(
        "unit_price share introducer meter_id starts_on",
        *(
            [(*terms, M1, "1/1/2025") for terms in contracts]
            for contracts in [
                [("9", "9", "Overruled"), ("5", "50", "Alpha")],
                [("5,0", "0.5", "ALPHA")],
                [("6", "50", "Alpha")],
                [("5", "50", "Alpha")],
                [("7", "50", "Not logged")],
            ]
        ),
    ),
    export_log=make_export_log(
        ("a", day(1)), ("b", day(1)), ("c", day(2)), ("d", day(2))
    ),
)
register_case(
    "export_changes",
    [
        (2, 1, M1, JANUARY, "changed", "seller,unit_price", 5.0, 5.0),
        (2, 1, M3, JANUARY, "added", "", None, 0.0),
        *(
            (3, 2, meter, JANUARY, "removed", "", amount, None)
            for meter, amount in [(M1, 5.0), (M2, 1.0), (M3, 0.0)]
        ),
    ],
    contract_rows=exports(
        "starts_on meter_id unit_price client seller",
        [("1/1/2025", M1, "5"), ("1/1/2025", M2, "9"), ("1/1/2025", M2, "1", "A")],
        [
            ("1/1/2025", M2, " 1", "B"),
            ("1/1/2025", M1, "5,0", "", "Zoé"),
            ("1/1/2025", M3),
        ],
    ),
    export_log=make_export_log(
        ("a", day(1)), ("a", day(1)), ("a", day(2)), ("b", day(3))
    ),
)
DEALS = [(M1, f"{n}/1/2025") for n in range(1, 7)]
register_case(
    "near_duplicate_exports",
    [(1, 2, 4, 0.8), (1, 3, 4, 0.8), (2, 3, 4, 1.0)],
    contract_rows=exports(
        "meter_id starts_on",
        DEALS[:5],
        DEALS[:4],
        DEALS[3::-1] * 2,
        DEALS[:3],
        DEALS[1:],
        [],
        [],
    ),
)
register_case(
    "frequent_customers",
    [("CAFE", 2, 1000), ("GROS", 997, 1000)],
    contract_rows=exports(
        "account_name", list(zip(["Gros"] * 997 + ["Café", " CAFE", "Rare", "電力"]))
    ),
)
register_case(
    "customer_groups",
    [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
        ("E", "E", 1, 1),
    ],
    contract_rows=exports(
        "account_name meter_id",
        [("c", M1), ("B", M1), ("C", M2), ("D", "0" * 14), ("E", "0" * 14), ("E", M3)],
        [("A", M2), ("", M3), ("", M1)],
    ),
)
register_case(
    "similar_customers",
    [("GARAGE DU POND", "GARAGE DU PONT", 1), ("GARAGE DU PONT", "GRAAGE DU PONT", 2)],
    contract_rows=exports(
        "account_name",
        list(
            zip(
                [
                    "Garage du Pont",
                    "GARAGE DU PÔNT",
                    "Garage du Pond",
                    "Graage du Pont",
                    "Garage 12",
                    "Garage 13",
                ]
            )
        ),
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases in a thread pool and yield their futures, keyed by query name."""
    queries = find_queries()
    pool = ThreadPoolExecutor(4)
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in CASES.items()
    }
    yield {
        name: pool.submit(
            lambda name: to_sorted_tuples(queries[name](spark, data_dirs[name])), name
        )
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
