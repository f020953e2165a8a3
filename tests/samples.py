"""Small sample tables for tests. All names, numbers and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.layout import FIELD_HEADERS, FIELDS
from wattledger.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CHART = [
    (2, "01 - BU", "01- Courtage Externe", "49"),
    (3, "01 - BU", "02 - Courtage Internes", "48"),
    (4, "02 - Niveau", "Conquête (autres)", "11"),
    (5, "02 - Niveau", "Renouvellement", "12"),
    (6, "02 - Niveau", "Vente additionnelle", "13"),
    (7, "03 - Niveau", "Électricité", "21"),
    (8, "03 - Niveau", "Gaz", "20"),
    (9, "03 - Niveau", "GAZ", "22"),
    (10, "04 - Niveau", "Maison Energie AA", "76"),
    (11, "04 - Niveau", "Alpha", "31"),
    (12, "04 - Niveau", "Beta Courtage", "32"),
    *((13 + n, "04 - Niveau", f"Vendeur {n}", str(100 + n)) for n in range(20)),
]
ALIASES = [
    ("02 - Niveau", "CONQUETE", "CONQUETE (AUTRES)"),
    ("04 - Niveau", "ALPHA CONSEIL", "ALPHA"),
]
FOOTER = [
    {"client": text}
    for text in ("Total", "Document interne", "Service des ventes", "Fin du rapport")
]

_EXAMPLE_FIELDS = (
    "client",
    "product",
    "deal_type",
    "introducer",
    "seller",
    "share",
    "unit_price",
)
EXAMPLE_EXPORT = [
    dict(zip(_EXAMPLE_FIELDS, values))
    for values in [
        (
            "A",
            "Électricité",
            "Conquête",
            "Alpha Conseil",
            "Vendeur 1",
            "0.75",
            "1234,5",
        ),
        ("A", " gaz ", "Renouvellement", "Maison Energie", "Vendeur 2", "1", "80"),
        (None, "Eau", None, None, "Vendeur 24", None, "n.c."),
        (
            "A",
            "Gaz",
            "vente  additionnelle",
            "Maison Énergie",
            "Vendeur 3",
            "0.01",
            "1 200,00",
        ),
        ("B", "Gaz", "Renouvellement", "Maison Energie AA", None, "60 %", "10"),
        ("A", "ELECTRICITE", "Autre", "Bêta Courtage", None, "150", "-5"),
        (),
    ]
] + FOOTER
EXAMPLE_EXPORT[0] |= {
    "account_name": "Boulangerie Exemple",
    "meter_id": "00000000000042",
    "signed_on": "3/4/2025",
    "starts_on": "2025-06-01 00:00:00",
    "ends_on": "à confirmer",
    "duration_months": "36",
    "annual_mwh": "12,3456",
}


def expected_example_lines() -> list[tuple]:
    """Return the expected output lines for `EXAMPLE_EXPORT`, 13 cells each, derived by hand."""
    products = [
        ("A", "Électricité", 1234.5, '{"49,11,21,31": 75, "49,11,21,76": 25}'),
        ("", "gaz", 80.0, '{"48,12,22,102": 100}'),
        ("", "Eau", 0.0, '{"49,,,0": 0, "49,,,76": 100}'),
        ("", "Gaz", 0.0, '{"49,13,22,103": 100, "49,13,22,76": 0}'),
        ("B", "Gaz", 10.0, '{"49,12,22,76": 40}'),
        ("A", "ELECTRICITE", -5.0, '{"49,,21,32": 150, "49,,21,76": 0}'),
    ]
    note_values = (
        "Boulangerie Exemple",
        "00000000000042",
        "03/04/2025",
        "01/06/2025",
        "à confirmer",
        "36",
        "12,346",
    )
    note_templates = (
        "RAISON SOCIALE : {}",
        "PDL : {}",
        "Date de signature : {}",
        "Date de début contrat : {}",
        "Date de fin de contrat : {}",
        "Durée du contrat (en mois) : {}",
        "Consommation annuelle de référence (CAR) : {}  MWh/an",
    )
    lines = []
    for client, product, price, allocation in products:
        notes = map(
            str.format, note_templates, [*[""] * 6, "0"] if lines else note_values
        )
        lines.append(
            (
                client,
                product,
                "",
                f"Contrat Energie {product}",
                *[""] * 6,
                "1",
                price,
                allocation,
            )
        )
        lines.append(("", "", "NOTE", *notes, "", None, ""))
    return lines


def export(source_id: int, rows: list[dict], first_row: int = 17) -> list[tuple]:
    """Convert dicts keyed by field name to `contract_rows` tuples."""
    return [
        (source_id, row_no, *map(row.get, FIELDS))
        for row_no, row in enumerate(rows, first_row)
    ]


def sheet(rows: list[dict], fields=FIELDS) -> list[list]:
    """Build the cell grid of a report: 15 preamble rows, a header row and the data rows."""
    header = [
        FIELD_HEADERS[field][0] if field in FIELD_HEADERS else field for field in fields
    ]
    return [
        ["Contrats signés"],
        *[[]] * 14,
        header,
        *([row.get(field) for field in fields] for row in rows),
    ]


def make_sheet_rows(source_id: int, cells: list[list]) -> list[tuple]:
    """Convert a sheet's cell grid to `sheet_rows` tuples."""
    return [(source_id, row_no, row) for row_no, row in enumerate(cells, 1)]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the folder path. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


_BLANKS = [None, "", " \t", "\xa0", "\x1f"]
_EDGE_CASE_DATES = [
    *"31/02/2025|12/31/2025|13/13/2025|1/2-2025|29.2.2024|29/2/23|5.6.24|2025-4-3|2025-02-30".split(
        "|"
    ),
    *"45000|à confirmer".split("|"),
    *"31/12/1677|1/1/1678|2261-12-31|2262-01-01|3/4/2025 24:00|3/4/2025 9:05|4/11/2018|00/00/0000|٣/٤/٢٠٢٥".split(
        "|"
    ),
]
_EDGE_CASE_PRICES = "0|-0|-12,5|1 200,50 €|1.200,50|1,200.50|1.2.3|,5|80,|+80|1E+03|1e999|12f|1_000|inf|n.c.|90000".split(
    "|"
)
_EDGE_CASE_VALUES = {
    "client": ["a", " A ", "Énergie  Sud", "ENERGIE SUD", "⚡"],
    "account_name": [
        "Cœur d’Or ﬁn²",
        "電力",
        "Garage " + "du Grand Pont " * 40,
        "Garage " + "du Grand Pont " * 40 + "s",
    ],
    "meter_id": [
        "00000000000000",
        "en attente",
        "1234567 1234567",
        "2,01524E+13",
        "1" * 15,
    ],
    "product": ["ELEC", " gaz\n", "Eau", "Gas", "Électrcité", "🌱"],
    "deal_type": ["Reconduction", "Renouvelement", "Autre", "CONQUÊTE (AUTRES)"],
    "introducer": [
        "MAISON  ENERGIE",
        "Masion Energie",
        "Maison Énergie",
        "Maison Energie AA",
        "Gamma",
        "Delta",
        "Quoted",
    ],
    "seller": ["Vendeur 99", "vendeur  1", "Blank Id", "No Id", "Vendeur"],
    "share": "1%|0,5%|0.01|1.2|0,125|0.575|-20|150|%|% 40|abc|1e30|inf|50/50|-0".split(
        "|"
    ),
    "unit_price": _EDGE_CASE_PRICES,
    "signed_on": _EDGE_CASE_DATES,
    "starts_on": _EDGE_CASE_DATES,
    "ends_on": _EDGE_CASE_DATES,
    "duration_months": ["0", "12,5", "1200", "1201", "36 mois", "1e1", "1e-320"],
    "annual_mwh": [
        "0,0005",
        "-0,0005",
        "0,0625",
        "0,0025",
        "-0.0001",
        "1e-320",
        "1234567,5",
        "1.200,00",
        "30 MWh",
    ],
}


def _make_edge_case_contract(rng: random.Random) -> dict:
    start_date = date(
        rng.choice([2023, 2024, 2025]), rng.choice([1, 8]), rng.choice([1, 31])
    )
    meter_id = rng.choice([1, rng.randint(2, 90), rng.randint(2, 90)])
    contract = {
        "client": rng.choice(["A", "A", "B", None]),
        "account_name": f"Boulangerie {meter_id // 2 * 37 % 1000} SARL",
        "meter_id": f" {meter_id:014d}",
        "product": rng.choice(["Gaz", "Électricité"]),
        "deal_type": rng.choice(["Conquête", "Renouvellement", "Vente additionnelle"]),
        "introducer": rng.choice(
            ["maison energie ", "Alpha Conseil", "Bêta Courtage", "Inconnu"]
        ),
        "seller": f"Vendeur {rng.randrange(14)}",
        "share": rng.choice(["0.75", "75 %"]),
        "unit_price": rng.choice(["100", "100,0", "250,25"]),
        "signed_on": f"{start_date - timedelta(rng.choice([-3, 40, 200])):%d/%m/%y}",
        "starts_on": start_date.strftime(
            rng.choice(["%Y-%m-%d 00:00:00", "%d.%m.%Y", "%m/%d/%Y"])
        ),
        "ends_on": f"{start_date + timedelta(rng.choice([-1, 0, 364, 365, 729])):%d-%m-%Y}",
        "duration_months": rng.choice(["12", "24"]),
        "annual_mwh": f"{rng.uniform(5, 50):.4f}",
    }
    for field, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.2:
            contract[field] = rng.choice(values + _BLANKS)
    return rng.choices(
        [contract, {"signed_on": "1/1/2025", "client": " "}, {"unit_price": "0"}],
        [30, 2, 1],
    )[0]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate skewed edge-case tables: one export, one meter and one file path each cover about a third of the rows."""
    rng = random.Random(seed)
    sizes = [300, 0, 1, 3, 4, 5, *(rng.randint(8, 40) for _ in range(14))]
    exports = [
        [_make_edge_case_contract(rng) for _ in range(size)]
        + FOOTER[: rng.choice([0, 2, 4, 4]) * (size > 5)]
        for size in sizes
    ]
    for original_id in (6, 6, 6, 7, 7, 8):
        resent_rows = list(exports[original_id])
        if len(exports) % 2:
            resent_rows[0], resent_rows[1] = _make_edge_case_contract(rng), resent_rows[
                1
            ] | {"unit_price": "7", "seller": "Vendeur 3"}
        exports.append(resent_rows)

    def make_timestamp(day_offset: int) -> datetime:
        return datetime(2018, 11, 3, 23, 30) + timedelta(
            days=day_offset, hours=rng.choice([0, 1])
        )

    export_log = []
    for source_id in [*range(len(exports) - 1), 900]:
        run_time = make_timestamp(rng.randrange(12))
        delay = timedelta(seconds=rng.choice([-0.5, 0, 86_400, 86_400.5, 3e6]))
        path = (
            "nord/lot.xlsx"
            if source_id in (1, 6, 7, 9, 20, 21, 22, 23)
            else f"sud/{source_id}.xlsx"
        )
        entry = (
            source_id,
            path,
            rng.choice(["nord", " nord ", "sud", None]),
            rng.choice([run_time, run_time, None]),
            run_time + delay,
        )
        export_log += [entry] * rng.choice([1, 1, 2])

    layouts = [
        FIELDS,
        FIELDS[::-1],
        ("Column1", *FIELDS[2:7], None, "Column1"),
        FIELDS[4:],
        ("Client", *FIELDS, "PDL", "PDL"),
    ]
    layouts += [("Type ", "ENERGIE", "Duré", *FIELDS[5:]), (None, None)]
    sheet_rows = [
        row
        for n, rows in enumerate(exports)
        for row in make_sheet_rows(n, sheet(rows, layouts[n % len(layouts)]))
    ]
    sheet_rows = [
        (n, row_no, rng.choices([cells, cells[:4], None], [30, 1, 1])[0])
        for n, row_no, cells in sheet_rows
    ]
    sheet_rows.append((99, 3, ["x"]))

    edge_case_accounts = [
        ("04\xa0- NIVEAU ", "Quoted", ' voir "8"\\u001B\x1b\t/é '),
        ("04 - Niveau", "Blank Id", " "),
        ("04 - Niveau", "No Id", None),
        ("04 - Niveau", "Delta", "34"),
        ("04 - Niveau", "BÊTA  courtage", "32"),
        ("02 - Niveau", None, "19"),
        (None, None, None),
    ]
    edge_case_aliases = [
        ("02 - Niveau", "Reconduction", "Renouvellement"),
        ("03 - Niveau", "ELEC", "électricité"),
        ("03 - Niveau", "GAZ", "Gaz"),
        ("03 - NIVEAU", "EAU", "Gaz"),
        ("04 - Niveau", "GAMMA", "Alpha Conseil"),
        ("04 - Niveau", "DELTA", "Nowhere"),
        ("01 - BU", "01- COURTAGE EXTERNE", "02 - Courtage Internes"),
    ]
    edited_keys = [
        ("04 - Niveau", label)
        for label in ("alpha", "Beta Courtage", "Inconnu", "Nowhere", "Vendeur 1", None)
    ]
    edits = [
        (
            edit_id,
            make_timestamp(rng.randrange(12)),
            *rng.choice(edited_keys),
            rng.choice(["7", " 8", None]),
            rng.random() < 0.4,
        )
        for edit_id in range(30)
    ] + [(30, make_timestamp(3), "01 - BU", "02 - Courtage Internes", "490", False)]

    tables = {
        "contract_rows": [
            row
            for source_id, rows in enumerate(exports)
            for row in export(source_id, rows)
        ],
        "export_log": export_log,
        "sheet_rows": sheet_rows,
        "export_files": [
            (
                n,
                "a.xlsx",
                make_timestamp(n % 3),
                rng.choice([b"", b"same", b"same", bytes([n])]),
            )
            for n in range(30)
        ],
        "chart_accounts": CHART
        + [(100 + n, *account) for n, account in enumerate(edge_case_accounts)],
        "chart_edits": edits + edits[::5],
        "label_aliases": ALIASES + edge_case_aliases,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
