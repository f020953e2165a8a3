"""Test the column functions against known examples and Python's arithmetic and Unicode database."""

import json
import unicodedata
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from wattledger import ImportRules
from wattledger.functions import dates, numbers, text


@pytest.fixture(scope="module")
def apply(spark):
    def apply_function(function, values, arrow_type=pa.string()):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(values), arrow_type)})
        ).coalesce(1)
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return apply_function


EXAMPLES = {
    "trimmed": (
        text.trimmed,
        {
            "\ta\xa0": "a",
            "a  b": "a  b",
            None: "",
            "\x1c\x85 \N{IDEOGRAPHIC SPACE}": "",
            "à": "à",
        },
    ),
    "label_key": (
        text.label_key,
        {
            "  Électricité \xa0 verte ": "ELECTRICITE VERTE",
            "E\N{COMBINING ACUTE ACCENT}lec": "ELEC",
            "cœur": "CUR",
            "l’eau": "LEAU",
            "Straße": "STRAE",
            "ﬁn²": "FIN2",
            "a \x1f⚡ b": "A B",
            "a\x85b": "AB",
            "01- X": "01- X",
            None: "",
        },
    ),
    "to_number": (
        numbers.to_number,
        {
            "1234,5": 1234.5,
            ",5": 0.5,
            "80,": 80.0,
            "+80": 80.0,
            "1E+03": 1000.0,
            "-2.5e-1": -0.25,
        }
        | dict.fromkeys(
            [
                None,
                "",
                ".",
                "1 200,00",
                "1.200,00",
                "12 €",
                "12f",
                "1_000",
                "0x1p3",
                "٣",
            ]
        )
        | dict.fromkeys(["inf", "nan", "1e999", "9" * 400]),
    ),
    "to_lenient_number": (
        numbers.to_lenient_number,
        dict.fromkeys(
            ["1 200,50 €", "1.200,50", "1,200.50", "€1\N{NARROW NO-BREAK SPACE}200.5"],
            1200.5,
        )
        | {"1.234.567,8": 1234567.8, "1.234.567": None, "n.c.": None},
    ),
    "to_percent": (
        numbers.to_percent,
        {
            "0.75": 75,
            "75": 75,
            "75 %": 75,
            "1%": 100,
            "0,5%": 50,
            "0.01": 1,
            "0,125": 12,
            "0.575": 57,
            "1.5": 2,
            "-20": -20,
        }
        | dict.fromkeys(["", None, "abc", "%", "inf", "1e19"], 0),
    ),
    "french_text": (
        numbers.french_text,
        {
            "1234.5678": "1234,568",
            " 100.0\xa0": "100",
            "1e3": "1000",
            "-0.0001": "-0",
            "\t36 mois ": "36 mois",
        }
        | {None: ""}
        | {
            unchanged: unchanged
            for unchanged in ["12,3456", "80,", "n.c.", "1.200.50", "inf", "1e999", ""]
        },
    ),
    "label_value": (
        text.label_value,
        {"PDL : a : b\nc": "a : b\nc", "PDL : ": "", "PDL": "", None: ""},
    ),
    "to_meter": (
        numbers.to_meter,
        {
            "00000000000042": "00000000000042",
            "0" * 14: None,
            "1" * 13: None,
            "1" * 15: None,
        },
    ),
    "day_first_text": (
        dates.day_first_text,
        dict.fromkeys(
            [
                "3/4/2025",
                "03-04-2025",
                "3.4.2025 9:30",
                "2025-04-03 00:00:00",
                "3/4/25",
            ],
            "03/04/2025",
        )
        | {
            "12/31/2025": "31/12/2025",
            "29/2/2024": "29/02/2024",
            "1/1/1678": "01/01/1678",
            "4/11/2018": "04/11/2018",
        }
        | {
            unchanged: unchanged
            for unchanged in [
                "31/02/2025",
                "45000",
                "3/4-2025",
                "3.4.25",
                "2025-4-3",
                "1/1/2262",
                "3/4/2025 24:00",
                "",
            ]
        },
    ),
    "free_form": (
        lambda value: dates.day_first_text(value, ImportRules(free_dates=True)),
        dict.fromkeys(
            [
                *("3/4/2025", "3 avril 2025", "Jeudi 3 avr. 2025 9h30"),
                *(
                    "April 3rd, 2025",
                    "3-APR-25",
                    "03 04 2025",
                    "2025 avril 3",
                    "2025-04-03T23:30:00.000Z",
                ),
                *(
                    "2025/4/3",
                    "20250403",
                    "03042025",
                    "3.4.25",
                    "2025-04-03T10:00:00+02:00",
                    "45750",
                ),
                *("Sun, 3 Apr 2025 17:05:00", "lun 20250403T9:30"),
            ],
            "03/04/2025",
        )
        | {
            unchanged: unchanged
            for unchanged in [
                "le 03 04 2025",
                "3avril2025",
                "3 avr. 2025 à 9h30",
                "3 Apr 2025 9:30 PM",
            ]
        }
        | {
            unchanged: unchanged
            for unchanged in [
                "fin 2025",
                "lundi avril 2025",
                "2025 9:30",
                "2025T4",
                "y2025m1d1",
                "3/4/2025.",
            ]
        }
        | dict.fromkeys(
            [
                "1er août 2025",
                "AOÛT 2025",
                "08/2025",
                "2025-08",
                "010825",
                "aou\u0302t 2025",
            ],
            "01/08/2025",
        )
        | dict.fromkeys(
            [
                "mar. 3 juin 2025",
                "mar. 03/06/25",
                "MARDI\xa0 3 JUIN 2025 9H30",
                "3 Jun 25",
            ],
            "03/06/2025",
        )
        | dict.fromkeys(
            ["Mar 4, 2025", "mar. 4 mars 2025", "4-Mar-25", "Mar 4th 25"], "04/03/2025"
        )
        | dict.fromkeys(["46362,5", "46362.75"], "06/12/2026")
        | {
            "1er trimestre 2025": "01/01/2025",
            "2E TRIMESTRE 2025": "01/04/2025",
            "3ème trimestre 2025": "01/07/2025",
        }
        | {
            unchanged: unchanged
            for unchanged in [
                "April 30",
                "Dec 25",
                "août-25",
                "lun. 28/03",
                "3 avril 2025 25:00",
                "29999",
            ]
        }
        | {
            unchanged: unchanged
            for unchanged in ["3 ou 4 mai 2024", "-2025", "3 #4 2025"]
        }
        | {
            "T3 2025": "01/07/2025",
            "2025Q4": "01/10/2025",
            "2025": "01/01/2025",
            "12/31/25": "31/12/2025",
        }
        | {
            unchanged: unchanged
            for unchanged in [
                "à confirmer",
                "dès que possible",
                "30 février 2025",
                "mai",
                "36",
                "00/00/0000",
                "",
            ]
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_examples(apply, name):
    function, expected = EXAMPLES[name]
    assert dict(zip(expected, apply(function, expected))) == expected


def test_label_key_matches_unicode_normalization_and_is_idempotent(apply):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    texts = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    keys = apply(text.label_key, texts)
    for original, key in zip(texts, keys):
        assert (
            key.split(" ")
            == "".join(filter(str.isascii, unicodedata.normalize("NFKD", original)))
            .upper()
            .split()
        )
    assert apply(text.label_key, keys) == keys


@given(
    st.lists(
        st.text(st.sampled_from(text.WHITE_SPACE + 'aé"\\/u01B[]\x00\x1b\x7f🌱')),
        min_size=100,
        max_size=100,
    )
)
def test_trimming_and_json_quoting_match_python(apply, texts):
    assert apply(text.trimmed, texts) == [value.strip() for value in texts]
    assert apply(text.json_string, texts) == [
        json.dumps(value, ensure_ascii=False) for value in texts
    ]


def test_rounding_uses_exact_binary_value(apply):
    values = [
        step / 10_000 + base for step in range(-2000, 20_000, 5) for base in (0, 98_765)
    ]
    expected = [
        Decimal(value).quantize(Decimal("0.001"), ROUND_HALF_EVEN) for value in values
    ]
    assert apply(numbers.rounded, values, pa.float64()) == list(map(float, expected))
    assert apply(numbers.french_decimal, values, pa.float64()) == [
        f"{value.normalize():f}".replace(".", ",") for value in expected
    ]


def test_french_decimal_keeps_integer_trailing_zeros_at_scale_zero(apply):
    formatted = apply(
        lambda value: numbers.french_decimal(value, 0),
        [100.0, 0.5, 1.5, 1e15, None],
        pa.float64(),
    )
    assert formatted == ["100", "0", "2", "1000000000000000", None]


@pytest.mark.parametrize("reader", [dates.to_date, dates.to_free_date])
def test_dates_round_trip_through_each_format(apply, reader):
    days = [date(1678, 1, 1) + timedelta(offset) for offset in range(0, 213_300, 211)]
    formats = ("%d/%m/%Y", "%d.%m.%Y 23:59", "%Y-%m-%d 00:00:00")
    assert apply(
        reader, [day.strftime(fmt) for fmt in formats for day in days]
    ) == days * len(formats)
