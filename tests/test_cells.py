"""How single cells are read and shown. The damaged values are made up for the tests."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientela.functions import cells, dates, emails, formats
from clientela.operators.cleansing import parse_columns
from tests.support import CELL_TYPE, cell, from_arrow, settings, tuples

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAN = float("nan")

KEY_CASES = [
    (101, "101"),
    ("101 ", "101"),
    ("0101", "0101"),
    (f"\t{NBSP}a  b{BOM}\n", "a  b"),
    (f"è{NBSP}", "è"),
    (12345678, "12345678"),
    (1e17, "100000000000000000"),
    (100.5, "100.5"),
    (99.9999999, "100"),
    (-0.0000004, "0"),
    (0, "0"),
    (False, "false"),
    (datetime(2024, 3, 10, 2, 30, 1, 5), "2024-03-10 02:30:01"),
    ({"num": NAN, "flag": True}, "true"),
    ({"text": " ", "num": 5.0}, ""),
    (1e18, ""),
    ({}, ""),
    (None, ""),
]
LABEL_CASES = [
    (0, ""),
    ("0", "0"),
    (False, ""),
    (True, "true"),
    (7, "7"),
    ({"num": 0, "flag": True}, ""),
]
AMOUNT_CASES = [
    (value, Decimal(expected))
    for value, expected in [
        (12.5, "12.5"),
        (-0.0000005, "-0.000001"),
        ("1.234,56", "1234.56"),
        ("€ 1.000", "1000"),
        ("-7,5", "-7.5"),
        (",5", "0.5"),
        ("5,", "5"),
        ("12.5", "125"),
        ("1,234.56", "1.23456"),
        ("100-", "100"),
        ("(100)", "100"),
        ("1,2,3", "1.23"),
        ("1e3", "13"),
        ("1-2", "1"),
        ("0," + "6" * 500, "0.666667"),
        ("0" * 500 + "7", "7"),
        *(
            (invalid, "0")
            for invalid in ("abc", "--5", "", "9" * 19, None, NAN, 1e18, True)
        ),
    ]
]
DATE_CASES = [
    (46142, datetime(2026, 4, 30)),
    (46142.5, datetime(2026, 4, 30, 12)),
    (46142.00000002, datetime(2026, 4, 30, 0, 0, 0, 1000)),
    (1, datetime(1899, 12, 31)),
    (-1, datetime(1899, 12, 29)),
    ("30/04/2026 15:45", datetime(2026, 4, 30)),
    (f" 1-2-26{NBSP}", datetime(2026, 2, 1)),
    ("01.02.99", datetime(2099, 2, 1)),
    ("26-04-30", datetime(2030, 4, 26)),
    ("1/1/0026", datetime(1926, 1, 1)),
    ("1/1/0100", datetime(100, 1, 1)),
    ("31/02/2025", datetime(2025, 3, 3)),
    ("04/30/2026", datetime(2028, 6, 4)),
    ("00/01/2026", datetime(2025, 12, 31)),
    ("01/00/2026", datetime(2025, 12, 1)),
    ("2026", datetime(2026, 1, 1)),
    ("2026-04", datetime(2026, 4, 1)),
    ("2026-04-30T10:20:30+02:00", datetime(2026, 4, 30, 8, 20, 30)),
    ("2026-04-30 10:20-0330", datetime(2026, 4, 30, 13, 50)),
    ("2026-04-30T10:20:30.250Z", datetime(2026, 4, 30, 10, 20, 30, 250000)),
    ("2025-03-01T24:00:00", datetime(2025, 3, 2)),
    ("2025-03-01T10", datetime(2025, 3, 1, 10)),
    ("2025-03-01T10-01", datetime(2025, 3, 1, 11)),
    ("2025-03-01T10:20:30,5", datetime(2025, 3, 1, 10, 20, 30, 500000)),
    ("2025-03-01T10:20.5", datetime(2025, 3, 1, 10, 20, 30)),
    ("2025-03-01T10,25Z", datetime(2025, 3, 1, 10, 15)),
    ("2025-03-01T10:00:00." + "9" * 40, datetime(2025, 3, 1, 10, 0, 0, 999999)),
    ("2025-03-01T10:00:00+18:00", datetime(2025, 2, 28, 16)),
    ("2025-03-01T10:00-00:30", datetime(2025, 3, 1, 10, 30)),
    *(
        (f"2025-03-01{suffix}", None)
        for suffix in ("T24:01", "T24:00:00.1", "T10:60", "T", "Z", "T1")
    ),
    *((invalid, None) for invalid in ("2025-03T10", "9999-12-31T24:00")),
    ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
    *(
        (invalid, None)
        for invalid in (0, 20261217, 9e17, True, None, "n/d", "10:20", "46142", "0000")
    ),
    *(
        (invalid, None)
        for invalid in ("2026-02-30", "32/12/9999", "2026-04-30T10:20+25:00")
    ),
]
YEAR_CASES = [
    *(
        (value, 2025)
        for value in ("2025/26", "2025.9", f"{NBSP}+2025", 2025.9, 2024.9999999)
    ),
    *[("26", 26), (0, 0), (-7.5, -7)],
    *((value, None) for value in ("FY25", None, True, 2**31, "99999999999", NAN)),
]
VALID_EMAILS = [
    "a@b.c",
    "a@b..c",
    "a@..c",
    "a@b.c;",
    "a,b@c.d",
    "<a@b.c>",
    f" A@B.C{NBSP}",
    "a@b.c.",
]
INVALID_EMAILS = [
    "",
    "a@b",
    "a@.c",
    "a@b.",
    "@b.c",
    "a b@c.d",
    f"a@c{NBSP}x.d",
    "a@b.c;d@e.f",
    None,
]


def is_valid_address(value):
    return emails.is_valid(emails.address(value))


def read(spark, reader, values):
    df = from_arrow(
        spark, pa.table({"value": pa.array(list(map(cell, values)), CELL_TYPE)})
    )
    return parse_columns(df, {"value": reader}).toArrow()["value"].to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (cells.key_text, KEY_CASES),
        (cells.label_text, LABEL_CASES),
        (cells.amount, AMOUNT_CASES),
        (dates.timestamp, DATE_CASES),
        (cells.stated_year, YEAR_CASES),
        (
            is_valid_address,
            [(email, email in VALID_EMAILS) for email in VALID_EMAILS + INVALID_EMAILS],
        ),
    ],
)
def test_parses_cell_values(spark, reader, cases, ansi):
    values = [value for value, _ in cases]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert list(zip(values, read(spark, reader, values))) == cases


def test_primitive_columns_are_parsed_like_cells(spark):
    df = spark.sql(
        """SELECT 101 AS code, 12.5BD AS number, '12.5' AS text, DATE '2026-04-30' AS day,
        TIMESTAMP '2026-04-30 10:00:00+02:00' AS instant, NULL AS nothing"""
    )
    readers = {
        "code": cells.key_text,
        "number": cells.amount,
        "text": cells.amount,
        "day": dates.timestamp,
        "instant": dates.timestamp,
        "nothing": cells.label_text,
    }
    assert tuples(parse_columns(df, readers)) == [
        (
            "101",
            Decimal("12.5"),
            125,
            datetime(2026, 4, 30),
            datetime(2026, 4, 30, 8),
            "",
        )
    ]


def test_italian_formats(spark):
    amounts = {
        "12345.675": "12.345,68",
        "0.125": "0,13",
        "-50": "-50,00",
        "-0.001": "-0,00",
    }
    formatted_df = spark.range(1).select(
        *(formats.format_euro(F.lit(Decimal(amount))) for amount in amounts),
        formats.format_integer(F.lit(1234)),
        formats.day(F.lit(date(2026, 4, 3))),
        formats.day(F.lit(None)),
    )
    expected_euros = [f"{text}{NBSP}€" for text in amounts.values()]
    assert tuples(formatted_df) == [(*expected_euros, "1.234", "03/04/2026", "")]


def text_batches(alphabet):
    return st.lists(st.text(alphabet, max_size=9), min_size=150, max_size=150)


large_batch_settings = hypothesis_settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@large_batch_settings
@given(texts=text_batches("0159.,- €"))
def test_amount_parsing_matches_reference_implementation(spark, texts):
    def parse_amount(text):
        cleaned = re.sub(r"[^0-9.-]", "", text.replace(".", "").replace(",", ".", 1))
        number_match = re.match(r"-?(\d+\.?\d*|\.\d+)", cleaned)
        return Decimal(number_match[0] if number_match else 0).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )

    assert read(spark, cells.amount, texts) == list(map(parse_amount, texts))


@large_batch_settings
@given(texts=text_batches("ab.@"))
def test_email_validation_matches_reference_implementation(spark, texts):
    def is_valid_email(text):
        local_part, _, domain = text.partition("@")
        return text.count("@") == 1 and local_part != "" and "." in domain[1:-1]

    assert read(spark, is_valid_address, texts) == list(map(is_valid_email, texts))


@large_batch_settings
@given(texts=text_batches(f"a~é🔧 \n{NBSP}{BOM}\N{EM SPACE}"))
def test_trims_only_leading_and_trailing_whitespace(spark, texts):
    assert read(spark, cells.key_text, texts) == [
        text.strip(cells.WHITESPACE) for text in texts
    ]
