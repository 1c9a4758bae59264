"""A small synthetic wholesaler dataset with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from clientela.operators.cleansing import Records
from tests.support import make_table_df


def _rows(columns, *rows):
    return [
        {"row_id": row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(rows, 1)
    ]


TABLES = {
    "contact_rows": _rows(
        "customer_code customer_name email",
        (101, None, " Info@Alfa.example "),
        ("101 ", "Alfa Srl", "info@alfa.example"),
        (101, "Alfa Nuova", "acquisti@alfa.example"),
        (102, None, "beta@beta.example"),
        (103, None, "gamma@gamma.example"),
        (104, "Delta Spa", "delta@nodot"),
        (104, "Delta Spa", "BLOCKED@corp.example"),
        (105, "Eta Snc", "eta@eta.example"),
        (106, "Zeta, Figli", "info@alfa.example"),
        (None, "Nessuno", "x@x.example"),
        ("0101", "Zero Srl", "zero@zero.example"),
    ),
    "shipment_rows": _rows(
        "ship_year ship_type ship_date customer_code customer_name amount",
        (2025, "V", datetime(2025, 3, 10), 101, "Alfa", 1000),
        (2025, " reso", "15/04/2025", 101, "Alfa", "250,50"),
        (None, "V", 46142, 101, "Alfa 26", "1.234,56"),
        (2025, "V", "31/02/25", 102, None, 300),
        (2026, "V", "30/12/2025", 102, "Beta Sas", "12.5"),
        (2025, None, None, 104, "Delta", 80),
        (2026, "R", "01/02/2026", 106, "Zeta", 40),
        (None, "R", "n/d", 107, "Orfano", -10),
        (2024, "V", "01/01/2024", None, "Nessuno", 999),
    ),
    "order_rows": _rows(
        """order_year order_no order_date customer_code customer_name item_code item_description
        open_qty open_amount""",
        (2025, 7, "01/06/2025", 101, "Alfa", "D4", "Dado", 1, 100),
        (2025, 7, "01/06/2025", 101, "Alfa", "A1", "Asse", 2, 0),
        (2026, 7, "10/01/2026", 101, "Alfa", "D4", "Dado", 0, 50),
        (2026, 8, "11/01/2026", 101, "Alfa", None, "Trasporto", 1, -20),
        (2026, None, "12/01/2026", 101, "Alfa", "B2", None, 1, "1.000,00"),
        (None, 9, "05/02/26", 103, "Gamma Srl", None, None, 3, 60),
        (2023, 1, "01/01/2023", 105, "Eta", "A1", "Asse", 0, 0),
    ),
    "suppressed_emails": [{"email": "blocked@corp.example"}],
}

EXPECTED_SALES = {
    None: [
        ("101", "Alfa", 3, Decimal("1984.06"), datetime(2026, 4, 30)),
        ("102", "Beta Sas", 2, 425, datetime(2025, 12, 30)),
        ("104", "Delta", 1, 80, None),
        ("107", "Orfano", 1, 10, None),
        ("106", "Zeta", 1, -40, datetime(2026, 2, 1)),
    ],
    2025: [
        ("101", "Alfa", 2, Decimal("749.5"), datetime(2025, 4, 15)),
        ("102", "", 1, 300, datetime(2025, 3, 3)),
        ("104", "Delta", 1, 80, None),
    ],
    2026: [
        ("101", "Alfa 26", 1, Decimal("1234.56"), datetime(2026, 4, 30)),
        ("102", "Beta Sas", 1, 125, datetime(2025, 12, 30)),
        ("106", "Zeta", 1, -40, datetime(2026, 2, 1)),
    ],
}
EXPECTED_BACKLOG = {
    None: [
        ("101", "Alfa", 2, 1130, "D4 — Dado · A1 — Asse · Trasporto …"),
        ("103", "Gamma Srl", 1, 60, ""),
    ],
    2025: [("101", "Alfa", 1, 100, "D4 — Dado · A1 — Asse")],
    2026: [
        ("101", "Alfa", 2, 1030, "D4 — Dado · Trasporto · B2"),
        ("103", "Gamma Srl", 1, 60, ""),
    ],
}
EXPECTED_FULL_LIST = [
    ("acquisti@alfa.example", "101", "Alfa Srl", True, True),
    ("beta@beta.example", "102", "Beta Sas", True, False),
    ("gamma@gamma.example", "103", "Gamma Srl", False, True),
    ("info@alfa.example", "101", "Alfa Srl", True, True),
    ("info@alfa.example", "106", "Zeta, Figli", True, False),
]
EXPECTED_LISTS = {
    None: EXPECTED_FULL_LIST,
    2025: [
        EXPECTED_FULL_LIST[0],
        ("beta@beta.example", "102", "", True, False),
        EXPECTED_FULL_LIST[3],
    ],
    2026: EXPECTED_FULL_LIST,
}


def records(spark, **overrides):
    """Return the cleaned example records, optionally overriding the rows of any table."""
    tables = {**TABLES, **overrides}
    return Records.from_raw(
        *(make_table_df(spark, name, rows) for name, rows in tables.items())
    )
