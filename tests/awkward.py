"""Raw tables full of odd values. All of it is made up for the tests, and damaged on purpose."""

import random
from datetime import datetime, timedelta

from tests.support import LAYOUTS_BY_KIND, cell, sheet, workbook

NAN = float("nan")
CODES = [
    *[
        None,
        {},
        "",
        " \t",
        NAN,
        1e18,
        0,
        "0",
        False,
        True,
        datetime(2024, 3, 10, 2, 30, 0, 500),
    ],
    *[
        101,
        "101 ",
        "\N{NO-BREAK SPACE}101\n",
        "0101",
        101.5,
        12345678901234,
        -3,
        1e-7,
        "E7",
        "e7",
    ],
    *[
        {"text": "E7", "num": 5.0},
        {"num": NAN, "flag": True},
        "a:b",
        "x\r\ny",
        "ｚ",
        "🔧",
    ],
    *range(200, 240),
]
NAMES = [
    *[
        None,
        None,
        "",
        " ",
        "Alfa Srl",
        "ALFA SRL ",
        "Alfa S.r.l.",
        "Alffa Srl",
        "Zeta, Figli",
    ],
    *[
        'Società "Più"',
        "=SUM(A1)",
        "a\\b",
        "two\r\nlines",
        "lone\rreturn",
        "<b>&amp;",
        "機械🔧𠀀𠀁",
    ],
    *[
        "Große Werke",
        "ab",
        "abc",
        "abcd",
        "#1",
        "N" * 3000,
        "Meccanica Rossi",
        "Meccanica Rosi",
    ],
]
EMAILS = [
    *[
        None,
        "",
        " ",
        "a@b",
        "a@.c",
        "a@b.",
        "a b@c.example",
        "a@b.example;d@e.example",
        "@x.y",
    ],
    *[
        " Info@Alfa.example ",
        "info@alfa.example",
        "blocked@corp.example",
        "LATE@corp.example",
    ],
    *[
        "<a@b.example>",
        '"q"@b.example',
        "a,b@c.example",
        "#x@c.example",
        "a@b..c",
        "a\\@c.example",
    ],
    *[
        "a_b@c.example",
        "a-b@c.example",
        "a.b@c.example",
        "a1@c.example",
        "a+b@c.example",
    ],
    *[
        "à@c.example",
        "a\N{COMBINING GRAVE ACCENT}@c.example",
        "a@c.example",
        "È@c.example",
    ],
    *[
        "a@cc.example",
        "a@ç.example",
        "a@c.exmple",
        "a@c.examplé",
        "a@c.exapmle",
        "a@🔧.example",
    ],
]
ITEMS = [
    None,
    0,
    False,
    "",
    "A1",
    " A1",
    "a1",
    77,
    "77",
    "B2",
    "C3",
    "D4",
    "E:5",
    "é",
    True,
]
DESCRIPTIONS = [None, "", "Dado", "Dado ", "dado", "Asse, lungo", "Vite\n4x4"]
NUMBERS = [
    *[None, {}, NAN, 1e18, 0, -10, 0.0000005, 0.125, -0.001, 1234567.891, True],
    *["1.234,56", "12.5", ",5", "--5", "", " ", "n.d.", "(100)", "1,2,3", "9" * 19],
    *["3.14 ", "-0,0", datetime(2025, 1, 1)],
    *[1, 2, 3, 10, 20, 30, 100] * 6,
]
DATES = [
    *[
        None,
        {},
        0,
        NAN,
        True,
        "",
        "n/d",
        "10:20",
        "46142",
        46142,
        46142.5,
        -1,
        20261217,
        2958465.9,
    ],
    *[
        "31/02/25",
        "01/00/2026",
        "1-2-26",
        "1/1/0026",
        "99/99/9999",
        " 5.6.2025 14:05",
        "1/1/100",
    ],
    *[
        "2026",
        "2026-02",
        "2026-02-30",
        "2026-01-01T00:40:15+02:00",
        "2024-03-10 02:30:00",
        "0000",
    ],
    *["2025-12-31T23:59:59.999Z", datetime(2024, 3, 10, 2, 30), datetime(2027, 1, 1)],
]
YEARS = [None] * 12 + [
    2025,
    2026,
    "2025/26",
    "+2024",
    2025.9,
    "26",
    0,
    -7.5,
    "FY25",
    2**31,
    True,
]
YEARS += [2**31 - 1, "99999999999", datetime(2020, 1, 1)]


def tables(seed=7):
    """Generate rows for each raw table, skewed so that customer 4 has a third of all lines."""
    choice = random.Random(seed).choice
    valid_dates = [
        datetime(2023, 1, 5) + timedelta(days=97 * i, hours=i) for i in range(15)
    ]
    arrival_times = [
        datetime(2025, 12, 31, 23),
        datetime(2026, 1, 1),
        datetime(2026, 3, 8, 2, 30),
    ]

    def make_customer():
        code = choice([4, choice(CODES), choice(CODES)])
        return {
            "customer_code": code,
            "customer_name": choice(NAMES),
            "received_at": choice(arrival_times),
        }

    def make_line_item():
        return {
            **make_customer(),
            "item_code": choice(ITEMS),
            "item_description": choice(DESCRIPTIONS),
        }

    def make_contact():
        valid_email = f"user{choice(range(400))}@c.example"
        name = choice([None, choice(NAMES)])
        email = choice([choice(EMAILS), choice(EMAILS), valid_email])
        return {**make_customer(), "customer_name": name, "email": email}

    def make_shipment():
        date_fields = {
            "ship_year": choice(YEARS),
            "ship_date": choice(
                [choice(DATES), choice(valid_dates), choice(valid_dates)]
            ),
        }
        ship_type = choice(["V", "V", "V", "V", None, "", "R", " reso", "C/RESO"])
        amounts = {"quantity": choice(NUMBERS), "amount": choice(NUMBERS)}
        return {**make_line_item(), **date_fields, **amounts, "ship_type": ship_type}

    def make_order():
        date_fields = {
            "order_year": choice(YEARS),
            "order_date": choice([choice(DATES), choice(valid_dates)]),
        }
        amounts = {
            "open_qty": choice([0, choice(NUMBERS)]),
            "open_amount": choice(NUMBERS),
        }
        return {
            **make_line_item(),
            **date_fields,
            **amounts,
            "order_no": choice([None, "", 0, 7, "7 ", 8, 9.5]),
        }

    def add_row_ids(rows):
        return [
            {**row, "row_id": (i * 7919) % 10007 - 50} for i, row in enumerate(rows)
        ]

    shipments = [make_shipment() for _ in range(420)]
    shipments += [
        {**row, "received_at": choice(arrival_times)} for row in shipments[:30] * 2
    ]
    unmatched_shipments = [
        {**make_shipment(), "customer_code": 900},
        {**make_shipment(), "customer_code": 901},
    ]
    inactive_contacts = [
        {**make_contact(), "customer_code": 800 + i, "email": e}
        for i, e in enumerate(EMAILS)
    ]
    workbooks = list(
        _generate_workbooks(
            {"contacts": make_contact, "sales": make_shipment, "orders": make_order}
        )
    )
    return {
        "shipment_rows": add_row_ids(shipments + unmatched_shipments),
        "order_rows": add_row_ids([make_order() for _ in range(130)]),
        "contact_rows": add_row_ids(
            [make_contact() for _ in range(220)] + inactive_contacts
        ),
        "suppressed_emails": [
            *({"email": e} for e in (None, "", "c.example", "a@b", "nobody@x.example")),
            {"email": " BLOCKED@corp.example", "added_at": datetime(2025, 5, 1)},
            {"email": "blocked@corp.example", "added_at": datetime(2026, 5, 1)},
            *[{"email": "late@corp.example", "added_at": datetime(2026, 1, 1)}] * 2,
            *({"email": f"user{i}@c.example"} for i in range(0, 400, 5)),
        ],
        "workbook_files": _build_uploads(workbooks, choice),
        "sheet_rows": add_row_ids(list(_generate_sheet_rows(workbooks))),
    }


def _generate_workbooks(row_factories):
    """Yield ``(kind, is_valid, sheets)`` for several valid, then invalid, workbooks per kind."""
    for kind, make_row in row_factories.items():
        name = LAYOUTS_BY_KIND[kind].sheet

        def make_rows(header=None, kind=kind, make_row=make_row):
            return sheet(kind, [make_row() for _ in range(25)], header)

        valid_workbooks = [
            {name: make_rows()},
            {
                "Parametri": [["x"]],
                f" {name.lower()} ": [[], [None], *make_rows(), [], ["short"]],
            },
            {
                name.lower(): [["decoy"]],
                name: [row + row for row in make_rows()],
                "Vuoto": [],
            },
            {name: make_rows() + make_rows()},
        ]
        invalid_workbooks = [
            {"Foglio1": make_rows()},
            {name: [], name.lower(): make_rows()},
            {name: make_rows()[:1]},
            {name: [["Estrazione", "a|", ""], *make_rows()]},
            {name: [[None, *row] for row in make_rows()]},
            {
                name: make_rows(
                    {"customer_code": " cliente ", "item_code": 0, "email": False}
                )
            },
            {name: [[""]]},
        ]
        yield from ((kind, True, sheets) for sheets in valid_workbooks)
        yield from ((kind, False, sheets) for sheets in invalid_workbooks)
    yield "prices", False, {"LISTINO": [["x"]]}


def _generate_sheet_rows(workbooks):
    for file_index, (kind, _, sheets) in enumerate(workbooks):
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            metadata = {"path": f"{file_index % 11}.xlsx", "kind": kind, "sheet": name}
            for row_index, row in enumerate(rows or [None]):
                cells = row and [cell(value) for value in row]
                yield {
                    **metadata,
                    "sheet_index": sheet_index,
                    "row_index": row_index,
                    "cells": cells,
                }


def _build_uploads(workbooks, choice):
    valid_files = {
        kind: [
            workbook(sheets)
            for k, is_valid, sheets in workbooks
            if is_valid and k == kind
        ]
        for kind in LAYOUTS_BY_KIND
    }
    invalid_files = [
        (kind, workbook(sheets)) for kind, is_valid, sheets in workbooks if not is_valid
    ]
    invalid_files += [
        ("sales", None),
        ("orders", b""),
        ("contacts", valid_files["contacts"][0][:-40]),
    ]
    uploads = []

    def add_upload(batch_id, kind, content, day=2, name="1"):
        metadata = {
            "batch_id": batch_id,
            "kind": kind,
            "path": f"{batch_id % 2}/{name}.xlsx",
        }
        uploads.append(
            {**metadata, "uploaded_at": datetime(2026, 1, day), "content": content}
        )

    for batch_id in range(10):
        for kind in list(LAYOUTS_BY_KIND)[: 1 if batch_id == 9 else 3]:
            add_upload(batch_id, kind, choice(valid_files[kind]))
    for kind in LAYOUTS_BY_KIND:
        add_upload(0, kind, choice(valid_files[kind]), name="0")
        add_upload(1, kind, choice(valid_files[kind]))
        add_upload(2, kind, b"older, and not a workbook", day=1)
    add_upload(3, "sales", b"newer, and not a workbook", day=3)
    for i, (kind, content) in enumerate(invalid_files):
        add_upload(0 if kind == "prices" else 5 + i % 4, kind, content, name=f"x{i}")
    return [{**upload, "file_id": file_id} for file_id, upload in enumerate(uploads)]
