"""Test analytics queries on small synthetic boundary cases against hand-computed results."""

from datetime import date, datetime

import pytest

from clientela.jobs import list_history
from clientela.queries import analytics, mailing, matching
from tests import example
from tests.support import assert_same_rows, tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: tuples(
        query(spark, write_tables(tmp_path, **tables))
    )


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def test_revenue_bridge(run):
    shipments = rows(
        "customer_code ship_year amount ship_type",
        *[("back", 2021, 5), ("back", 2024, 7), ("new", 2024, 1), ("lost", 2023, 2)],
        *[
            ("up", 2023, 10),
            ("up", 2024, 11),
            ("down", 2023, 10),
            ("down", 2024, 3, "R"),
        ],
        *[
            ("flat", 2023, 0.3),
            ("flat", 2024, 0.1),
            ("flat", 2024, 0.2),
            ("new", None, 50),
        ],
    )
    assert sorted(run(analytics.revenue_bridge, shipment_rows=shipments)) == [
        (2024, "down", 1, 10, -3),
        (2024, "flat", 1, 0.3, 0.3),
        (2024, "lost", 1, 2, 0),
        (2024, "new", 1, 0, 1),
        (2024, "returning", 1, 0, 7),
        (2024, "up", 1, 10, 11),
    ]


def test_cohort_retention(run):
    shipments = rows(
        "customer_code ship_date ship_type",
        *[
            ("a", "2025-03-31 23:59"),
            ("a", "2025-04-01"),
            ("a", "2025-06-30"),
            ("a", None),
        ],
        *[
            ("b", "2025-01-01"),
            ("b", "2026-01-01"),
            ("c", "2025-01-01", "R"),
            ("c", "2025-04-01"),
        ],
    )
    assert sorted(run(analytics.cohort_retention, shipment_rows=shipments)) == [
        (date(2025, 1, 1), 0, 2, 2, 1),
        (date(2025, 1, 1), 1, 1, 2, 0.5),
        (date(2025, 1, 1), 4, 1, 2, 0.5),
        (date(2025, 4, 1), 0, 1, 1, 1),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    shipments = rows(
        "customer_code ship_date amount ship_type",
        *[
            ("a", "2026-12-31 08:00", 5),
            ("a", "2026-12-31 18:00", 5),
            ("b", "2026-12-31", 10),
        ],
        *[
            ("c", "2026-12-22", 30),
            ("c", "2026-12-01", 0),
            ("c", "2026-12-30", 25, "R"),
        ],
        *[("d", "2026-12-02", 10), ("d", "2027-01-01", 99), ("e", "2026-12-02", 40)],
        ("only returns", "2026-12-02", 1, "R"),
    )
    assert sorted(run(analytics.rfm_scores, shipment_rows=shipments)) == [
        ("a", 1, 1, 10, 4, 1, 2),
        ("b", 1, 1, 10, 4, 1, 2),
        ("c", 10, 2, 5, 3, 5, 1),
        ("d", 30, 1, 10, 1, 1, 2),
        ("e", 30, 1, 40, 1, 1, 5),
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(run):
    revenues = ("z", 40), ("y", 40), ("x", 15), ("w", 5), ("nothing", 0), ("owed", -9)
    shipments = rows("customer_code amount", *revenues)
    assert sorted(
        run(analytics.customer_abc_classes, shipment_rows=shipments), reverse=True
    ) == [
        ("z", 1, 40, 0.4, "A"),
        ("y", 2, 40, 0.8, "A"),
        ("x", 3, 15, 0.95, "B"),
        ("w", 4, 5, 1, "C"),
    ]


def test_price_check_includes_purchases_at_order_timestamp(run):
    noon = "2026-03-01 12:00"
    shipments = rows(
        "customer_code item_code ship_date quantity amount ship_type",
        *[(1, "A", noon, 1, 2), (1, "A", noon, 3, 10), (1, "A", noon, 1, 9, "R")],
        *[
            (1, "A", "2026-03-01 12:01", 1, 7),
            (2, "A", noon, 1, 8),
            (1, "A", noon, 0, 8),
        ],
    )
    orders = rows(
        "customer_code item_code order_date open_qty open_amount",
        *[
            (1, "A", noon, 2, 8.0001),
            (1, "A", "2026-03-01 11:59", 1, 5),
            (1, "A", None, 1, 5),
        ],
    )
    result = run(
        analytics.open_line_price_check, shipment_rows=shipments, order_rows=orders
    )
    assert sorted(result) == [
        (1, "1", "A", 4.0001, 2, 3.3333, 0.6668),
        (2, "1", "A", 5, None, None, None),
    ]


def test_suppression_impact(run):
    early_ts = datetime(2025, 1, 1)
    late_ts = datetime(2026, 1, 1)
    contacts = [(code, "out@x.example") for code in (1, 1, 2, 3)] + [
        (2, "in@x.example"),
        (1, "x"),
    ]
    opt_outs = (
        (" OUT@x.example", late_ts),
        ("out@x.example", early_ts),
        ("x", late_ts),
        (None, late_ts),
    )
    impact = run(
        mailing.suppression_impact,
        contact_rows=rows("customer_code email", *contacts),
        shipment_rows=[{"customer_code": 1}],
        order_rows=rows("customer_code open_qty", (2, 1), (3, 0)),
        suppressed_emails=rows(
            "email added_at", *opt_outs, ("nobody@x.example", late_ts)
        ),
    )
    assert sorted(impact) == [
        ("nobody@x.example", 1, late_ts, True, 0, 0, 0),
        ("out@x.example", 2, early_ts, True, 3, 2, 1),
        ("x", 1, late_ts, False, 0, 0, 0),
    ]


def test_suggested_domain_requires_three_times_as_many_addresses(run):
    domain_counts = {"mail": 3, "nail": 3, "sail": 1, "mal": 1, "mails": 2, "mial": 1}
    addresses = [
        f"u{i}@{domain}.example"
        for domain, count in domain_counts.items()
        for i in range(count)
    ]
    contacts = [{"email": address} for address in addresses * 2]
    assert sorted(run(matching.email_domain_typos, contact_rows=contacts)) == [
        ("mal.example", 1, "mail.example", 3),
        ("sail.example", 1, "mail.example", 3),
    ]


def test_list_history_handles_late_and_duplicate_loads(spark, store):
    days = [datetime(2026, 1, day) for day in range(1, 7)]
    columns = "row_id customer_code customer_name received_at open_qty"
    empty_tables = dict.fromkeys(example.TABLES, [])
    first_load = {
        "contact_rows": rows(
            "customer_code email received_at", (1, "a@x.example", days[0])
        ),
        "order_rows": rows(columns, (1, 1, "Ordering", days[1], 1)),
    }
    second_load = {
        "shipment_rows": rows(
            columns,
            (9, 1, "New", days[2]),
            (8, 1, "New", days[3]),
            (7, 1, "Old", days[4]),
        ),
        "suppressed_emails": rows("email added_at", ("a@x.example", days[5])),
    }
    for load_id, load in (
        ("second", second_load),
        ("first", first_load),
        ("second", first_load),
    ):
        list_history.update_history(
            example.records(spark, **empty_tables | load), store, load_id
        )
    assert_same_rows(
        tuples(store.read(list_history.HISTORY).drop("email", "customer_code")),
        [
            (days[1], days[2], "Ordering", False, True, "changed"),
            (days[2], days[4], "New", True, True, "changed"),
            (days[4], days[5], "Old", True, True, "suppressed"),
        ],
    )
    names = [
        tuples(list_history.list_at(store, days[i]), "customer_name") for i in (0, 2, 5)
    ]
    assert names == [[], [("New",)], []]
