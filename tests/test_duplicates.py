"""Merging customers. The firms and their addresses are made up for the test."""

import random
from itertools import combinations

import pytest

from clientela.operators.duplicates import build_master_records
from clientela.queries import matching, sql
from tests import example
from tests.staged import run_and_measure_staging
from tests.support import connect_duckdb

COMPANIES = [
    (1, "Officine Brambilla S.r.l.", None),
    (2, "OFFICINE BRAMBILLA SRL", None),
    (3, "Officine Brambila Snc", "posta@brambilla.example"),
    (4, None, "posta@brambilla.example"),
    (10, "Ferri", "ferri@posta.example"),
    (11, "Ferro", "ferri@posta.example"),
    (20, "Trasporti Valtellina Nord", None),
    (21, "Trasporti Valtellina Sud", None),
    (30, "Imballaggi Monferrato Est", None),
    (31, "Imballaggi Monferrato", None),
    (40, "Condominio Aurora 1", None),
    (41, "Condominio Aurora 2", None),
    (50, "Panificio Sole", "socio@posta.example"),
    (51, "Autorimessa Luna", "socio@posta.example"),
    (52, None, "socio@posta.example"),
    *((60 + i, None, "studio@contabile.example") for i in range(6)),
    *((70 + i, "Cliente generico al banco", None) for i in range(6)),
    *((100 + i, "Cartiera Ligure", "info@cartiera.example") for i in range(5)),
    *((1000 + i, "Supermercati Uniti", "sede@uniti.example") for i in range(500)),
    *(
        (200 + i, f"Bar {letter}io", "ufficio@fisco.example")
        for i, letter in enumerate("MPRTZ")
    ),
    (205, None, "ufficio@fisco.example"),
    *((300 + i, "Rossi Mario", None) for i in range(5)),
]
EXPECTED_GROUPS = [
    [1, 2, 3, 4],
    [10, 11],
    [30, 31],
    [*range(100, 105)],
    [303, 304],
    [*range(1000, 1500)],
]


def merge(spark, companies, purchases):
    contacts = [
        dict(zip(("customer_code", "customer_name", "email"), company))
        for company in companies
    ]
    shipments = [
        dict(zip(("customer_code", "item_code", "amount"), row)) for row in purchases
    ]
    records = example.records(
        spark, contact_rows=contacts, shipment_rows=shipments, order_rows=[]
    )
    masters_df = build_master_records(records.contacts, records.sales, records.orders)
    return {int(row.customer_code): row for row in masters_df.collect()}


def get_duplicate_groups(masters):
    groups = {}
    for code, row in masters.items():
        groups.setdefault(row.master_code, set()).add(code)
    return sorted(sorted(group) for group in groups.values() if len(group) > 1)


PURCHASES = [
    *((code, None, 10) for code in (1, 2, 2, 99)),
    *((code, item) for code in (30, 31, 50, 51, 303, 304) for item in "ABC"),
    *((300, item) for item in "UVWXYZ"),
]


@pytest.fixture(scope="module")
def masters(spark):
    return merge(spark, COMPANIES, PURCHASES)


def test_merges_only_with_sufficient_evidence(masters):
    assert get_duplicate_groups(masters) == EXPECTED_GROUPS


def test_renumbering_customer_codes_preserves_groups(spark):
    new_codes = random.Random(2).sample(range(2000), 2000)
    companies, purchases = (
        [(new_codes[code], *rest) for code, *rest in rows]
        for rows in (COMPANIES, PURCHASES)
    )
    expected = sorted(
        sorted(new_codes[code] for code in group) for group in EXPECTED_GROUPS
    )
    assert get_duplicate_groups(merge(spark, companies, purchases)) == expected


def test_precision_and_recall_on_synthetic_duplicates(spark, record_property):
    rng = random.Random(8)
    companies = []
    purchases = []
    true_pairs = set()
    names = [
        "".join(rng.choices("abcdefgilmnoprstuvz", k=rng.randint(6, 16)))
        for _ in range(5000)
    ]
    for company_id in range(400):
        name, items = rng.choice(names), rng.sample(range(300), 8)
        codes = range(
            len(companies), len(companies) + rng.choice([1, 1, 1, 2, 2, 3, 8])
        )
        true_pairs.update(combinations(codes, 2))
        for code in codes:
            name_variant = rng.choice(
                [name, name, f"{name.upper()} S.r.l.", name[:3] + name[4:]]
            )
            email = rng.choice(
                [f"posta@{company_id}.example"] * 2 + ["studio@contabile.example", None]
            )
            companies.append((code, name_variant, email))
            purchases += [
                (code, item + 1) for item in rng.sample(items, rng.randint(0, 8))
            ]
    groups = get_duplicate_groups(merge(spark, companies, purchases))
    predicted_pairs = {pair for group in groups for pair in combinations(group, 2)}
    precision, recall = (
        len(predicted_pairs & true_pairs) / len(pairs)
        for pairs in (predicted_pairs, true_pairs)
    )
    record_property("precision and recall", (precision, recall))
    assert precision > 0.95 and recall > 0.6


def test_staging_size_is_bounded_for_purchases_of_unrelated_companies(spark):
    num_companies, num_purchases = 1000, 100_000
    sales_df = spark.range(num_purchases).selectExpr(
        "id AS row_id",
        f"string(id % {num_companies}) AS customer_code",
        f"left(md5(string(id % {num_companies} % {num_companies - 1})), 12) AS customer_name",
        f"string(id div {num_companies}) AS item_code",
        "'' AS email",
        "false AS is_return",
        "1 AS net_amount",
        "1 AS open_amount",
    )
    empty_df = sales_df.limit(0)
    rows, staged_bytes = run_and_measure_staging(
        spark, lambda: build_master_records(empty_df, sales_df, empty_df)
    )
    assert len(rows) == num_companies
    assert get_duplicate_groups({int(row.customer_code): row for row in rows}) == [
        [0, num_companies - 1]
    ]
    assert staged_bytes < 20 * num_purchases


def test_emails_of_unrelated_companies_are_staged_only_once(spark):
    num_companies, num_emails = 1000, 50_000
    contacts_df = spark.range(num_emails).selectExpr(
        "id AS row_id",
        f"string(id % {num_companies}) AS customer_code",
        f"if(id % {num_companies} = 0, '', left(md5(string(id % {num_companies})), 12)) AS customer_name",
        "'' AS item_code",
        "concat(md5(string(greatest(id, 1))), '@x.example') AS email",
        "false AS is_return",
        "1 AS net_amount",
        "1 AS open_amount",
    )
    empty_df = contacts_df.limit(0)
    rows, staged_bytes = run_and_measure_staging(
        spark, lambda: build_master_records(contacts_df, empty_df, empty_df)
    )
    assert len(rows) == num_companies
    assert get_duplicate_groups({int(row.customer_code): row for row in rows}) == [
        [0, 1]
    ]
    assert staged_bytes < 70 * num_emails


def test_matches_single_typo_across_name_lengths(spark):
    rng, names = random.Random(4), []
    for length in (*range(11, 25), 300):
        for typo in ("", "x", "xq"):
            base_name = "".join(rng.choices("abcdefgilmnoprstuvz", k=length - 1))
            names += [
                f"{base_name[:5]}q{base_name[5:]}",
                f"{base_name[:5]}{typo}{base_name[5:]}",
            ]
    companies = [(code, name, None) for code, name in enumerate(names)]
    expected = [[code, code + 1] for code in range(0, len(names), 2)]
    assert get_duplicate_groups(merge(spark, companies, [])) == expected


def test_most_active_customer_becomes_master_record(masters):
    record = masters[4]
    assert (record.master_code, record.master_name) == ("2", "OFFICINE BRAMBILLA SRL")
    assert (record.merged_codes, record.master_revenue) == (4, 30)
    assert (masters[99].master_code, masters[99].merged_codes) == ("99", 1)


def test_merged_records_include_match_evidence(masters):
    assert {code: masters[code].evidence for code in (2, 4, 11, 31, 20)} == {
        2: "same_name",
        4: "missing_name, shared_mailbox",
        11: "similar_name, shared_mailbox",
        31: "similar_name, same_habits",
        20: "",
    }


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_merge_preserves_all_customers_and_total_revenue(spark, data_dirs, data):
    rows = matching.merge_duplicate_customers(spark, data_dirs[data]).collect()
    overview_sql = f"SELECT customer_code, revenue FROM ({sql.build_statement('customer_overview')})"
    revenue_by_customer = dict(
        connect_duckdb(data_dirs[data]).sql(overview_sql).fetchall()
    )
    assert sorted(row.customer_code for row in rows) == sorted(revenue_by_customer)
    master_revenues = [
        row.master_revenue for row in rows if row.customer_code == row.master_code
    ]
    assert sum(master_revenues) == pytest.approx(sum(revenue_by_customer.values()))
