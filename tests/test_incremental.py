from datetime import datetime

import pytest

from clientela.jobs import incremental, lists, publish
from clientela.operators.cleansing import parse_opt_outs
from clientela.sources.store import Commit
from tests import example
from tests.support import assert_same_rows, make_table_df, tuples


def test_sales_merge_is_idempotent_and_atomic(spark, store, monkeypatch):
    def merge(load_id, row_id, name, amount):
        row = {"row_id": row_id, "customer_name": name, "amount": amount}
        shipments_df = make_table_df(
            spark, "shipment_rows", [{**row, "customer_code": 1, "ship_year": 2024}]
        )
        incremental.merge_sales_load(shipments_df, store, load_id)

    def read_summary():
        summary_df = store.read(incremental.YEARLY_SALES)
        return tuples(summary_df, "customer_name", "line_count", "revenue")

    merge("first", 20, "Later row", 5)
    merge("first", 20, "Later row", 5)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Commit, "mark_applied", lambda *args: 1 / 0)
        merge("second", 10, "Earlier row", 7)
    assert read_summary() == [("Later row", 1, 5)]
    merge("second", 10, "Earlier row", 7)
    merge("first", 20, "Later row", 5)
    assert read_summary() == [("Earlier row", 2, 12)]


def test_later_load_with_invalid_email_can_update_customer_name(spark, store):
    def merge(load_id, row_id, name, email, year):
        row = {
            "row_id": row_id,
            "customer_code": 1,
            "customer_name": name,
            "email": email,
        }
        contacts_df = make_table_df(
            spark, "contact_rows", [{**row, "received_at": datetime(year, 1, 1)}]
        )
        incremental.merge_contact_load(contacts_df, store, load_id)

    merge("a", 5, "Old", "a@b.example", 2024)
    merge("b", 6, None, " A@B.example", 2025)
    merge("c", 1, "First", "no address", 2026)
    merge("b", 6, None, " A@B.example", 2025)
    assert tuples(incremental.read_address_book(store)) == [
        ("1", "a@b.example", "First", 2, datetime(2024, 1, 1), datetime(2025, 1, 1))
    ]


def test_apply_opt_outs_is_idempotent(spark, store):
    opt_outs = [
        {"email": " INFO@alfa.example", "added_at": datetime(2026, m, 1)}
        for m in (3, 2)
    ]
    lists.publish_list(example.records(spark), store)
    for _ in range(2):
        lists.apply_opt_outs(
            parse_opt_outs(make_table_df(spark, "suppressed_emails", opt_outs)), store
        )
        assert_same_rows(
            tuples(store.read(publish.MAILING_LIST)), example.EXPECTED_FULL_LIST[:3]
        )
        removals = tuples(store.read(lists.REMOVALS), "customer_code", "removed_at")
        assert sorted(removals) == [
            ("101", datetime(2026, 2, 1)),
            ("106", datetime(2026, 2, 1)),
        ]


def test_yearly_refresh_overwrites_only_target_partition(spark, store):
    def read_yearly_list(year):
        return tuples(
            store.read(lists.YEARLY_LISTS).filter(f"year = {year}").drop("year")
        )

    def list_2026_files():
        return {
            file
            for file in store.read(lists.YEARLY_LISTS).inputFiles()
            if "year=2026" in file
        }

    lists.publish_yearly_lists(example.records(spark), store)
    files_before = list_2026_files()
    lists.refresh_yearly_list(example.records(spark, contact_rows=[]), store, 2025)
    assert read_yearly_list(2025) == []
    lists.refresh_yearly_list(example.records(spark), store, 2025)
    assert_same_rows(read_yearly_list(2025), example.EXPECTED_LISTS[2025])
    assert_same_rows(read_yearly_list(2026), example.EXPECTED_LISTS[2026])
    assert files_before and list_2026_files() == files_before
