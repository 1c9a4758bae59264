"""Extending the list history load by load. All names and addresses are made up for the tests."""

from collections import Counter
from datetime import datetime

from clientela.jobs import list_history
from clientela.jobs.list_history import ADDRESSES, HISTORY, OPT_OUTS, CUSTOMER_STATES
from clientela.queries import sql
from clientela.sources.store import Snapshot
from tests import example
from tests.support import assert_same_rows, connect_duckdb, tuples, write_tables

EMPTY_TABLES = dict.fromkeys(example.TABLES, [])


def row(row_id, code, name, day, email=None):
    fields = {
        "row_id": row_id,
        "customer_code": code,
        "customer_name": name,
        "email": email,
    }
    return {**fields, "received_at": datetime(2026, 1, day), "open_qty": 1}


def opt_out(email, day):
    return {"email": email, "added_at": datetime(2026, 1, day)}


FIRST_BATCH = {
    "contact_rows": [
        row(1, 1, None, 5, "one@x.example"),
        row(2, 2, "Two", 5, "shared@x.example"),
        row(3, 3, "", 5, "shared@x.example"),
        row(4, None, "Nobody", 5, "nobody@x.example"),
        row(5, 4, None, 5, "four@x.example"),
    ],
    "shipment_rows": [
        *[row(30, 1, "A", 6)] * 2,
        row(20, 1, "B", 7),
        row(10, 1, "A", 8),
        row(40, 1, "Never first", 9),
        row(41, 2, None, 6),
        row(42, 4, None, 6),
    ],
    "order_rows": [row(2, 3, "Second", 6), row(1, 3, "First", 6)],
    "suppressed_emails": [opt_out("one@x.example", 20), opt_out(None, 1)],
}
SECOND_BATCH = {
    "contact_rows": [row(6, 1, None, 1, "one@x.example"), row(7, 4, "Four", 9, None)],
    "shipment_rows": [],
    "order_rows": [row(3, 1, "Ordering", 2)],
    "suppressed_emails": [
        opt_out("one@x.example", 15),
        *[opt_out("shared@x.example", 12)] * 2,
    ],
}


def test_merges_edge_case_and_late_arriving_rows_with_single_state_read(
    spark, store, tmp_path, monkeypatch
):
    def apply_batch(load_id, batch):
        list_history.update_history(example.records(spark, **batch), store, load_id)

    def list_data_files():
        return [
            set(store.read(t).inputFiles())
            for t in (HISTORY, CUSTOMER_STATES, ADDRESSES, OPT_OUTS)
        ]

    def track_read(snapshot, table, *args, original_read=Snapshot.read):
        tables_read.append(table)
        return original_read(snapshot, table, *args)

    tables_read = []
    monkeypatch.setattr(Snapshot, "read", track_read)
    apply_batch("first", FIRST_BATCH)
    tables_read.clear()
    apply_batch("second", SECOND_BATCH)
    assert Counter(tables_read) == {CUSTOMER_STATES: 1, ADDRESSES: 3, OPT_OUTS: 2}

    combined_dir = write_tables(
        tmp_path,
        **{name: FIRST_BATCH[name] + SECOND_BATCH[name] for name in FIRST_BATCH}
    )
    expected = (
        connect_duckdb(combined_dir)
        .sql(sql.build_statement("mailing_list_history"))
        .fetchall()
    )
    assert_same_rows(tuples(store.read(HISTORY)), expected)

    files_before = list_data_files()
    apply_batch("the first under another name", FIRST_BATCH)
    assert list_data_files() == files_before


def test_redundant_observations_are_pruned_before_merge(spark):
    lines = [row(100, 1, None, 1), *(row(day, 1, "Usual", day) for day in range(2, 28))]
    lines += [
        row(1, 1, "Late", 28),
        *(row(200 + day, 2, None, day) for day in range(3, 28)),
    ]
    records = example.records(spark, **EMPTY_TABLES | {"shipment_rows": lines})
    pruned_df = list_history._prune_observations(
        list_history._extract_observations(records).coalesce(1)
    )
    customer_days = sorted(
        (code, since.day) for code, since in tuples(pruned_df, "customer_code", "since")
    )
    assert customer_days == [("1", 1), ("1", 2), ("1", 28), ("2", 3)]
