"""Streams give the batch result however their input is cut up, also across a crash."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from clientela.queries import sql, updates
from clientela.sources.store import Store
from clientela.sources.tables import ORDER_ROWS
from clientela.streaming.summaries import LIVE_BACKLOG, stream_backlog
from tests import awkward
from tests.brute_force import Uploads
from tests.support import add_file, assert_same_rows, connect_duckdb, tuples

ROW_STREAMS = [
    updates.stream_sales_by_customer,
    updates.stream_backlog_by_customer,
    updates.stream_daily_revenue,
    updates.stream_mailing_list,
]
STREAMS = [*ROW_STREAMS, updates.stream_workbook_intake]
NUM_PARTS = 4


class Crash(Exception):
    """Stands in for the loss of the application."""


def make_failing_commit(after_commit):
    """A replacement for ``Store.commit`` that dies just before or just after it takes effect."""
    commit = Store.commit

    class CrashingCommit:
        def __init__(self, store):
            self.inner = commit(store)

        def __enter__(self):
            return self.inner.__enter__()

        def __exit__(self, *failure):
            if after_commit:
                self.inner.__exit__(*failure)
            raise Crash

    return lambda store: CrashingCommit(store)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Each stream's result after four shuffled deliveries, with crashes in the middle two.

    Each delivery is dated a year before the last, as files can be that are moved in.
    """
    data = tmp_path_factory.mktemp("arrivals")
    output = tmp_path_factory.mktemp("live")
    tables = awkward.tables()
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    def catch_up(query):
        return query(spark, str(data), str(output / query.__name__))

    def crash(query):
        with pytest.raises(StreamingQueryException, match="Crash"):
            catch_up(query)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        for part in range(NUM_PARTS):
            for name, rows in tables.items():
                add_file(data, name, rows[part::NUM_PARTS], days_old=365 * part)
            if part in (1, 2):
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(
                        Store, "commit", make_failing_commit(after_commit=part == 2)
                    )
                    list(pool.map(crash, STREAMS))
            results = list(pool.map(catch_up, STREAMS))
    return dict(zip(STREAMS, map(tuples, results)))


@pytest.mark.parametrize("query", ROW_STREAMS)
def test_row_stream_equals_one_computation_over_all_rows(query, outcomes, data_dirs):
    expected = connect_duckdb(data_dirs["awkward"]).sql(
        sql.build_statement(query.__name__)
    )
    assert_same_rows(outcomes[query], expected.fetchall())


def test_workbook_intake_equals_one_computation_over_all_files(outcomes, data_dirs):
    expected = Uploads(data_dirs["awkward"]).stream_workbook_intake()
    assert_same_rows(outcomes[updates.stream_workbook_intake], expected)


def test_the_live_list_inserts_updates_and_deletes(spark, tmp_path):
    def after(**arrivals):
        for name, rows in arrivals.items():
            add_file(tmp_path, name, rows)
        live = updates.stream_mailing_list(spark, str(tmp_path), str(tmp_path / "live"))
        return sorted(
            tuples(live, "email", "customer_name", "has_sales", "has_open_orders")
        )

    one = {"customer_code": 1}
    contacts = [{**one, "email": "a@x.example"}, {**one, "email": "b@x.example"}]
    assert (
        after(
            contact_rows=contacts, shipment_rows=[], order_rows=[], suppressed_emails=[]
        )
        == []
    )
    assert after(order_rows=[{**one, "customer_name": "Ordering", "open_qty": 1}]) == [
        ("a@x.example", "Ordering", False, True),
        ("b@x.example", "Ordering", False, True),
    ]
    assert after(
        shipment_rows=[{**one, "customer_name": "Buying"}],
        suppressed_emails=[{"email": "A@x.example"}],
    ) == [("b@x.example", "Buying", True, True)]


def test_a_running_stream_counts_an_order_once_across_batches(spark, store, tmp_path):
    def line(row_id, order_no, item):
        order = {"customer_code": 1, "order_no": order_no}
        return {**order, "row_id": row_id, "item_code": item, "open_amount": 10}

    add_file(tmp_path, "order_rows", [line(5, 7, "C"), line(6, 7, "D")])
    query = stream_backlog(
        ORDER_ROWS.stream(spark, str(tmp_path)), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        add_file(tmp_path, "order_rows", [line(1, 7, "A"), line(2, 8, "B")])
        query.processAllAvailable()
    finally:
        query.stop()
    summary = tuples(store.read(LIVE_BACKLOG), "open_orders", "backlog", "item_preview")
    assert summary == [(2, 40, "A · B · C …")]
