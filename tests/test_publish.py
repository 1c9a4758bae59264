from dataclasses import replace
from pathlib import Path

import pytest

from clientela.jobs import publish
from clientela.jobs.publish import InputError, InputPaths
from tests import example
from tests.support import assert_same_rows, make_table_df, tuples, write_tables


@pytest.fixture
def inputs(tmp_path):
    folder = write_tables(tmp_path, **example.TABLES)
    return InputPaths(*(f"{folder}/{name}.parquet" for name in example.TABLES))


@pytest.mark.parametrize("year", [None, 2025, 2026])
def test_results_match_expected_rows_in_order(spark, year):
    results = publish.build_results(example.records(spark), year)
    assert tuples(results["years"]) == [(2026,), (2025,)]
    assert tuples(results["sales"]) == example.EXPECTED_SALES[year]
    assert tuples(results["backlog"]) == example.EXPECTED_BACKLOG[year]
    assert tuples(results["list"]) == example.EXPECTED_LISTS[year]


def test_no_emails_are_suppressed_without_suppression_list(spark, inputs):
    records = publish.read_inputs(spark, replace(inputs, suppressed=None))
    assert ("blocked@corp.example",) in tuples(
        publish.build_results(records, None)["list"], "email"
    )


def test_switch_year_reuses_sales_lines_and_failed_publish_keeps_results(
    store, inputs, monkeypatch
):
    publish.publish_activity(inputs, store)
    assert dict(tuples(store.read(publish.RUN_COUNTS))) == {
        "directory": 7,
        "sales_lines": 8,
        "open_lines": 6,
        "sales_customers": 5,
        "backlog_customers": 2,
        "list_rows": 5,
    }

    files_before = store.read(publish.SALES_LINES).inputFiles()
    publish.switch_year(store, 2025)
    assert sorted(store.read(publish.SALES_LINES).inputFiles()) == sorted(files_before)

    # The counts are written last, so this run fails with all four results already written.
    monkeypatch.setattr(publish, "stage_counts", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish.publish_activity(inputs, store, 2026)
    assert_same_rows(
        tuples(store.read(publish.RESULT_TABLES["sales"])), example.EXPECTED_SALES[2025]
    )
    assert_same_rows(
        tuples(store.read(publish.RESULT_TABLES["list"])), example.EXPECTED_LISTS[2025]
    )


def test_all_missing_inputs_are_reported_before_any_write(store, inputs):
    with pytest.raises(InputError, match="missing inputs: orders, sales$"):
        publish.publish_activity(
            replace(inputs, sales=None, orders=f"{inputs.orders}.gone"), store
        )
    assert not Path(store.location).exists()


def test_sales_schema_is_validated_before_orders_schema(store, inputs):
    swapped_inputs = replace(inputs, sales=inputs.orders, orders=inputs.sales)
    missing_columns = "ship_year, ship_type, ship_date, quantity, amount"
    with pytest.raises(
        InputError, match=f"^sales: missing columns: {missing_columns}$"
    ):
        publish.publish_activity(swapped_inputs, store)


def test_write_sales_lines_partitions_by_year_keeps_decimals_and_overwrites(
    spark, store
):
    rows = example.TABLES["shipment_rows"]
    publish.write_sales_lines(make_table_df(spark, "shipment_rows", rows), store)
    folder = Path(store.snapshot().folder(publish.SALES_LINES))
    assert {"year=2025", "year=2026"} < {child.name for child in folder.iterdir()}
    assert dict(store.read(publish.SALES_LINES).dtypes)["amount"] == "decimal(24,6)"

    publish.write_sales_lines(make_table_df(spark, "shipment_rows", rows[:1]), store)
    assert tuples(store.read(publish.SALES_LINES), "row_id", "year") == [(1, 2025)]


def test_quarantined_rows_are_unchanged(spark, store):
    shipments_df = make_table_df(
        spark, "shipment_rows", example.TABLES["shipment_rows"]
    )
    publish.quarantine_bad_rows(
        shipments_df, make_table_df(spark, "order_rows", []), store
    )
    invalid_df = shipments_df.filter("row_id IN (4, 5, 8, 9)")
    assert_same_rows(
        tuples(store.read(publish.BAD_ROWS), *shipments_df.columns), tuples(invalid_df)
    )
