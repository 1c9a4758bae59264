import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clientela.jobs import batches, workbook_loads
from clientela.jobs.workbook_loads import SALES_TABLES
from clientela.layouts import SALES
from clientela.operators import uploads as intake
from clientela.operators.cleansing import parse_opt_outs
from clientela.queries import named_queries
from clientela.sources.store import Commit
from clientela.sources.tables import WORKBOOK_FILES
from clientela.sources.workbooks import decode_tables, read_xlsx_files
from tests.brute_force import Uploads
from tests.support import (
    assert_same_rows,
    make_export_file,
    make_table_df,
    run_ahead,
    settings,
    tuples,
)

QUERIES = named_queries()
QUERY_NAMES = [name for name in vars(Uploads) if not name.startswith("_")]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name, data):
        return tuples(QUERIES[name](spark, data_dirs[data]))

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.fixture(scope="module")
def expected(data_dirs):
    return {data: Uploads(data_dirs[data]) for data in ("medium", "awkward", "empty")}


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_brute_force(name, data, results, expected):
    rows = results[name, data].result()
    assert_same_rows(rows, getattr(expected[data], name)())
    assert rows or data == "empty"


def make_upload(file_id, kind, rows, batch_id=1, day=1, path="a.xlsx", header=None):
    metadata = {"file_id": file_id, "batch_id": batch_id, "kind": kind, "path": path}
    content = None if rows is None else make_export_file(kind, rows, header)
    return {**metadata, "uploaded_at": datetime(2026, 1, day), "content": content}


def sale(amount):
    return {"customer_code": 1, "ship_year": 2026, "amount": amount}


def make_complete_batch(batch_id, amount):
    return [
        make_upload(
            batch_id * 10,
            "contacts",
            [{"customer_code": 1, "email": "a@b.example"}],
            batch_id,
        ),
        make_upload(batch_id * 10 + 1, "sales", [sale(amount)], batch_id),
        make_upload(batch_id * 10 + 2, "orders", [], batch_id),
    ]


def test_only_newer_upload_replaces_lines_for_same_path(spark, store):
    def load_uploads(*uploads):
        workbook_loads.load_lines(
            make_table_df(spark, "workbook_files", uploads), store, SALES_TABLES
        )
        return sorted(tuples(store.read(SALES_TABLES.lines), "file_id", "amount"))

    initial = make_upload(1, "sales", [sale(1), sale(2)], day=5), make_upload(
        2, "sales", [sale(9)], path="b"
    )
    assert load_uploads(*initial) == [(1, 1), (1, 2), (2, 9)]
    assert load_uploads(*initial, make_upload(3, "sales", [sale(3)], day=4)) == [
        (1, 1),
        (1, 2),
        (2, 9),
    ]
    assert load_uploads(
        make_upload(4, "sales", [sale(4)], day=6, header={"amount": "EURO"})
    ) == [(2, 9)]

    quarantined = tuples(
        store.read(SALES_TABLES.quarantine), "file_id", "fault", "detail"
    )
    assert quarantined == [(4, "wrong_headers", "25")]
    findings_df = store.read(SALES_TABLES.quarantine).select(F.inline("findings"))
    assert tuples(findings_df) == [(25, "IMPORTO CONSEGNATO", "EURO")]
    assert sorted(tuples(workbook_loads.summarise_sales_by_path(store))) == [
        (1, "a.xlsx", 3, 4, 0, 0),
        (1, "b", 1, 2, 1, 9),
    ]


def test_interrupted_load_can_be_retried(spark, store, monkeypatch):
    uploads_df = make_table_df(
        spark, "workbook_files", [make_upload(1, "sales", [sale(1)])]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Commit, "finish", lambda commit: 1 / 0)
        workbook_loads.load_lines(uploads_df, store, SALES_TABLES)
    assert not store.snapshot().has(SALES_TABLES.lines)
    workbook_loads.load_lines(uploads_df, store, SALES_TABLES)
    assert store.read(SALES_TABLES.lines).count() == 1


def test_rerun_overwrites_only_reprocessed_batches(spark, store):
    def process_uploads(uploads):
        batches.process_batches(make_table_df(spark, "workbook_files", uploads), store)
        return sorted(
            tuples(store.read(batches.BATCH_TABLES["sales"]), "batch_id", "revenue")
        )

    initial = (
        make_complete_batch(1, 10)
        + make_complete_batch(2, 20)
        + make_complete_batch(3, 30)
    )
    assert process_uploads(initial) == [(1, 10), (2, 20), (3, 30)]
    assert process_uploads(
        make_complete_batch(2, 21) + make_complete_batch(3, 31)[1:2]
    ) == [(1, 10), (2, 21)]
    assert sorted(tuples(store.read(batches.BATCH_TABLES["list"]), "batch_id")) == [
        (1,),
        (2,),
    ]
    rejected_df = store.read(batches.BATCH_STATUSES).filter(
        F.col("verdict") != "accepted"
    )
    assert tuples(rejected_df, "batch_id", "missing_kinds") == [(3, "contacts, orders")]


def test_invalid_contact_files_are_quarantined(spark, store):
    contacts = [{"customer_code": 1, "email": "a@b.example"}]
    uploads = [
        make_upload(1, "contacts", contacts),
        make_upload(
            2,
            "contacts",
            contacts,
            path="b",
            header={"email": "Email", "customer_code": "C"},
        ),
        make_upload(3, "contacts", None, path="c"),
    ]
    opt_outs_df = parse_opt_outs(make_table_df(spark, "suppressed_emails", []))
    workbook_loads.load_directory(
        make_table_df(spark, "workbook_files", uploads), opt_outs_df, store
    )
    quarantine_df = store.read(workbook_loads.CONTACT_QUARANTINE)
    assert sorted(tuples(quarantine_df, "file_id", "fault", "detail")) == [
        (2, "missing_columns", "CLIENTE, EMAIL"),
        (3, "unreadable", ""),
    ]
    assert tuples(store.read(workbook_loads.DIRECTORY)) == [("1", "", 1)]
    assert tuples(store.read(workbook_loads.ADDRESSES)) == [("1", "a@b.example")]


def get_folder_verdicts(spark, root, *paths):
    for path in map(root.joinpath, paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        content = make_export_file(path.parent.name, [{"customer_code": 1}])
        path.write_bytes(b"" if path.stem == "empty" else content)
    uploads = intake.select_all_uploads(read_xlsx_files(spark, str(root)))
    verdicts_df = intake.batch_verdicts(intake.validate_uploads(uploads))
    return sorted(tuples(verdicts_df, "batch_id", "files", "verdict", "fault"))


def test_folder_scan_includes_empty_and_hidden_files(spark, tmp_path):
    valid_batch = "1/contacts/a.xlsx", "1/sales/_a.XLSX", "1/orders/.a.xlsx"
    invalid_batch = (
        "2/contacts/a.xlsx",
        "2/sales/a.xlsx",
        "2/orders/a.xlsx",
        "2/orders/empty.xlsx",
    )
    assert get_folder_verdicts(
        spark, tmp_path / "più file", *valid_batch, *invalid_batch, "1/sales/a.txt"
    ) == [
        (1, 3, "accepted", None),
        (2, 4, "faulty", "unreadable"),
    ]


def test_batch_folders_are_never_merged(spark, tmp_path):
    named_paths = (
        "jan/contacts/a.xlsx",
        "feb/sales/a.xlsx",
        "07/orders/a.xlsx",
        "old/7/orders/a.xlsx",
    )
    standard_paths = (
        "contacts/a.xlsx",
        "sales/a.xlsx",
        "orders/a.xlsx",
        "7/sales/a.xlsx",
    )
    *named, unbatched, numbered = get_folder_verdicts(
        spark, tmp_path, *named_paths, *standard_paths
    )
    assert [row[1:3] for row in named] == [(1, "missing_input")] * len(named_paths)
    assert (unbatched, numbered) == (
        (0, 3, "accepted", None),
        (7, 1, "missing_input", None),
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_joins_do_not_shuffle_workbook_content(
    spark, data_dirs, expected, monkeypatch, capsys, limit
):
    monkeypatch.setattr(intake, "BROADCAST_KEYS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        uploads = intake.select_current_uploads(
            WORKBOOK_FILES.read(spark, data_dirs["medium"])
        )
        uploads.files.explain()
        validated_ids = tuples(intake.validate_uploads(uploads), "file_id")
    assert not re.search("SortMergeJoin|ShuffledHashJoin", capsys.readouterr().out)
    assert_same_rows(
        validated_ids, [(file["file_id"],) for file in expected["medium"].current]
    )


def test_decoder_returns_one_row_per_sheet_for_validation(spark):
    rows = [sale(1), {"amount": 1e18}, sale(2)]
    files_df = make_table_df(spark, "workbook_files", [make_upload(1, "sales", rows)])
    sheets_df = decode_tables(files_df, [SALES.sheet], columns={})
    assert tuples(sheets_df, "row_index", "data_rows") == [(0, 2)]
