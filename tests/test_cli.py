from pathlib import Path

import pytest

from clientela.cli import main
from tests import example
from tests.support import backdate, make_export_file, tuples, write_tables

ROW_TABLES = {
    "contacts": "contact_rows",
    "sales": "shipment_rows",
    "orders": "order_rows",
}


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    for kind, name in ROW_TABLES.items():
        folder = tmp_path / "inbox" / "12" / kind
        folder.mkdir(parents=True)
        (folder / "export.xlsx").write_bytes(
            make_export_file(kind, example.TABLES[name])
        )
    return tmp_path / "inbox"


def test_builds_mailing_list_from_three_workbooks(run, inbox, tmp_path):
    (tmp_path / "blocked.txt").write_text("Blocked@corp.example\n")
    input_args = [f"--{kind}={inbox}/12/{kind}/export.xlsx" for kind in ROW_TABLES]
    options = "--suppressed", tmp_path / "blocked.txt", "--output", tmp_path / "out"
    exit_code, captured = run("mailing-list", *input_args, *options)
    export_dirs = dict(line.split(": ") for line in captured.splitlines())
    content = "".join(
        file.read_text() for file in sorted(Path(export_dirs["txt"]).glob("part-*"))
    )
    assert exit_code == 0 and content.split() == [
        row[0] for row in example.EXPECTED_FULL_LIST
    ]


def test_publishes_batches_from_folder(run, inbox, tmp_path):
    output_args = "--output", tmp_path / "out"
    assert run("batches", "--folder", inbox, "--year", 2026, *output_args) == (0, "")
    exit_code, captured = run("show", "batch_sales", *output_args)
    assert exit_code == 0 and "Alfa 26" in captured and " 12|" in captured

    for file in inbox.rglob("*.xlsx"):
        file.write_bytes(b"")
    assert run("switch-year", "--year", 2025, *output_args) == (0, "")
    captured = run("show", "batch_sales", *output_args)[1]
    assert "749.5" in captured and "Alfa 26" not in captured


def test_failed_run_preserves_previous_list_and_data_for_other_years(
    run, inbox, tmp_path
):
    def read_exported_emails():
        export_dir = Path(run("where", "txt", *output_args)[1].strip())
        return "".join(
            file.read_text() for file in sorted(export_dir.glob("part-*"))
        ).split()

    output_args = "--output", tmp_path / "out"
    assert run("mailing-list", "--folder", inbox, *output_args)[0] == 0
    previous_emails = read_exported_emails()
    (inbox / "12/sales/export.xlsx").write_bytes(
        make_export_file("sales", [], {"amount": " Euro"})
    )
    exit_code, captured = run("mailing-list", "--folder", inbox, *output_args)
    assert exit_code == 1 and "|IMPORTO CONSEGNATO| Euro|" in captured
    assert (
        read_exported_emails() == previous_emails
        and "gamma@gamma.example" in previous_emails
    )

    assert run("export", "--formats", "txt", "--year", 2025, *output_args)[0] == 0
    assert (
        "beta@beta.example" in read_exported_emails()
        and "gamma@gamma.example" not in read_exported_emails()
    )


def test_point_in_time_list_is_read_from_history(run, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    output_args = ("--output", tmp_path / "out")
    assert run("history", "first", "--data", data_dir, *output_args) == (0, "")
    assert "@" not in run("list-at", "2026-05-31", *output_args)[1]
    assert run("list-at", "2026-06-01", *output_args)[1].count("@") == len(
        example.EXPECTED_FULL_LIST
    )


def test_swapped_workbooks_are_rejected(run, inbox, tmp_path):
    input_args = [
        f"--{kind}={inbox}/12/{folder}"
        for kind, folder in zip(ROW_TABLES, ["contacts", "orders", "sales"])
    ]
    exit_code, captured = run("mailing-list", *input_args, "--output", tmp_path / "out")
    assert (
        exit_code == 1
        and "no_sheet" in captured
        and "no batch was accepted" in captured
    )


@pytest.mark.parametrize("command", ["publish", "batches", "mailing-list"])
def test_error_lists_missing_inputs(run, tmp_path, command):
    result = run(command, "--sales", tmp_path, "--output", tmp_path / "out")
    assert result == (1, "error: missing inputs: contacts, orders\n")


def test_exports_reuse_published_tables_and_respect_later_opt_outs(run, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    output_args = ("--output", tmp_path / "out")
    assert run("export", *output_args) == (
        1,
        "error: nothing has been published there yet\n",
    )
    tables = {**ROW_TABLES, "suppressed": "suppressed_emails"}
    input_args = [
        f"--{option}={data_dir}/{name}.parquet" for option, name in tables.items()
    ]
    assert run("publish", *input_args, *output_args) == (0, "")

    (tmp_path / "new.txt").write_text("beta@beta.example")
    assert run("opt-out", tmp_path / "new.txt", *output_args) == (0, "")
    assert "beta@" in run("show", "removals", *output_args)[1]
    assert "beta@" not in run("show", "list", *output_args)[1]

    assert run("export", "--formats", "txt", "--year", 2025, *output_args)[0] == 0
    (file,) = Path(run("where", "txt", *output_args)[1].strip()).glob("part-*")
    assert file.read_text().split() == ["acquisti@alfa.example", "info@alfa.example"]
    assert run("yearly-lists", "--year", 2026, *output_args) == (0, "")
    assert "gamma@" in run("show", "yearly_lists", *output_args)[1]


def test_loading_workbooks_of_one_kind_is_idempotent(run, inbox, tmp_path):
    output_args = "--output", tmp_path / "out"
    for _ in range(2):
        assert run("load", "orders", "--orders", inbox / "12/orders", *output_args) == (
            0,
            "",
        )
    assert run("compact", "workbook_open_lines", *output_args) == (0, "")
    assert run("show", "workbook_open_lines", *output_args)[1].count("Gamma Srl") == 1


def test_ingests_watched_folder(run, inbox, tmp_path):
    output_args = "--output", tmp_path / "out"
    (inbox / "12/sales/damaged.xlsx").write_text("made up for the test")
    assert run("watch", inbox, *output_args) == (0, "")
    assert "Orfano" in run("show", "received_sales", *output_args)[1]
    assert "unreadable" in run("show", "quarantined_files", *output_args)[1]

    late_file = inbox / "12/sales/late.xlsx"
    late_file.write_bytes(
        make_export_file("sales", [{"customer_code": 1, "customer_name": "Tardivo"}])
    )
    backdate(late_file, days=365)
    assert run("watch", inbox, *output_args) == (0, "")
    assert "Tardivo" in run("show", "received_sales", *output_args)[1]


def test_merge_is_idempotent(run, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    output_args = ("--output", tmp_path / "out")
    for _ in range(2):
        assert run(
            "merge", "sales", f"{data_dir}/shipment_rows.parquet", *output_args
        ) == (0, "")
    assert "749.5" in run("show", "yearly_sales", *output_args)[1]


def test_query_accepts_parameters(run, spark, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    result_path = str(tmp_path / "saved")
    options = "--data", data_dir, "--set", "year=2025", "--save", result_path
    assert run("query", "sales_totals", *options) == (0, "")
    assert tuples(spark.read.parquet(result_path)) == [(3, 1129.5)]


def test_stream_processes_available_data_and_stops(run, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    assert run("stream", "sales", "--data", data_dir, "--output", tmp_path / "out") == (
        0,
        "",
    )
    assert "1984.06" in run("show", "live_sales", "--output", tmp_path / "out")[1]
    assert run("unused", "--output", tmp_path / "out") == (0, "")
