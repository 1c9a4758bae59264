"""The exported files, byte for byte. The strange names are made up for the tests."""

import re
import zipfile
from pathlib import Path
from xml.dom import minidom

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark import TaskContext

from clientela.jobs import lists
from clientela.operators.reports import LIST_HEADINGS
from clientela.sources import exports
from clientela.sources.task_files import TaskFolder, resolve_task_folder
from tests import example
from tests.support import settings, tuples

HEADER = "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(LIST_HEADINGS) + "\r\n"
EDGE_CASE_STRINGS = [
    "",
    "007",
    "=1+1",
    "#x",
    "a\\b",
    'a\\"b',
    '"',
    "a,b",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "a\tb",
]
EDGE_CASE_STRINGS += [
    "<&>",
    "_x0041_",
    "_x0041\x01",
    "a\x00b",
    "🔧",
    "null",
    "x" * 40000,
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def files(folder):
    return sorted(Path(folder).glob("part-*"))


def texts(folder):
    return [file.read_bytes().decode() for file in files(folder)]


def read_single_sheet(file):
    """Return the sheet name and rows of a single-sheet workbook by parsing its XML directly."""
    with zipfile.ZipFile(file) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].getElementsByTagName("sheet")
    rows = [
        [
            "".join(node.data for node in text.childNodes)
            for text in row.getElementsByTagName("t")
        ]
        for row in parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row")
    ]
    return sheet.getAttribute("name"), rows


def make_edge_case_df(spark):
    return spark.createDataFrame(
        pa.table({"a": EDGE_CASE_STRINGS, "b": EDGE_CASE_STRINGS})
    ).coalesce(1)


def test_all_formats_preserve_row_order_across_part_files(spark, store):
    with settings(spark, NO_COALESCE_CONF):
        folders = lists.export_mailing_list(example.records(spark), store)
    assert all(len(files(folder)) > 1 for folder in folders.values())

    assert all(text.startswith(HEADER) for text in texts(folders["csv"]))
    assert "".join(text.removeprefix(HEADER) for text in texts(folders["csv"])) == (
        "acquisti@alfa.example,101,Alfa Srl,Sì,Sì\r\n"
        "beta@beta.example,102,Beta Sas,Sì,No\r\n"
        "gamma@gamma.example,103,Gamma Srl,No,Sì\r\n"
        "info@alfa.example,101,Alfa Srl,Sì,Sì\r\n"
        'info@alfa.example,106,"Zeta, Figli",Sì,No\r\n'
    )
    assert "".join(texts(folders["txt"])) == "".join(
        f"{row[0]}\n" for row in example.EXPECTED_FULL_LIST
    )

    sheets = [read_single_sheet(file) for file in files(folders["xlsx"])]
    assert all(name == "MailList" and rows[0] == LIST_HEADINGS for name, rows in sheets)
    xlsx_rows = [tuple(row[:3]) for _, rows in sheets for row in rows[1:]]
    assert xlsx_rows == [row[:3] for row in example.EXPECTED_FULL_LIST]


def test_rerun_with_empty_list_leaves_only_headers(spark, store):
    lists.export_mailing_list(example.records(spark), store)
    lists.export_mailing_list(example.records(spark), store, year=1999)
    folders = {
        name: store.snapshot().folder(table) for name, table in lists.EXPORTS.items()
    }
    assert texts(folders["csv"]) == [HEADER]
    assert texts(folders["txt"]) == [""]
    assert [read_single_sheet(file)[1] for file in files(folders["xlsx"])] == [
        [LIST_HEADINGS]
    ]


def test_csv_uses_minimal_quoting(spark, tmp_path):
    def quote_if_needed(text):
        return (
            '"' + text.replace('"', '""') + '"' if re.search('[",\r\n]', text) else text
        )

    def normalize_newlines(text):
        return re.sub("\r\n?", "\n", text)

    folder = str(tmp_path / "csv")
    exports.write_csv(make_edge_case_df(spark), folder, ["a", "b"])
    body = "".join(
        f"{quote_if_needed(text)},{quote_if_needed(text)}\r\n"
        for text in EDGE_CASE_STRINGS
    )
    assert [normalize_newlines(text[1:]) for text in texts(folder)] == [
        normalize_newlines(f"a,b\r\n{body}")
    ]
    actual = tuples(exports.read_csv(spark, folder, ["a", "b"]))
    assert actual == [
        (normalize_newlines(text), normalize_newlines(text))
        for text in EDGE_CASE_STRINGS
    ]


def test_xlsx_preserves_characters_and_splits_files_at_row_limit(spark, tmp_path):
    folder = str(tmp_path / "più file")
    exports.write_xlsx(
        make_edge_case_df(spark), folder, ["a", "b"], "S", rows_per_file=8
    )
    assert [len(read_single_sheet(file)[1]) for file in files(folder)] == [
        9,
        9,
        len(EDGE_CASE_STRINGS) - 15,
    ]
    actual = tuples(exports.read_xlsx(spark, folder, ["a", "b"]))
    assert sorted(actual) == sorted(zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS))


def test_task_retry_does_not_duplicate_workbooks(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("stands in for a lost executor")

    df = spark.range(0, 60_000, 1, 2).selectExpr("string(id) AS a")
    folder = str(tmp_path / "xlsx")
    exports.write_xlsx(
        df.mapInArrow(fail_first_attempt, df.schema), folder, ["a"], "S", 5000
    )
    assert len(files(folder)) == 12
    assert sorted(tuples(exports.read_xlsx(spark, folder, ["a"]))) == sorted(tuples(df))


def test_task_folder_uses_hadoop_s3a_config(monkeypatch):
    monkeypatch.setattr(pyarrow.fs, "S3FileSystem", dict)
    # The endpoint and access key are dummy values.
    hadoop_conf = {"fs.s3a.endpoint": "store.example", "fs.s3a.access.key": "made-up"}
    options, path = TaskFolder("s3a://bucket/a%20list", hadoop_conf).connect()
    assert (options["endpoint_override"], options["access_key"]) == (
        "store.example",
        "made-up",
    )
    assert path == "bucket/a list"


def test_unreachable_task_folder_fails_fast(spark, tmp_path, monkeypatch):
    def raise_missing_library():
        raise OSError("no such library")

    monkeypatch.setattr(pyarrow.fs, "LocalFileSystem", raise_missing_library)
    with pytest.raises(ValueError, match="cannot reach"):
        resolve_task_folder(spark, str(tmp_path))
