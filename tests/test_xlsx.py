"""Decoding workbooks. The damaged files are made up for the tests."""

import sys
from datetime import datetime
from xml.sax.saxutils import quoteattr

import pytest

from clientela.jobs import workbook_loads
from clientela.layouts import SALES
from clientela.operators.uploads import select_all_uploads, validate_uploads
from clientela.sources import workbooks, xlsx
from tests.support import make_table_df, sheet, tuples, workbook

UNIX_EPOCH = datetime(1970, 1, 1)


def values(content):
    """Return the first sheet's non-blank cell values, keyed by (row, column)."""
    return {
        (row, column): next(value for value in cell if value is not None)
        for row, cells in xlsx.Workbook(content).rows(0)
        for column, cell in enumerate(cells)
        if cell != xlsx.BLANK_CELL
    }


def to_epoch_micros(*datetime_args):
    return (datetime(*datetime_args) - UNIX_EPOCH) // datetime.resolution


def test_decodes_all_cell_types():
    shared_strings = """<si><t> plain </t></si><si><t/></si>
        <si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"""
    rows_xml = """<row r="2">
        <c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>
        <c r="E2" t="str"><f>A1</f><v>a_x000D__x005F_x0041_</v></c><c r="F2"><f>1+1</f><v>2</v></c>
        <c r="G2" t="e"><v>#N/A</v></c><c r="H2" s="1"/><c r="I2"><f>A1</f></c>
        <c r="J2" t="d"><v>2026-04-30T12:00:00</v></c><c r="AB2" t="b"><v>0</v></c></row>
        <row><c t="inlineStr"><is><r><t>_xD83D__xDD27_</t></r></is></c></row><row r="9"/>"""
    assert values(workbook({"S": rows_xml}, shared_strings)) == {
        (1, 0): " plain ",
        (1, 1): "",
        (1, 2): "rich",
        (1, 4): "a\r_x0041_",
        (1, 5): 2.0,
        (1, 9): to_epoch_micros(2026, 4, 30, 12),
        (1, 27): False,
        (2, 0): "🔧",
    }


def test_handles_empty_duplicate_and_out_of_order_cells():
    rows_xml = """<row><c r="C1"><v>3</v></c><c r="A1"><v>1</v></c><c r="C1"><v>4</v></c><c r="A1"/>
        <c r="D1" t="s"><v/></c><c t="n"><v/></c><c t="str"/><c t="str"><v/></c>
        <c t="inlineStr"><v>5</v></c><c t="unknown"><v>6</v></c><c t="s"/></row>"""
    assert values(workbook({"S": rows_xml})) == {
        (0, 0): 1.0,
        (0, 2): 4.0,
        (0, 6): "",
        (0, 8): 6.0,
    }


def test_reads_shared_strings_and_numbers_without_per_cell_python_calls():
    row_xml = "<row>" + '<c t="s"><v>0</v></c><c><v>1.5</v></c>' * 20 + "</row>"
    reader = xlsx.Workbook(workbook({"S": row_xml * 100}, "<si><t>text</t></si>"))
    events, original_profiler = [], sys.getprofile()
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        cell_count = sum(len(cells) for _, cells in reader.rows(0))
    finally:
        sys.setprofile(original_profiler)
    assert cell_count == 4000 and events.count("call") < cell_count / 2


@pytest.mark.parametrize(
    ("code", "is_date"),
    [
        ("dd/mm/yyyy", True),
        ("[$-410]D MMMM YYYY;@", True),
        ("[h]", True),
        ("General", False),
        ('0.00" days"', False),
        ("[Red]0.00;[Magenta]0", False),
        (r"0\ \m", False),
        ("0.00E+00", False),
    ],
)
def test_only_date_formatted_numbers_decode_as_dates(code, is_date):
    styles = f"""<numFmts><numFmt numFmtId="164" formatCode={quoteattr(code)}/></numFmts>
        <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="164"/></cellXfs>"""
    actual = values(workbook({"S": [[46142.5]]}, styles=styles))
    assert actual == {(0, 0): to_epoch_micros(2026, 4, 30, 12) if is_date else 46142.5}


@pytest.mark.parametrize(
    ("serial", "is_1904", "expected"),
    [
        (46142.4264, False, to_epoch_micros(2026, 4, 30, 10, 14, 0, 960000)),
        (46142.999999999, False, to_epoch_micros(2026, 5, 1)),
        (1, False, to_epoch_micros(1900, 1, 1)),
        (61, False, to_epoch_micros(1900, 3, 1)),
        (0, True, to_epoch_micros(1904, 1, 1)),
        (20261217, False, 20261217),
    ],
)
def test_supports_1900_and_1904_date_systems(serial, is_1904, expected):
    content = workbook(
        {"S": f'<row><c s="1"><v>{serial}</v></c></row>'}, is_1904=is_1904
    )
    assert values(content) == {(0, 0): expected}


def test_corrupt_files_are_reported_and_yield_no_cells(spark, store):
    valid_content = workbook({"S": [["kept"]]})
    contents = [
        valid_content,
        None,
        b"",
        b"a,b,c",
        valid_content[:-30],
        workbook({"S": "<row><c><v>1</v></c></row><row>"}),
        workbook({"S": '<row><c><v>1</v></c></row><row><c t="s"><v>5</v></c></row>'}),
        workbook({"S": '<row r="99999999999"><c r="ZZZZZZZ1"><v>1</v></c></row>'}),
    ]
    files_df = make_table_df(
        spark, "workbook_files", [{"content": content} for content in contents]
    )
    workbook_loads.load_sheets(files_df, store)
    assert tuples(workbook_loads.read_stored_cells(store), "file_id", "cell_text") == [
        (1, "kept")
    ]
    unreadable_ids = tuples(store.read(workbook_loads.UNREADABLE_FILES), "file_id")
    assert sorted(unreadable_ids) == [
        (file_id,) for file_id in range(2, len(contents) + 1)
    ]


def test_corrupt_unused_sheet_fails_validation(spark):
    content = workbook({SALES.sheet: sheet("sales", []), "Note": "<row>"})
    uploads_df = make_table_df(
        spark, "workbook_files", [{"kind": "sales", "content": content}]
    )
    validated_df = validate_uploads(select_all_uploads(uploads_df))
    assert tuples(validated_df, "fault", "sheet", "data_rows") == [
        ("unreadable", None, None)
    ]


def test_large_sheet_spans_multiple_batches(spark):
    num_rows = workbooks.CELLS_PER_BATCH + 1
    content = workbook({"S": [[i] for i in range(num_rows)]})
    rows_df = workbooks.decode(
        make_table_df(spark, "workbook_files", [{"content": content}])
    )
    assert rows_df.filter("cells[0].num = row_index").count() == num_rows


def test_infers_kind_and_batch_id_from_folder_path(spark, tmp_path):
    for path in ("7/sales/a.xlsx", "7/sales/notes.txt", "inbox/orders/B.XLSX"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(workbook({"S": []}))
    files_df = workbooks.read_xlsx_files(spark, str(tmp_path))
    inbox_batch_id = -508433906785552171
    assert sorted(tuples(files_df, "batch_id", "kind")) == [
        (inbox_batch_id, "orders"),
        (7, "sales"),
    ]
    single_file_df = workbooks.read_xlsx_files(
        spark, str(tmp_path / "7/sales/a.xlsx"), "contacts"
    )
    assert tuples(single_file_df, "batch_id", "kind") == [(0, "contacts")]
