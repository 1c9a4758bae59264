"""Helpers for building small test inputs and comparing results."""

import io
import math
import os
import time
import zipfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from clientela.layouts import LAYOUTS

TIME = pa.timestamp("us")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
CELL_TYPE = pa.struct(
    {"text": TEXT, "num": pa.float64(), "ts": TIME, "flag": pa.bool_()}
)
CUSTOMER_COLUMNS = {"customer_code": CELL_TYPE, "customer_name": TEXT}
ITEM_COLUMNS = {"item_code": CELL_TYPE, "item_description": TEXT}
TABLE_COLUMNS = {
    "shipment_rows": {
        **{
            "row_id": LONG,
            "ship_year": CELL_TYPE,
            "ship_type": TEXT,
            "ship_date": CELL_TYPE,
        },
        **{
            **CUSTOMER_COLUMNS,
            **ITEM_COLUMNS,
            "quantity": CELL_TYPE,
            "amount": CELL_TYPE,
            "received_at": TIME,
        },
    },
    "order_rows": {
        **{
            "row_id": LONG,
            "order_year": CELL_TYPE,
            "order_no": CELL_TYPE,
            "order_date": CELL_TYPE,
        },
        **{
            **CUSTOMER_COLUMNS,
            **ITEM_COLUMNS,
            "open_qty": CELL_TYPE,
            "open_amount": CELL_TYPE,
            "received_at": TIME,
        },
    },
    "contact_rows": {
        "row_id": LONG,
        **CUSTOMER_COLUMNS,
        "email": TEXT,
        "received_at": TIME,
    },
    "suppressed_emails": {"email": TEXT, "added_at": TIME},
    "workbook_files": {
        **{"file_id": LONG, "batch_id": LONG, "kind": TEXT, "path": TEXT},
        **{"uploaded_at": TIME, "content": pa.binary()},
    },
    "sheet_rows": {
        **{"row_id": LONG, "path": TEXT, "kind": TEXT, "sheet": TEXT},
        **{"sheet_index": INT, "row_index": INT, "cells": pa.list_(CELL_TYPE)},
    },
}
LAYOUTS_BY_KIND = {layout.kind: layout for layout in LAYOUTS}
SAMPLE_TIMESTAMP = datetime(2026, 6, 1)


def cell(value):
    """Convert a Python value to a cell struct. Dicts and None are returned unchanged."""
    if value is None or isinstance(value, dict):
        return value
    field_by_type = {str: "text", bool: "flag", datetime: "ts"}
    return (
        {field_by_type[type(value)]: value}
        if type(value) in field_by_type
        else {"num": float(value)}
    )


def table(name, rows):
    """Build an Arrow table from raw row dicts, with defaults for missing IDs and timestamps."""
    columns = TABLE_COLUMNS[name]
    records = []
    for row_id, row in enumerate(rows, 1):
        timestamps = {
            column: SAMPLE_TIMESTAMP
            for column, dtype in columns.items()
            if dtype == TIME
        }
        cells = {
            column: cell(row.get(column))
            for column, dtype in columns.items()
            if dtype == CELL_TYPE
        }
        records.append(
            {"row_id": row_id, "file_id": row_id, **timestamps, **row, **cells}
        )
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_table_df(spark, name, rows):
    return from_arrow(spark, table(name, rows))


def from_arrow(spark, rows):
    return spark.createDataFrame(
        rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder, **rows):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(table(name, rows.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def backdate(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def add_file(folder, name, rows, days_old=0):
    """Add a Parquet part file to a raw table's directory."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(table(name, rows), table_dir / "_next")
    backdate(table_dir / "_next", days_old)
    (table_dir / "_next").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def tuples(rows, *columns):
    """Collect a DataFrame as tuples in Spark's result order, optionally selecting ``columns``."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a small relative tolerance for floats."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-13) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def run_ahead(request, run):
    """Submit ``run(name, data)`` for each of the module's selected tests with those parameters.

    Planning dominates the runtime of small queries, so running several concurrently is much faster.
    """
    items = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in items if hasattr(item, "callspec"))
    keys = [
        (case["name"], case["data"]) for case in cases if {"name", "data"} <= set(case)
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(run, *key) for key in keys}
    finally:
        pool.shutdown(cancel_futures=True)


def sheet(kind, rows, header=None):
    """Build the header and data rows of a valid ``kind`` export from dicts keyed by field name."""
    fields = LAYOUTS_BY_KIND[kind].fields
    positions = {
        f.name: i if f.position is None else f.position for i, f in enumerate(fields)
    }
    sheet_rows = []
    for row in [
        {**{field.name: field.header for field in fields}, **(header or {})},
        *rows,
    ]:
        sheet_row = [None] * (max(positions.values()) + 1)
        for name, position in positions.items():
            sheet_row[position] = row.get(name)
        sheet_rows.append(sheet_row)
    return sheet_rows


def make_export_file(kind, rows, header=None):
    return workbook({LAYOUTS_BY_KIND[kind].sheet: sheet(kind, rows, header)})


SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
DATE_STYLE = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def workbook(sheets, strings="", styles=DATE_STYLE, is_1904=False):
    """Build an XLSX file as bytes. Each sheet is a list of rows of Python values, or raw row XML."""

    def build_relationships_xml(targets):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name={quoteattr(sheet_name)} r:id="r{i}"/>'
        for i, sheet_name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"/xl/tabs/{len(sheets) - i}.xml") for i in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
        f'<workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "strings.xml")]
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NAMESPACE}">{styles}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{strings}</sst>',
    }
    for (_, target), rows in zip(targets, sheets.values()):
        body = (
            rows
            if isinstance(rows, str)
            else "".join(map(_build_row_xml, enumerate(rows, 1)))
        )
        parts[target[1:]] = (
            f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_row_xml(numbered_row):
    row_number, values = numbered_row
    cells = []
    for column, value in enumerate(values):
        cell_ref = (
            ("A" if column >= 26 else "")
            + chr(ord("A") + column % 26)
            + str(row_number)
        )
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            cells.append(f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>')
        elif isinstance(value, bool):
            cells.append(f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>')
        elif isinstance(value, datetime):
            serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
            cells.append(f'<c r="{cell_ref}" s="1"><v>{serial}</v></c>')
        elif isinstance(value, (int, float)) and math.isfinite(value):
            cells.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'
