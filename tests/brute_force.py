"""Brute-force reference results for the workbook queries, computed per file without Spark."""

import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from xml.dom import minidom

import duckdb
import pyarrow.parquet as pq

from clientela.queries import sql
from tests.support import LAYOUTS_BY_KIND, cell, table

ROW_TABLES = {
    "contacts": "contact_rows",
    "sales": "shipment_rows",
    "orders": "order_rows",
}
COMPARISON_QUERIES = {
    "contacts": "SELECT row_id, customer_code, 0, customer_name, email FROM contacts",
    "sales": """SELECT row_id, customer_code, net_amount, customer_name, year, ship_type,
        shipped_at, item_code, item_description, quantity FROM sales_lines""",
    "orders": """SELECT row_id, customer_code, open_amount, customer_name, year, order_no,
        created_at, item_code, item_description, open_qty FROM open_lines""",
}


def read_cells(content):
    """Return each sheet's name and values keyed by (row, column), or None if not a workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        workbook = minidom.parseString(archive.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError):
        return None

    def get_text(node, tag="t"):
        return "".join(
            c.data for t in node.getElementsByTagName(tag) for c in t.childNodes
        )

    parts = {}
    rels = minidom.parseString(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.getElementsByTagName("Relationship"):
        part = archive.read("xl/" + rel.getAttribute("Target").removeprefix("/xl/"))
        part_type = rel.getAttribute("Type").split("/")[-1]
        parts[rel.getAttribute("Id")] = parts[part_type] = minidom.parseString(part)
    shared_strings = [
        get_text(item)
        for item in parts.get("sharedStrings", workbook).getElementsByTagName("si")
    ]
    format_codes = {"14": "yy", "22": "yy"}
    for custom_format in parts["styles"].getElementsByTagName("numFmt"):
        format_codes[custom_format.getAttribute("numFmtId")] = (
            custom_format.getAttribute("formatCode")
        )
    styles = parts["styles"].getElementsByTagName("cellXfs")[0].childNodes
    is_date = [
        "yy" in format_codes.get(style.getAttribute("numFmtId"), "") for style in styles
    ]
    is_1904 = (
        workbook.getElementsByTagName("workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    def parse_value(node):
        cell_type = node.getAttribute("t")
        raw_value = get_text(node, "v")
        if cell_type in ("inlineStr", "str"):
            return get_text(node) + raw_value
        if cell_type == "e" or not raw_value:
            return None
        if cell_type:
            return (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value == "1"
            )
        if is_date[int(node.getAttribute("s") or 0)]:
            millis = (Decimal(raw_value) * 86_400_000).to_integral_value(ROUND_HALF_UP)
            return epoch + timedelta(milliseconds=int(millis))
        return float(raw_value)

    def parse_cell_ref(node):
        *leading_letters, last_letter, row = re.findall(
            r"[A-Z]|\d+", node.getAttribute("r")
        )
        return (
            int(row) - 1,
            sum(26 * (ord(letter) - 64) for letter in leading_letters)
            + ord(last_letter)
            - 65,
        )

    sheets = []
    for sheet in workbook.getElementsByTagName("sheet"):
        nodes = parts[sheet.getAttribute("r:id")].getElementsByTagName("c")
        values = {
            parse_cell_ref(node): value
            for node in nodes
            if (value := parse_value(node)) is not None
        }
        sheets.append((sheet.getAttribute("name"), values))
    return sheets


class Uploads:
    """Uploads in a data directory. Each public method returns the same-named query's rows."""

    def __init__(self, data_dir):
        files = pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()
        self.suppressed = pq.read_table(
            f"{data_dir}/suppressed_emails.parquet"
        ).to_pylist()
        self.files = {
            file["file_id"]: file for file in files if file["kind"] in LAYOUTS_BY_KIND
        }
        self.versions = {}
        for file in sorted(
            self.files.values(), key=lambda f: (f["uploaded_at"], f["file_id"])
        ):
            sheets = read_cells(file["content"])
            fault = "no_sheet" if sheets else "unreadable"
            file.update(
                sheets=sheets or [],
                fault=fault,
                sheet=None,
                size=None,
                detail="",
                rows={},
            )
            upload_key = file["path"], file["batch_id"], file["kind"]
            self.versions.setdefault(upload_key, []).append(file)
        self._check_and_bind()
        self.current = [
            self.versions[upload_key][-1] for upload_key in sorted(self.versions)
        ]
        self.batches = {}
        for file in self.current:
            self.batches.setdefault(file["batch_id"], []).append(file)

    def _check_and_bind(self):
        rows = []
        for file_id, file in self.files.items():
            for index, (name, values) in enumerate(file["sheets"]):
                sheet_metadata = {
                    "path": str(file_id),
                    "kind": file["kind"],
                    "sheet": name,
                }
                for row in {row for row, _ in values} or {0}:
                    cells = [cell(values.get((row, column))) for column in range(60)]
                    rows.append(
                        {
                            **sheet_metadata,
                            "sheet_index": index,
                            "row_index": row,
                            "cells": cells,
                        }
                    )
        run_query = self._database(sheet_rows=rows)
        for path, *validation_result in run_query(
            "SELECT path, fault, sheet, data_rows FROM checked_sheets NATURAL JOIN chosen_sheets"
        ):
            self.files[int(path)].update(
                zip(("fault", "sheet", "size"), validation_result)
            )
        mismatches = set(
            run_query("SELECT path::BIGINT, position, expected FROM header_mismatches")
        )
        for file_id, file in self.files.items():
            if file["fault"] in ("missing_columns", "wrong_headers"):
                file["detail"] = ", ".join(
                    field.header if field.position is None else str(field.position)
                    for field in LAYOUTS_BY_KIND[file["kind"]].fields
                    if (file_id, field.position, field.header) in mismatches
                )
        field_cells = run_query("SELECT path, row_index, field, cell FROM field_cells")
        for path, row, field, cell_struct in field_cells:
            self.files[int(path)]["rows"].setdefault(row, {})[field] = cell_struct

    @staticmethod
    def _database(**tables):
        connection = duckdb.connect()
        for name, rows in tables.items():
            connection.register(name, table(name, rows))
        return lambda query: connection.sql(sql.with_shared_ctes(query)).fetchall()

    def _pooled(self, files):
        """Return a query runner over the files' raw tables and each row_id's source file and row."""
        tables = {name: [] for name in ROW_TABLES.values()}
        lineage = []
        for file in files:
            for row_index, row in sorted(file["rows"].items()):
                text_fields = {
                    "customer_name",
                    "item_description",
                    "ship_type",
                    "email",
                } & set(row)
                text_values = {
                    field: _get_cell_text(row[field]) for field in text_fields
                }
                tables[ROW_TABLES[file["kind"]]].append(
                    {**row, **text_values, "row_id": len(lineage)}
                )
                lineage.append((file["file_id"], row_index))
        return self._database(**tables, suppressed_emails=self.suppressed), lineage

    def _lines(self, files, query):
        run_query, lineage = self._pooled(files)
        return [(*lineage[row_id], *rest) for row_id, *rest in run_query(query)]

    def _totals(self, files):
        totals = {file["file_id"]: [0, 0] for file in files}
        for file_id, _, amount in self._lines(
            files,
            """SELECT row_id, 0 FROM contacts UNION ALL SELECT row_id, net_amount FROM sales_lines
            UNION ALL SELECT row_id, open_amount FROM open_lines""",
        ):
            totals[file_id][0] += 1
            totals[file_id][1] += amount
        return {
            file_id: (count, float(amount))
            for file_id, (count, amount) in totals.items()
        }

    def _accepted(self):
        return {
            batch_id
            for batch_id, _, status, *_ in self.batch_verdicts()
            if status == "accepted"
        }

    def scan_workbooks(self):
        return [
            (
                file_id,
                index,
                *position,
                name,
                *map(cell(value).get, ("text", "num", "ts", "flag")),
            )
            for file_id, file in self.files.items()
            for index, (name, values) in enumerate(file["sheets"])
            for position, value in values.items()
            if not isinstance(value, float) or abs(value) < 1e18
        ]

    def validate_workbooks(self):
        columns = "file_id", "kind", "path", "fault", "sheet", "size", "detail"
        return [tuple(map(file.get, columns)) for file in self.files.values()]

    def batch_verdicts(self):
        for batch_id, files in self.batches.items():
            present = {file["kind"] for file in files if file["fault"] != "unreadable"}
            missing = [
                kind for kind in ("contacts", "orders", "sales") if kind not in present
            ]
            faults = [
                (file["path"], file["fault"])
                for kind in ("contacts", "sales", "orders")
                for file in files
                if file["kind"] == kind and file["fault"] != "none" and not missing
            ]
            status = "missing_input" if missing else "faulty" if faults else "accepted"
            yield batch_id, len(files), status, ", ".join(missing), *(
                faults or [(None, None)]
            )[0]

    def load_contact_workbooks(self):
        file_ids_by_customer = {}
        contacts = self._lines(
            self.current, "SELECT row_id, customer_code FROM contacts"
        )
        for file_id, _, code in contacts:
            file_ids_by_customer.setdefault(code, set()).add(file_id)
        directory = self._pooled(self.current)[0](
            sql.build_statement("contact_directory")
        )
        return [(*row[:-1], len(file_ids_by_customer[row[0]])) for row in directory]

    def load_sales_workbooks(self):
        return self._lines(
            self.current,
            """SELECT row_id, year, customer_code, customer_name, is_return, amount::DOUBLE,
            shipped_at FROM sales_lines""",
        )

    def load_order_workbooks(self):
        return self._lines(
            self.current,
            """SELECT row_id, year, customer_code, customer_name, order_no, open_amount::DOUBLE,
            item_code, item_description, created_at FROM open_lines""",
        )

    def replace_reuploaded_workbooks(self):
        totals = self._totals(self.current)
        return [
            (
                batch_id,
                path,
                len(files),
                files[-1]["file_id"],
                *totals[files[-1]["file_id"]],
            )
            for (path, batch_id, kind), files in self.versions.items()
            if kind == "sales"
        ]

    def stream_workbook_intake(self):
        for file_id, (valid_count, amount) in self._totals(
            list(self.files.values())
        ).items():
            file = self.files[file_id]
            yield file_id, file["kind"], file["fault"], valid_count, len(
                file["rows"]
            ) - valid_count, amount

    def process_workbook_batches(self):
        all_years_sql = sql.build_statement("publish_customer_activity").replace(
            "'2025'", "'all'"
        )
        for batch_id in self._accepted():
            yield from (
                (batch_id, *row)
                for row in self._pooled(self.batches[batch_id])[0](all_years_sql)
            )

    def switch_workbook_year(self):
        for batch_id in self._accepted():
            run_query, _ = self._pooled(self.batches[batch_id])
            for year_filter in ("2026", "2025", "all"):
                rows = run_query(
                    sql.build_statement("publish_customer_activity").replace(
                        "2025", year_filter
                    )
                )
                yield from (
                    (year_filter, batch_id, *row) for row in rows if row[0] != "year"
                )

    def rejected_upload_report(self):
        current_ids = {file["file_id"] for file in self.current}
        for file_id, file in self.files.items():
            metadata = (
                *map(file.get, ("batch_id", "kind", "path", "fault")),
                file_id in current_ids,
            )
            yield from (
                (file_id, *finding, *metadata)
                for finding in _get_validation_findings(file)
            )

    def reupload_changes(self):
        for (path, batch_id, kind), files in self.versions.items():
            for old, new in pairwise(file for file in files if file["fault"] == "none"):
                count_deltas, changes = Counter(), {}
                for file_id, _, *row in self._lines(
                    [old, new], COMPARISON_QUERIES[kind]
                ):
                    count_deltas[tuple(row)] += 1 if file_id == new["file_id"] else -1
                for (code, amount, *_), delta in count_deltas.items():
                    if delta:
                        change = max(delta, 0), max(-delta, 0), delta * amount
                        changes[code] = list(
                            map(sum, zip(changes.get(code, (0, 0, 0)), change))
                        )
                for code, (added, removed, amount) in changes.items():
                    metadata = old["file_id"], batch_id, kind, path
                    yield new["file_id"], code, *metadata, added, removed, float(amount)

    def workbooks_to_mailing_list(self):
        accepted_batches = self._accepted()
        run_query, _ = self._pooled(
            [file for file in self.current if file["batch_id"] in accepted_batches]
        )
        return run_query(
            """SELECT email, customer_code, customer_name, has_sales, has_open_orders
            FROM mailing_lists WHERE year_filter = '2025'"""
        )


def _get_validation_findings(file):
    layout = LAYOUTS_BY_KIND[file["kind"]]
    values = dict(reversed(file["sheets"])).get(file["sheet"], {})
    header_row, _ = min(values, default=(0, 0))
    header = {
        column: values[row, column]
        for row, column in sorted(values)
        if row == header_row
    }
    if file["fault"] == "wrong_headers":
        for field in layout.fields:
            if str(field.position) in file["detail"].split(", "):
                actual = header.get(field.position)
                falsy_text = {"0.0": "0", "False": "false"}.get(str(actual), "")
                yield field.position, field.header, _get_cell_text(
                    cell(actual)
                ) or falsy_text
    elif file["fault"] == "missing_columns":
        for name in file["detail"].split(", "):
            near_matches = (
                text for text in header.values() if str(text).strip().upper() == name
            )
            yield -1, name, next(near_matches, "")
    elif file["fault"] == "no_sheet":
        yield -1, layout.sheet, ", ".join(name for name, _ in file["sheets"])
    elif file["fault"] != "none":
        yield -1, "", ""


def _get_cell_text(cell_struct):
    """Convert a cell to the text stored in a plain string column of the raw tables."""
    value = next(
        (value for value in (cell_struct or {}).values() if value is not None), None
    )
    if isinstance(value, float):
        return f"{value:f}".rstrip("0").rstrip(".") if value else ""
    return "true" if value is True else value or ""
