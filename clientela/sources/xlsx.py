"""The little of the XLSX format (ECMA-376) that tasks need to read cells and write text rows.

Both directions stream, one row at a time. Only the standard library is used, and the module is
shipped with the tasks, so executors need nothing installed.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
SINGLE_LETTER_COLUMN_INDEXES = {chr(ord("A") + index): index for index in range(26)}
# Small enough for a chunk's elements to be freed before they set off Python's garbage collector.
CHUNK_BYTES = 4_096
# The built-in number formats that show a date or a time.
DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
# What a custom format shows literally: quoted or escaped text, padding, colours and conditions.
FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
# The serial of 1970-01-01 in each date system, and the years 1 to 9999 in Unix milliseconds.
UNIX_SERIAL_1900 = 25_569
UNIX_SERIAL_1904 = 24_107
FIRST_MILLI = -62_135_596_800_000
END_MILLI = 253_402_300_800_000
MILLIS_PER_DAY = 86_400_000
# XLSX spells the characters that XML cannot hold as _xHHHH_.
ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# A cell is (text, number, Unix microseconds, flag), with at most one of them set.
Cell = tuple[str | None, float | None, int | None, bool | None]
BLANK_CELL: Cell = (None, None, None, None)


class Workbook:
    """An XLSX file. Opening or reading it raises if a part is missing or damaged."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._relationships("").values())["officeDocument"]
        related = self._relationships(main_part)
        parts = dict(related.values())
        book = self._parse(main_part)
        self._ns = book.tag.removesuffix("workbook")
        self._tags = {name: self._ns + name for name in ("c", "v", "is", "r", "t")}
        tabs = book.findall(f"{self._ns}sheets/{self._ns}sheet")
        if not tabs:
            raise ValueError("the file holds no sheets")
        self.sheets = [_unescape_text(tab.attrib["name"]) for tab in tabs]
        self._sheet_parts = [
            next(related[value][1] for key, value in tab.items() if key.endswith("}id"))
            for tab in tabs
        ]
        settings = book.find(f"{self._ns}workbookPr")
        self._is_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = self._read_date_styles(parts.get("styles"))
        shared = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._rich_text(item) for item in shared]

    def check(self, sheet_index: int) -> None:
        """Raise if a sheet is missing or not well-formed, without the cost of reading its cells."""
        with self._zip.open(self._sheet_parts[sheet_index]) as stream:
            expat.ParserCreate(namespace_separator=" ").ParseFile(stream)

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[Cell]]]:
        """The sheet's non-blank rows: each row's index and its cells from column A on."""
        cell_tag = self._tags["c"]
        value_tag = self._tags["v"]
        columns = dict(SINGLE_LETTER_COLUMN_INDEXES)
        row_index = -1
        for row in self._children(
            self._sheet_parts[sheet_index], f"*/{self._ns}sheetData"
        ):
            row_index = int(row.get("r", row_index + 2)) - 1
            is_inside = 0 <= row_index < MAX_ROWS
            cells, column = [], -1
            for element in row.findall(cell_tag):
                letters = element.get("r", "").rstrip("0123456789")
                if letters not in columns:
                    columns[letters] = (
                        reduce(lambda n, c: n * 26 + int(c, 36) - 9, letters, 0) - 1
                    )
                column = columns[letters] if letters else column + 1
                if not (is_inside and 0 <= column < MAX_COLUMNS):
                    raise ValueError("a cell lies outside the sheet")
                # Shared texts and plain numbers are most of a sheet, so they cost no further call.
                kind = element.get("t", "n")
                text = element.findtext(value_tag)
                if text and kind == "s":
                    cell = self._strings[int(text)], None, None, None
                elif (
                    text
                    and kind == "n"
                    and element.get("s", "0") not in self._date_styles
                ):
                    cell = None, float(text), None, None
                elif (cell := self._cell(element, kind, text)) is BLANK_CELL:
                    continue
                if column == len(cells):
                    cells.append(cell)
                else:
                    cells += [BLANK_CELL] * (column + 1 - len(cells))
                    cells[column] = cell
            if cells:
                yield row_index, cells

    def _cell(self, element: ElementTree.Element, kind: str, text: str | None) -> Cell:
        """Any cell but a shared text. ``text`` is its value as written, if it has one."""
        if kind == "inlineStr":
            item = element.find(self._tags["is"])
            return (
                BLANK_CELL
                if item is None
                else (self._rich_text(item), None, None, None)
            )
        if kind == "str" and text is not None:
            return _unescape_text(text), None, None, None
        if not text or kind == "e":
            return BLANK_CELL
        if kind == "b":
            return None, None, None, text.strip() in ("1", "true")
        if kind == "d":
            return _parse_iso_date_cell(text)
        number = float(text)
        if element.get("s", "0") in self._date_styles:
            millis = self._unix_millis(number) + 0.5
            if FIRST_MILLI <= millis < END_MILLI:
                return None, None, int(millis // 1) * 1000, None
        return None, number, None, None

    def _unix_millis(self, serial: float) -> float:
        if self._is_1904:
            return (serial - UNIX_SERIAL_1904) * MILLIS_PER_DAY
        # The 1900 system counts a 29 February 1900, which shifts the days before it.
        return (serial + (1 <= serial < 60) - UNIX_SERIAL_1900) * MILLIS_PER_DAY

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Plain text and formatted runs joined, without phonetic hints."""
        text = item.findtext(self._tags["t"], "")
        for run in item.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        return _unescape_text(text)

    def _read_date_styles(self, part: str | None) -> set[str]:
        if part is None:
            return set()
        styles = self._parse(part)
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for custom in styles.findall("{*}numFmts/{*}numFmt"):
            code = FORMAT_LITERALS.sub("", custom.get("formatCode", "")).lower()
            is_date[int(custom.attrib["numFmtId"])] = any(
                letter in code for letter in "dmyhs"
            )
        formats = enumerate(styles.findall("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, xf in formats
            if is_date.get(int(xf.get("numFmtId", 0)))
        }

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """The type and the location of each part that ``part`` points to, by its id."""
        folder, name = posixpath.split(part)
        return {
            link.attrib["Id"]: (
                posixpath.basename(link.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, link.attrib["Target"])
                ).lstrip("/"),
            )
            for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """The children of the element at ``path``, each dropped from memory once it is complete."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")


def _parse_iso_date_cell(text: str) -> Cell:
    try:
        moment = datetime.fromisoformat(text)
    except ValueError:
        return text, None, None, None
    seconds = moment.replace(tzinfo=moment.tzinfo or UTC).timestamp()
    return None, None, round(seconds * 1000) * 1000, None


def _unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
CONTENT_TYPES_XML = f"""<Types xmlns="{SCHEMA_BASE_URL}/package/2006/content-types">
<Default Extension="rels" ContentType="{MEDIA_TYPE_PREFIX}-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml"
 ContentType="{MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml"
 ContentType="{MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>"""
RELATIONSHIP_TEMPLATE = f"""<Relationships xmlns="{SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{SCHEMA_BASE_URL}/officeDocument/2006/relationships/{{}}" Target="{{}}"/>
</Relationships>"""
WORKBOOK_TEMPLATE = f"""<workbook xmlns="{SCHEMA_BASE_URL}/spreadsheetml/2006/main"
 xmlns:r="{SCHEMA_BASE_URL}/officeDocument/2006/relationships">
<sheets><sheet name={{}} sheetId="1" r:id="rId1"/></sheets></workbook>"""
SHEET_START = f'{XML_DECLARATION}<worksheet xmlns="{SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>'
SHEET_END = "</sheetData></worksheet>"
TEXT_CELL_TEMPLATE = (
    '<c r="{}{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
)


def write_workbook(target: BinaryIO, sheet: str, rows: Iterable[Sequence[str]]) -> None:
    """Write one sheet of text cells, so that no code loses its zeros and nothing is a formula."""
    parts = {
        "[Content_Types].xml": CONTENT_TYPES_XML,
        "_rels/.rels": RELATIONSHIP_TEMPLATE.format(
            "officeDocument", "xl/workbook.xml"
        ),
        "xl/workbook.xml": WORKBOOK_TEMPLATE.format(quoteattr(sheet)),
        "xl/_rels/workbook.xml.rels": RELATIONSHIP_TEMPLATE.format(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, XML_DECLARATION + content)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8"
        ) as part:
            part.write(SHEET_START)
            for number, row in enumerate(rows, 1):
                cells = (
                    TEXT_CELL_TEMPLATE.format(
                        _column_letters(index), number, _escape_text(text)
                    )
                    for index, text in enumerate(row)
                )
                part.write(f'<row r="{number}">{"".join(cells)}</row>')
            part.write(SHEET_END)


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _escape_text(text: str) -> str:
    legal = NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return escape(legal, {"\r": "&#13;"})
