"""Executor-side workbook reader that parses the rows of an ``.xlsx`` sheet into strings.

This module imports nothing from the package, so that it can be shipped to executors by value.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

# IDs of the built-in spreadsheet number formats that display a date.
DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}

# Exceptions raised when reading a corrupt, encrypted or non-XLSX file.
WORKBOOK_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 1 << 16


class Workbook:
    """An XLSX workbook. Sheets are streamed; only shared strings stay decompressed in memory."""

    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        self._index = fromstring(self._archive.read("xl/workbook.xml"))
        namespace = self._index.tag.removesuffix("workbook")
        self._value, self._inline, self._run, self._plain = (
            namespace + tag for tag in ("v", "is", "r", "t")
        )
        self._shared_texts = [
            self._text(element)
            for element in self._children("xl/sharedStrings.xml", "*")
        ]
        self._date_styles = self._find_date_styles()
        date1904_flags = {
            props.get("date1904") for props in self._index.iterfind("{*}workbookPr")
        }
        self._epoch = (
            datetime(1904, 1, 1)
            if date1904_flags & {"1", "true"}
            else datetime(1899, 12, 30)
        )

    def rows(self, sheet_name: str | None) -> Iterator[tuple[int, list[str | None]]]:
        """Yield (row number, cells) for each non-empty row of a sheet (the first if None)."""
        row_number = 0
        for row in self._children(self._sheet_part(sheet_name), "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 1 << 31:
                raise ValueError(f"no such row: {row_number}")
            text_by_column, column = {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                if text := self._cell_text(cell):
                    text_by_column[column] = text
            if text_by_column:
                yield row_number, list(
                    map(text_by_column.get, range(1, max(text_by_column) + 1))
                )

    def _sheet_part(self, name: str | None) -> str:
        relationships = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
        for sheet in self._index.iterfind("{*}sheets/{*}sheet"):
            if name in (None, sheet.get("name")):
                (rel_id,) = (
                    value for key, value in sheet.items() if key.endswith("}id")
                )
                return self._archive.getinfo(
                    posixpath.join("/xl", targets[rel_id])[1:]
                ).filename
        raise LookupError(f"no sheet named '{name}'" if name else "no sheet")

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream an element's children from an optional XML part, discarding each once read."""
        if part not in self._archive.namelist():
            return
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")

    def _find_date_styles(self) -> set[str]:
        date_format_ids = set(DATE_FORMAT_IDS)
        for custom_format in self._children("xl/styles.xml", "*/{*}numFmts"):
            placeholders = re.sub(
                r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.attrib["formatCode"]
            )
            if re.search("[dy]", placeholders, re.IGNORECASE):
                date_format_ids.add(custom_format.attrib["numFmtId"])
        styles = enumerate(self._children("xl/styles.xml", "*/{*}cellXfs"))
        return {
            str(index)
            for index, style in styles
            if style.get("numFmtId") in date_format_ids
        }

    def _cell_text(self, cell: Element) -> str | None:
        if (inline := cell.find(self._inline)) is not None:
            return self._text(inline)
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._value)
        if not value:
            return None
        if cell_type == "s":
            return self._shared_texts[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return f"{datetime.fromisoformat(value):%Y-%m-%d %H:%M:%S}"
        is_date = cell_type == "n" and cell.get("s") in self._date_styles
        if is_date and 0 <= float(value) < (datetime.max - self._epoch).days:
            return str(self._epoch + timedelta(seconds=round(float(value) * 86_400)))
        return value

    def _text(self, element: Element) -> str:
        """Return an element's text, joining rich-text runs and decoding ``_xHHHH_`` escapes."""
        text = element.findtext(self._plain) or "".join(
            run.findtext(self._plain, "") for run in element.findall(self._run)
        )
        if "_x" not in text:
            return text
        text = re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for 'A7', 28 for 'AB7', 0 if empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= 16_384:
        raise ValueError(f"no such cell: {address}")
    return number
