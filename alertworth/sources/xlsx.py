"""Cell text of one XLSX file. It runs inside tasks and therefore imports only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Container, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

# The number formats that ECMA-376 predefines for dates and times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 20


class ActiveSheet:
    """The sheet that was on top when the workbook was saved."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        book_part = next(
            part
            for kind, part in self._relations("").values()
            if kind == "officeDocument"
        )
        book = fromstring(self._archive.read(book_part))
        related = self._relations(book_part)
        parts = dict(related.values())

        view = book.find("{*}bookViews/{*}workbookView")
        properties = book.find("{*}workbookPr")
        active = 0 if view is None else int(view.get("activeTab", 0))
        from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

        _, self._part = related[
            _get_relationship_id(book.findall("{*}sheets/{*}sheet")[active])
        ]
        self._epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared = (
            self._stream(parts["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_join_text_runs(item) for item in shared]

    def rows(
        self, data_columns: Container[int], link_column: int
    ) -> list[tuple[int, list[str | None], list[int], str | None]]:
        """Per stored row: its number, its cell texts, the positions that hold dates, and one column's link.

        Below the first row only `data_columns` are decoded. Dates are given as `yyyy-MM-dd HH:mm:ss.SSS`.
        """
        targets = self._relations(self._part)
        rows, links, row_no = {}, {}, 0
        for element in self._stream(self._part, "*/{*}sheetData", "*/{*}hyperlinks"):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                rows[row_no] = self._cells(
                    element, None if row_no == 1 else data_columns
                )
            elif target := targets.get(_get_relationship_id(element)):
                corners = element.get("ref").split(":")
                top = _parse_row_number(corners[0])
                bottom = _parse_row_number(corners[-1])
                if (
                    _parse_column_index(corners[0])
                    <= link_column
                    <= _parse_column_index(corners[-1])
                ):
                    links.update(
                        dict.fromkeys(range(top, min(bottom, row_no) + 1), target[1])
                    )
        return [
            (number, texts, dates, links.get(number))
            for number, (texts, dates) in rows.items()
        ]

    def _cells(
        self, row: Element, wanted: Container[int] | None
    ) -> tuple[list[str | None], list[int]]:
        texts, dates, column = {}, [], -1
        for cell in row:
            address = cell.get("r")
            column = _parse_column_index(address) if address else column + 1
            if wanted is None or column in wanted:
                texts[column], is_date = self._cell(cell)
                if is_date:
                    dates.append(column)
        width = max(texts, default=-1) + 1
        if width > _MAX_COLUMNS:
            raise ValueError("a cell lies beyond the last column that a sheet can have")
        return [texts.get(column) for column in range(width)], dates

    def _cell(self, cell: Element) -> tuple[str | None, bool]:
        kind, value = cell.get("t", "n"), None
        for child in cell:
            if child.tag.endswith("}is"):
                return _join_text_runs(child), False
            if child.tag.endswith("}v"):
                value = child.text
        if value is None:
            return None, False
        if kind == "s":
            return self._strings[int(value)], False
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE", False
        if kind != "n":
            return value, kind == "d"
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= float(value) < (datetime.max - self._epoch).days
        ):
            moment = self._epoch + timedelta(
                milliseconds=round(Decimal(value) * 86_400_000)
            )
            return moment.isoformat(" ", "milliseconds"), True
        return (
            str(int(Decimal(value)))
            if float(value).is_integer()
            else repr(float(value))
        ), False

    def _find_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._archive.read(part))
        date_formats = _DATE_FORMAT_IDS | {
            int(custom.get("numFmtId"))
            for custom in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[ymdhs]",
                _FORMAT_LITERALS.sub("", custom.get("formatCode", "")),
                re.IGNORECASE,
            )
        }
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, number_format in enumerate(formats)
            if number_format in date_formats
        }

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """The kind and target, by id, of everything that a part of the archive points to."""
        folder, name = posixpath.split(part)
        listing = posixpath.join(folder, "_rels", f"{name}.rels")
        relations = {}
        for relation in (
            self._stream(listing, "*") if listing in self._archive.namelist() else ()
        ):
            target = relation.get("Target")
            if relation.get("TargetMode") != "External":
                target = posixpath.normpath(posixpath.join(folder, target)).lstrip("/")
            relations[relation.get("Id")] = (
                relation.get("Type").rpartition("/")[2],
                target,
            )
        return relations

    def _stream(self, part: str, *parent_paths: str) -> Iterator[Element]:
        """The children of the elements at these paths. Those of the first are dropped once used, chunk by chunk."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := document.find(parent_paths[0])) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        for path in parent_paths:
            yield from document.iterfind(f"{path}/*")


def _get_relationship_id(element: Element) -> str | None:
    return next(
        (value for name, value in element.items() if name.endswith("}id")), None
    )


def _join_text_runs(item: Element) -> str:
    """The text of a plain or formatted string, without phonetic hints."""
    runs = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in runs if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(address: str) -> int:
    """The column, from 0, of an address such as 'H12'."""
    column = 0
    for letter in address.rstrip(digits):
        column = column * 26 + ascii_uppercase.index(letter) + 1
    return column - 1


def _parse_row_number(address: str) -> int:
    return int(address.lstrip(ascii_uppercase))
