"""Read cells from the first sheet of an Office Open XML workbook (ECMA-376)."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from xml.etree import ElementTree
from zipfile import ZipFile

from tillhouse.sources.formats.values import (
    Cell,
    PositionedCell,
    boolean_cell,
    date_cell,
    is_date_format,
    number_cell,
)

_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def _get_related_parts(package: ZipFile, part_path: str, kind: str) -> dict[str, str]:
    """Map relationship IDs to target paths for a part's relationships of type ``kind``."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(f"/{kind}")
    }


def _extract_text(element: ElementTree.Element, ns: str) -> str:
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (element, *element.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: ElementTree.Element, ns: str) -> set[int]:
    number_formats = styles.findall(f"{ns}numFmts/{ns}numFmt")
    custom_formats = {
        int(fmt.get("numFmtId")): fmt.get("formatCode") for fmt in number_formats
    }
    return {
        index
        for index, style in enumerate(styles.findall(f"{ns}cellXfs/{ns}xf"))
        if is_date_format(int(style.get("numFmtId", 0)), custom_formats)
    }


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def first_sheet_cells(payload: bytes) -> Iterator[PositionedCell]:
    """Yield ``(row, column, cell)`` for each populated cell in the first sheet."""
    package = ZipFile(io.BytesIO(payload))
    if corrupt_entry := package.testzip():
        raise ValueError(f"{corrupt_entry} fails its checksum")
    (workbook_path,) = _get_related_parts(package, "", "officeDocument").values()
    workbook = ElementTree.fromstring(package.read(workbook_path))
    ns = workbook.tag.removesuffix("workbook")
    from_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iter(f"{ns}workbookPr")
    )

    shared_strings, date_styles = [], set()
    for path in _get_related_parts(package, workbook_path, "sharedStrings").values():
        shared_strings = [
            _extract_text(item, ns)
            for item in ElementTree.fromstring(package.read(path))
        ]
    for path in _get_related_parts(package, workbook_path, "styles").values():
        date_styles = _find_date_styles(ElementTree.fromstring(package.read(path)), ns)

    def parse_cell(cell: ElementTree.Element) -> Cell | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr" and (inline := cell.find(f"{ns}is")) is not None:
            return "text", _extract_text(inline, ns)
        if not value:
            return None
        match cell_type:
            case "s":
                return "text", shared_strings[int(value)]
            case "n":
                return number_cell(
                    float(value), int(cell.get("s", 0)) in date_styles, from_1904
                )
            case "b":
                return boolean_cell(value in ("1", "true"))
            case "d":
                return date_cell(datetime.fromisoformat(value))
        return "error" if cell_type == "e" else "text", value

    sheet_paths = _get_related_parts(package, workbook_path, "worksheet")
    sheet_rel_ids = [
        v
        for entry in workbook.iter(f"{ns}sheet")
        for k, v in entry.items()
        if k.endswith("}id")
    ]
    row_no, row_tag = -1, f"{ns}row"
    with package.open(
        [sheet_paths[rel_id] for rel_id in sheet_rel_ids if rel_id in sheet_paths][0]
    ) as sheet:
        for _, row in ElementTree.iterparse(sheet):
            if row.tag != row_tag:
                continue
            row_no, col_no = int(row.get("r", row_no + 2)) - 1, -1
            for element in row:
                address = element.get("r")
                col_no = _parse_column_index(address) if address else col_no + 1
                if cell := parse_cell(element):
                    yield row_no, col_no, cell
            row.clear()
