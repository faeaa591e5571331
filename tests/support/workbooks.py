"""Helpers for building small OOXML and BIFF workbooks. A sheet is a list of rows of Python values."""

import io
from datetime import datetime
from struct import pack
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

ERROR = object()
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Format IDs by style index: general, built-in date, custom date, and currency with date tokens in its literal text.
_STYLE_FORMATS = (0, 14, 164, 165)
_CUSTOM_FORMATS = {
    164: "dd/mm/yyyy hh:mm:ss",
    165: '[Red]"many reais, my dear madam" #,##0.00',
}


def _to_number_and_style(value, from_1904: bool) -> tuple[float, int]:
    if isinstance(value, datetime):
        epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        days = (value - epoch).total_seconds() / 86400
        return days, 1 if days.is_integer() else 2
    return value, 3 if isinstance(value, float) else 0


def _non_null_cells(sheet):
    return [
        (r, c, value)
        for r, row in enumerate(sheet)
        for c, value in enumerate(row)
        if value is not None
    ]


def _relationships_xml(targets) -> str:
    relationships = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for n, (kind, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def ooxml(*sheets, from_1904: bool = False, inline: bool = False) -> bytes:
    """Build an OOXML (.xlsx) workbook with its sheet files numbered in reverse tab order."""
    strings = []

    def encode_cell(r: int, c: int, value) -> str:
        address = f"{chr(64 + c // 26) if c > 25 else ''}{chr(65 + c % 26)}{r + 1}"
        if isinstance(value, str):
            runs = (
                escape(part).replace("\r", "_x000D_") for part in (value[:2], value[2:])
            )
            strings.append(
                "".join(f'<r><t xml:space="preserve">{run}</t></r>' for run in runs)
            )
            body = (
                f't="inlineStr"><is>{strings[-1]}</is>'
                if inline
                else f't="s"><v>{len(strings) - 1}</v>'
            )
        elif value is ERROR or isinstance(value, bool):
            body = 't="e"><v>#N/A</v>' if value is ERROR else f't="b"><v>{value:d}</v>'
        else:
            body = 's="{1}"><v>{0!r}</v>'.format(
                *_to_number_and_style(value, from_1904)
            )
        return f'<c r="{address}" {body}</c>'

    parts, targets = {}, []
    for sheet_no, sheet in enumerate(sheets):
        rows = {}
        for r, c, value in _non_null_cells(sheet):
            rows[r] = rows.get(r, "") + encode_cell(r, c, value)
        data = "".join(
            f'<row r="{r + 1}">{cells}<c r="ZZ{r + 1}" s="3"/></row>'
            for r, cells in rows.items()
        )
        path = f"worksheets/sheet{len(sheets) - sheet_no}.xml"
        targets.append(("worksheet", path))
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{data}</sheetData></worksheet>'
        )
    tabs = "".join(f'<sheet name="S{n}" r:id="r{n}"/>' for n in range(len(sheets)))
    formats = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for n, code in _CUSTOM_FORMATS.items()
    )
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in _STYLE_FORMATS)
    parts |= {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [*targets, ("styles", "/xl/styles.xml"), ("sharedStrings", "s.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{tabs}</sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}"><numFmts>{formats}</numFmts>'
        f"<cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/s.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_biff_record(record_type: int, body: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(body)) + body


def _build_shared_string_table(strings: list[str], chunk_size: int = 40) -> bytes:
    """Build the SST from short records, so strings span CONTINUE records and can switch character width."""
    parts = [pack("<II", len(strings), len(strings))]
    for text in strings:
        encoded = text.encode("utf-16-le")
        if len(parts[-1]) > chunk_size:
            parts.append(b"")
        parts[-1] += pack("<H", len(encoded) // 2)
        for start in range(0, max(len(encoded), 1), chunk_size):
            chunk = encoded[start : start + chunk_size]
            if start:
                parts.append(b"")
            parts[-1] += b"\1" + chunk if any(chunk[1::2]) else b"\0" + chunk[::2]
    return b"".join(
        make_biff_record(0x3C if index else 0xFC, part)
        for index, part in enumerate(parts)
    )


def _build_compound_file(stream: bytes) -> bytes:
    def pad(data: bytes, size: int = 512, fill_byte: bytes = b"\0") -> bytes:
        return data + fill_byte * (-len(data) % size)

    def build_sector_chain(first: int, count: int) -> list[int]:
        return [*range(first + 1, first + count), -2]

    def pack_sector_ids(sector_ids: list[int]) -> bytes:
        return pad(pack(f"<{len(sector_ids)}i", *sector_ids), fill_byte=b"\xff")

    def make_directory_entry(name: str, entry_type: int, size: int) -> bytes:
        return pad(name.encode("utf-16-le"), 64) + pack(
            "<HB49xiI4x", len(name) * 2 + 2, entry_type, 0, size
        )

    body = pad(stream)
    n_body_sectors = len(body) // 512
    # A short stream is stored in the root entry's mini stream (64-byte sectors), which starts at the same offset.
    mini_fat = pack_sector_ids(build_sector_chain(0, min(len(body), 4096) // 64))
    directory = pad(
        make_directory_entry("Root Entry", 5, len(body))
        + make_directory_entry("Workbook", 2, len(stream))
    )
    # The header lists the first 109 file allocation table (FAT) sectors; one DIFAT sector lists the rest.
    n_fat_sectors = (n_body_sectors + 3) // 127 + 1
    fat = pack_sector_ids(
        [*build_sector_chain(0, n_body_sectors), -2, -2, -4, *[-3] * n_fat_sectors]
    )
    difat = [
        *range(n_body_sectors + 3, n_body_sectors + 3 + n_fat_sectors),
        *[-1] * (109 + 127 - n_fat_sectors),
        -2,
    ]
    header = bytes.fromhex("D0CF11E0A1B11AE1") + pack("<16x5H10x", 62, 3, 0xFFFE, 9, 6)
    header += pack(
        "<117i",
        n_fat_sectors,
        n_body_sectors + 1,
        0,
        4096,
        n_body_sectors,
        1,
        n_body_sectors + 2,
        1,
        *difat[:109],
    )
    return header + body + mini_fat + directory + pack_sector_ids(difat[109:]) + fat


def biff(*sheets, from_1904: bool = False, extra_records: bytes = b"") -> bytes:
    """Build a BIFF (.xls) workbook with sheets stored in reverse tab order, appending ``extra_records`` to each."""
    strings = []

    def encode_cell(r: int, c: int, value) -> bytes:
        if isinstance(value, str):
            strings.append(value)
            return make_biff_record(0xFD, pack("<HHHI", r, c, 0, len(strings) - 1))
        if value is ERROR or isinstance(value, bool):
            return make_biff_record(
                0x205,
                pack(
                    "<HHHBB", r, c, 0, 42 if value is ERROR else value, value is ERROR
                ),
            )
        if isinstance(value, int) and abs(value) < 1 << 29:
            return make_biff_record(0x27E, pack("<HHHi", r, c, 0, value << 2 | 2))
        number, style = _to_number_and_style(value, from_1904)
        return make_biff_record(0x203, pack("<HHHd", r, c, style, number))

    def build_substream(substream_type: int, records: bytes) -> bytes:
        return (
            make_biff_record(0x809, pack("<HH12x", 0x600, substream_type))
            + records
            + make_biff_record(0x0A)
        )

    blank_record = make_biff_record(0x201, pack("<HHH", 5000, 30, 0))
    sheet_streams = [
        build_substream(
            16,
            b"".join(encode_cell(*cell) for cell in _non_null_cells(sheet))
            + blank_record
            + extra_records,
        )
        for sheet in sheets
    ]
    global_records = make_biff_record(
        0x22, pack("<H", from_1904)
    ) + _build_shared_string_table(strings)
    for format_id, code in _CUSTOM_FORMATS.items():
        global_records += make_biff_record(
            0x41E, pack("<HHB", format_id, len(code), 0) + code.encode()
        )
    global_records += b"".join(
        make_biff_record(0xE0, pack("<HH16x", 0, format_id))
        for format_id in _STYLE_FORMATS
    )

    def build_globals(globals_size: int) -> bytes:
        offsets = (
            globals_size + sum(map(len, sheet_streams[tab + 1 :]))
            for tab in range(len(sheet_streams))
        )
        return build_substream(
            5,
            b"".join(
                make_biff_record(0x85, pack("<I2xBBc", offset, 1, 0, b"S"))
                for offset in offsets
            )
            + global_records,
        )

    return _build_compound_file(
        build_globals(len(build_globals(0))) + b"".join(reversed(sheet_streams))
    )
