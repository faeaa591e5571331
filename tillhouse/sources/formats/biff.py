"""Read cells from the first sheet of a legacy workbook: BIFF8 in a compound file (MS-XLS, MS-CFB)."""

from collections.abc import Iterator, Sequence
from io import BytesIO
from struct import iter_unpack, pack, unpack, unpack_from

from tillhouse.sources.formats.values import (
    Cell,
    PositionedCell,
    boolean_cell,
    is_date_format,
    number_cell,
)

# Record types.
FORMULA = 0x06
EOF = 0x0A
DATEMODE = 0x22
FILEPASS = 0x2F
CONTINUE = 0x3C
BOUNDSHEET = 0x85
MULRK = 0xBD
XF = 0xE0
SST = 0xFC
LABELSST = 0xFD
NUMBER = 0x203
LABEL = 0x204
BOOLERR = 0x205
STRING = 0x207
RK = 0x27E
FORMAT = 0x41E
BOF = 0x809
# Display text for each cell error code.
ERRORS = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
}
FREE_SECTOR, END_OF_CHAIN = -1, -2


def _unpack_integers(data: bytes) -> tuple[int, ...]:
    return unpack(f"<{len(data) // 4}i", data)


def _split(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _read_sector_chain(
    sectors: list[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    chain = []
    while sector_id != END_OF_CHAIN:
        if sector_id < 0 or len(chain) >= len(sectors):
            raise ValueError("a chain of sectors is broken")
        chain.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(chain)


def _extract_workbook_stream(payload: bytes) -> bytes:
    """Extract the Workbook stream from a compound file, a FAT-style container of sector chains."""
    (
        sector_shift,
        directory_start,
        mini_cutoff,
        mini_fat_start,
        difat_sector,
        n_difat_sectors,
    ) = unpack_from("<H16xi4xii4xii", payload, 30)
    sectors = _split(payload, 1 << sector_shift)[1:]
    fat_sectors = list(_unpack_integers(payload[76:512]))
    for _ in range(min(n_difat_sectors, len(sectors))):
        *difat_entries, difat_sector = _unpack_integers(sectors[difat_sector])
        fat_sectors += difat_entries
    if len(payload) % (1 << sector_shift) or max(fat_sectors) >= len(sectors):
        raise ValueError("the file is cut short")
    fat = _unpack_integers(
        b"".join(sectors[sector_id] for sector_id in fat_sectors if sector_id >= 0)
    )
    if set(fat[len(sectors) :]) - {FREE_SECTOR}:
        raise ValueError("the file is cut short")

    root, *entries = _split(_read_sector_chain(sectors, fat, directory_start), 128)
    streams = {
        entry[:64].decode("utf-16-le", "replace").split("\0")[0].lower(): entry
        for entry in entries
    }
    start, length = unpack_from("<iI", streams["workbook"], 116)
    if length < mini_cutoff:
        mini_stream = _read_sector_chain(sectors, fat, unpack_from("<i", root, 116)[0])
        sectors, fat = _split(mini_stream, 64), _unpack_integers(
            _read_sector_chain(sectors, fat, mini_fat_start)
        )
    return _read_sector_chain(sectors, fat, start)[:length]


def _read_records(stream: bytes, offset: int) -> list[tuple[int, list[bytes]]]:
    """Read a substream's records, grouping each with its CONTINUE records and skipping embedded charts."""
    if unpack_from("<H2xH", stream, offset) != (BOF, 0x600):
        raise ValueError("not a BIFF8 workbook")
    records, depth = [], 0
    while True:
        record_type, length = unpack_from("<HH", stream, offset)
        offset += 4 + length
        depth += (record_type == BOF) - (record_type == EOF)
        if depth == 0:
            return records
        if depth == 1 and record_type == CONTINUE:
            records[-1][1].append(stream[offset - length : offset])
        elif depth == 1:
            records.append((record_type, [stream[offset - length : offset]]))


def _read_strings(parts: list[bytes], start: int, count: int = 1) -> list[str]:
    """Read ``count`` strings. A string split across records has a new character width flag in each continuation."""
    buffer = BytesIO(b"".join(parts))
    part_lengths = [len(part) for part in reversed(parts)]
    buffer.seek(start)
    strings, part_end = [], 0
    for _ in range(count):
        remaining_chars, flags = unpack("<HB", buffer.read(3))
        trailer_size = 4 * unpack("<H", buffer.read(2))[0] if flags & 8 else 0
        trailer_size += unpack("<I", buffer.read(4))[0] if flags & 4 else 0
        utf16_bytes = b""
        while remaining_chars:
            while part_end < buffer.tell():
                part_end += part_lengths.pop()
            char_width = 1 + (flags & 1)
            raw = buffer.read(
                min(remaining_chars * char_width, part_end - buffer.tell())
            )
            utf16_bytes += (
                raw if char_width == 2 else raw.decode("latin-1").encode("utf-16-le")
            )
            if remaining_chars := remaining_chars - len(raw) // char_width:
                (flags,) = buffer.read(1)
        buffer.read(trailer_size)
        strings.append(utf16_bytes.decode("utf-16-le", "replace"))
    return strings


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or truncated double, with a divide-by-100 flag."""
    value = float(bits >> 2) if bits & 2 else unpack("<d", pack("<ii", 0, bits & ~3))[0]
    return value / 100 if bits & 1 else value


def _boolean_or_error(value: int, is_error: bool) -> Cell:
    return ("error", ERRORS.get(value, "#N/A")) if is_error else boolean_cell(value)


def first_sheet_cells(payload: bytes) -> Iterator[PositionedCell]:
    """Yield ``(row, column, cell)`` for each populated cell in the first sheet."""
    stream = _extract_workbook_stream(payload)
    sheet_offsets, shared_strings, custom_formats, style_format_ids, from_1904 = (
        [],
        [],
        {},
        [],
        False,
    )
    for record_type, parts in _read_records(stream, 0):
        body = parts[0]
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == DATEMODE:
            from_1904 = bool(body[0])
        elif record_type == FORMAT:
            (custom_formats[unpack_from("<H", body)[0]],) = _read_strings(parts, 2)
        elif record_type == XF:
            style_format_ids += unpack_from("<H", body, 2)
        elif record_type == SST:
            shared_strings = _read_strings(parts, 8, unpack_from("<I", body, 4)[0])
        elif record_type == BOUNDSHEET and body[5] == 0:
            sheet_offsets += unpack_from("<I", body)
    is_date = {
        style: is_date_format(format_id, custom_formats)
        for style, format_id in enumerate(style_format_ids)
    }

    for record_type, parts in _read_records(stream, sheet_offsets[0]):
        body = parts[0]
        if record_type == LABELSST:
            row, col, index = unpack_from("<HH2xI", body)
            yield row, col, ("text", shared_strings[index])
        elif record_type in (RK, MULRK):
            row, first_col = unpack_from("<HH", body)
            numbers = iter_unpack(
                "<Hi", body[4:10] if record_type == RK else body[4:-2]
            )
            for col, (style, bits) in enumerate(numbers, first_col):
                yield row, col, number_cell(
                    _decode_rk_number(bits), is_date.get(style), from_1904
                )
        elif record_type == NUMBER or (
            record_type == FORMULA and body[12:14] != b"\xff\xff"
        ):
            row, col, style, value = unpack_from("<HHHd", body)
            yield row, col, number_cell(value, is_date.get(style), from_1904)
        elif record_type == BOOLERR:
            row, col, value, is_error = unpack_from("<HH2xBB", body)
            yield row, col, _boolean_or_error(value, is_error)
        elif record_type == LABEL:
            yield *unpack_from("<HH", body), ("text", *_read_strings(parts, 6))
        elif record_type == FORMULA:
            row, col, result_type, value = unpack_from("<HH2xBxB", body)
            if result_type in (1, 2):
                yield row, col, _boolean_or_error(value, is_error=result_type == 2)
        elif record_type == STRING:
            # A STRING record holds the preceding formula's text result and has no position, so reuse the formula's.
            yield row, col, ("text", *_read_strings(parts, 0))
