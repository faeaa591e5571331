"""Helpers for building small test PDFs."""

import random
import re
import zlib

COURIER = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>"
)
CHARACTER_WIDTH = 6
LINE_HEIGHT = 12
PAGE_HEIGHT = 800


def make_pdf_stream(data: bytes, entries: bytes = b"", compress: bool = False) -> bytes:
    if compress:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def encode_pdf_string(text: str) -> bytes:
    return b"(%s)" % b"".join(
        b"\\%03o" % c if c > 126 or c in b"()\\" else bytes([c])
        for c in text.encode("cp1252")
    )


def make_pdf(
    *contents: bytes,
    font: bytes = COURIER,
    shared: bytes = b"null",
    page_entries: bytes = b"",
    compress: bool = False,
    pack_objects: bool = False,
) -> bytes:
    """Build a PDF with one page per content stream, stored in reverse. ``shared`` is object 4, also named ``/X``."""
    page_object_ids = range(10 + 2 * len(contents), 10, -2)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /MediaBox [0 0 900 %d] /Resources << /Font << /F 3 0 R >> "
        b"/XObject << /X 4 0 R >> >> >>"
        % (b" ".join(b"%d 0 R" % n for n in page_object_ids), PAGE_HEIGHT),
        3: font,
        4: shared,
    }
    for object_id, content in zip(page_object_ids, contents):
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R %s >>" % (
            object_id + 1,
            page_entries,
        )
        objects[object_id + 1] = make_pdf_stream(content, compress=compress)
    trailer = b"trailer\n<< /Root 1 0 R >>\n"
    if pack_objects:
        index = b"1 0 2 %d " % len(objects[1])
        packed = index + objects.pop(1) + objects.pop(2)
        objects[5] = make_pdf_stream(
            packed, b"/Type /ObjStm /N 2 /First %d" % len(index), compress=True
        )
        objects[6], trailer = make_pdf_stream(b"", b"/Type /XRef /Root 1 0 R"), b""
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in sorted(objects.items())
    )
    return b"%PDF-1.5\n" + body + trailer + b"startxref\n0\n%%EOF\n"


def drawn(page_text: str, method: str = "Tm") -> bytes:
    """Build a content stream that renders text in 10-point Courier, using offsets instead of space characters."""
    lines = page_text.split("\n")
    if method == "TJ":
        text_arrays = (
            b"".join(
                b"%d %s " % (-600 * len(gap), encode_pdf_string(word))
                for gap, word in re.findall(r"( *)([^ ]+)", line)
            )
            for line in lines
        )
        operations = b"%d TL 0 %d Td " % (LINE_HEIGHT, PAGE_HEIGHT) + b"".join(
            b"T* [%s] TJ\n" % line for line in text_arrays
        )
        return b"BT /F 10 Tf %s ET" % operations
    words = [
        (
            word.start() * CHARACTER_WIDTH,
            PAGE_HEIGHT - (line_no + 1) * LINE_HEIGHT,
            word[0],
        )
        for line_no, line in enumerate(lines)
        for word in re.finditer("[^ ]+", line)
    ]
    random.Random(0).shuffle(words)
    if method == "Tm":
        operations = (
            b"1 0 0 1 %d %d Tm <%s> Tj" % (x, y, word.encode("cp1252").hex().encode())
            for x, y, word in words
        )
    else:
        word_pairs = zip([(0, 0), *words], words)
        operations = (
            b"%d %d Td %s Tj" % (x - prev[0], y - prev[1], encode_pdf_string(word))
            for prev, (x, y, word) in word_pairs
        )
    return b"BT /F 10 Tf %s ET" % b"\n".join(operations)


def make_report_pdf(*page_texts: str) -> bytes:
    return make_pdf(*map(drawn, page_texts), compress=True)


def sale_line(
    number, day: str = "01/03/2024", amount: str = "10,00", customer: str = "Rui Dias"
) -> str:
    return f"{customer}    Venda   {day}  {number}    R$ {amount}   R$ 0,50   R$ 0,10"
