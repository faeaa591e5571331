"""Extract text fragments and their positions from PDF pages."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from struct import unpack

from tillhouse.sources.formats.pdf_fonts import Font, load_font
from tillhouse.sources.formats.pdf_objects import Document, string_bytes, tokens

Matrix = tuple[float, float, float, float, float, float]
TextFragment = tuple[float, float, float, float, float, str]

_IDENTITY_MATRIX = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
_OPERAND_START = frozenset(b"+-.0123456789(</")
_INLINE_IMAGE = re.compile(rb"(?<!\S)BI\s+/.*?\sID\s.*?\sEI(?!\S)", re.S)
_TEXT_STATE_OPERATORS = {
    b"TL": "leading",
    b"Tc": "letter_gap",
    b"Tw": "word_gap",
    b"Tz": "stretch",
}


@dataclass
class _GraphicsState:
    to_page: Matrix
    font: Font | None = None
    size: float = 0.0
    leading: float = 0.0
    letter_gap: float = 0.0
    word_gap: float = 0.0
    stretch: float = 100.0


def _multiply_matrices(left: Matrix, right: Matrix) -> Matrix:
    (a, b, c, d, e, f), (g, h, i, j, k, m) = left, right
    return (
        a * g + b * i,
        a * h + b * j,
        c * g + d * i,
        c * h + d * j,
        e * g + f * i + k,
        e * h + f * j + m,
    )


def _translate_matrix(matrix: Matrix, x: float, y: float) -> Matrix:
    a, b, c, d, e, f = matrix
    return a, b, c, d, x * a + y * c + e, x * b + y * d + f


def _show_text(
    operands: list[bytes],
    state: _GraphicsState,
    line_matrix: Matrix,
    offset: float,
    fragments: list,
) -> float:
    """Append the string operands to ``fragments`` and return the updated offset along the line."""
    font = state.font
    horizontal_scale = state.stretch / 100
    glyph_scale = state.size / 1000
    a, b, c, d, x, y = _multiply_matrices(line_matrix, state.to_page)
    font_size = abs(state.size) * math.hypot(c, d)
    space_width = abs(font.space_width * glyph_scale * horizontal_scale) * math.hypot(
        a, b
    )
    for token in operands:
        if token[0] not in b"(<":
            offset -= float(token) * glyph_scale * horizontal_scale
            continue
        data = string_bytes(token)
        codes = unpack(f">{len(data) // 2}H", data) if font.is_composite else data
        width = (
            sum(map(font.widths.__getitem__, codes)) * glyph_scale
            + len(codes) * state.letter_gap
        )
        width += 0 if font.is_composite else data.count(b" ") * state.word_gap
        start = offset
        offset = offset + width * horizontal_scale
        geometry = y + start * b, x + start * a, x + offset * a, font_size, space_width
        if not math.isfinite(sum(geometry)):
            raise ValueError("text is drawn at no finite position")
        if codes:
            fragments.append(
                (*geometry, "".join(map(font.characters.__getitem__, codes)))
            )
    return offset


def _parse_content_stream(
    document: Document,
    content: bytes,
    resources: dict,
    state: _GraphicsState,
    font_cache: dict,
) -> list[TextFragment]:
    """Extract text fragments from a content stream, ignoring operators that only paint graphics."""
    fragments = []
    operands = []
    state_stack = []
    line_matrix = _IDENTITY_MATRIX
    offset = 0.0
    for token in tokens(
        _INLINE_IMAGE.sub(b" ", content) if b"BI" in content else content
    ):
        if token[0] in _OPERAND_START:
            operands.append(token)
            continue
        if token[0] in b"[]%":
            continue
        match token:
            case b"Tj" | b"TJ":
                offset = _show_text(operands, state, line_matrix, offset, fragments)
            case b"Td" | b"TD":
                line_matrix = _translate_matrix(
                    line_matrix, float(operands[0]), float(operands[1])
                )
                offset = 0.0
                state.leading = -float(operands[1]) if token == b"TD" else state.leading
            case b"Tm" | b"BT":
                line_matrix = tuple(map(float, operands)) or _IDENTITY_MATRIX
                offset = 0.0
            case b"T*":
                line_matrix = _translate_matrix(line_matrix, 0.0, -state.leading)
                offset = 0.0
            case b"'" | b'"':
                if token == b'"':
                    state.word_gap, state.letter_gap = map(float, operands[:2])
                line_matrix = _translate_matrix(line_matrix, 0.0, -state.leading)
                offset = _show_text(operands[-1:], state, line_matrix, 0.0, fragments)
            case b"Tf":
                font = document.get(
                    document.get(resources, "/Font"), operands[0].decode("latin-1")
                )
                if id(font) not in font_cache:
                    font_cache[id(font)] = load_font(document, font)
                state.font, state.size = font_cache[id(font)], float(operands[1])
            case b"TL" | b"Tc" | b"Tw" | b"Tz":
                setattr(state, _TEXT_STATE_OPERATORS[token], float(operands[0]))
            case b"cm":
                state.to_page = _multiply_matrices(
                    tuple(map(float, operands)), state.to_page
                )
            case b"q":
                state_stack.append(replace(state))
            case b"Q" if state_stack:
                state = state_stack.pop()
            case b"Do":
                xobject = document.get(
                    document.get(resources, "/XObject"), operands[0].decode("latin-1")
                )
                if xobject.get("/Subtype") == "/Form":
                    to_page = _multiply_matrices(
                        document.get(xobject, "/Matrix", _IDENTITY_MATRIX),
                        state.to_page,
                    )
                    form_resources = document.get(xobject, "/Resources", resources)
                    form_state = replace(state, to_page=to_page)
                    fragments += _parse_content_stream(
                        document,
                        document.content(xobject),
                        form_resources,
                        form_state,
                        font_cache,
                    )
        operands = []
    return fragments


def _iter_pages(document: Document, node: dict, inherited: dict) -> Iterator[dict]:
    if "/Kids" not in node:
        yield inherited | node
    for child in document.items(node, "/Kids"):
        yield from _iter_pages(document, child, inherited | node)


def extract_page_fragments(payload: bytes) -> Iterator[list[TextFragment]]:
    """Yield each page's text fragments, with coordinates relative to the top-left corner after page rotation."""
    document, font_cache = Document(payload), {}
    for page in _iter_pages(
        document, document.get(document.get(document.trailer, "/Root"), "/Pages"), {}
    ):
        left, bottom, right, top = document.items(page, "/MediaBox")
        page_matrix = {
            0: (1, 0, 0, -1, -left, top),
            90: (0, 1, 1, 0, -bottom, -left),
            180: (-1, 0, 0, 1, right, -bottom),
            270: (0, -1, -1, 0, top, right),
        }[document.get(page, "/Rotate", 0) % 360]
        content = b"\n".join(map(document.content, document.items(page, "/Contents")))
        yield _parse_content_stream(
            document,
            content,
            document.get(page, "/Resources", {}),
            _GraphicsState(page_matrix),
            font_cache,
        )
