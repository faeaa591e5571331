"""Map the character codes of a PDF font to Unicode text and glyph widths."""

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

from tillhouse.sources.formats.pdf_objects import Document, string_bytes

# Widths of the printable ASCII characters, in thousandths of the font size, for standard fonts
# whose metrics a PDF may omit. Accented letters use the width of their base letter.
_HELVETICA_WIDTHS = """278 278 355 556 556 889 667 191 333 333 389 584 278 333 278 278 556 556 556 556 556
    556 556 556 556 556 278 278 584 584 584 556 1015 667 667 722 722 667 611 778 722 278 500 667 556
    833 722 778 667 778 722 667 611 722 667 944 667 667 611 278 278 278 469 556 333 556 556 500 556
    556 278 556 556 222 222 500 222 833 556 556 556 556 333 500 278 556 500 722 500 500 500 334 260
    334 584"""
_TIMES_WIDTHS = """250 333 408 500 500 833 778 180 333 333 500 564 250 333 250 278 500 500 500 500 500 500
    500 500 500 500 278 278 564 564 564 444 921 722 667 667 722 611 556 722 722 333 389 722 611 889
    722 722 556 722 667 556 611 722 722 944 722 722 611 333 278 333 469 500 333 444 500 444 500 444
    333 500 500 278 278 500 278 778 500 500 500 500 333 389 278 500 500 722 500 500 444 480 200 480
    541"""
# Glyph names for the digits, punctuation and accents used in sales reports.
_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
_GLYPHS = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)} | {
    "space": " ",
    "dollar": "$",
    "percent": "%",
    "ampersand": "&",
    "quotesingle": "'",
    "parenleft": "(",
    "parenright": ")",
    "comma": ",",
    "hyphen": "-",
    "period": ".",
    "slash": "/",
    "colon": ":",
    "at": "@",
    "ordfeminine": "ª",
    "ordmasculine": "º",
}
_ACCENTS = {
    "": "",
    "grave": "\u0300",
    "acute": "\u0301",
    "circumflex": "\u0302",
    "tilde": "\u0303",
    "dieresis": "\u0308",
    "cedilla": "\u0327",
}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_HEX_STRING_PATTERN = rb"<[\s0-9A-Fa-f]*>"


@dataclass(frozen=True)
class Font:
    """Unicode mappings and glyph widths by character code. Composite fonts use two-byte codes."""

    is_composite: bool
    characters: dict[int, str]
    widths: dict[int, float]
    space_width: float


def _glyph_to_unicode(name: str) -> str:
    if re.fullmatch("uni[0-9A-CEF][0-9A-F]{3}", name):
        return chr(int(name[3:], 16))
    if name[1:] in _ACCENTS:
        return unicodedata.normalize("NFC", name[:1] + _ACCENTS[name[1:]])
    return _GLYPHS.get(name, _REPLACEMENT_CHARACTER)


def _parse_font_encoding(document: Document, font: dict) -> dict[int, str]:
    encoding = document.get(font, "/Encoding", {})
    encoding = encoding if isinstance(encoding, dict) else {"/BaseEncoding": encoding}
    codec = (
        "mac_roman"
        if encoding.get("/BaseEncoding") == "/MacRomanEncoding"
        else "cp1252"
    )
    characters = dict(enumerate(bytes(range(256)).decode(codec, "replace")))
    code = 0
    for item in document.items(encoding, "/Differences"):
        if isinstance(item, str):
            characters[code] = _glyph_to_unicode(item[1:])
        code = code + 1 if isinstance(item, str) else item
    return characters


def _parse_cmap(cmap: bytes) -> dict[int, str]:
    def decode_token(token: bytes) -> str:
        return string_bytes(token).decode("utf-16-be")

    characters = {}
    for block in re.findall(rb"beginbfchar(.*?)endbfchar", cmap, re.S):
        for code, target in re.findall(
            rb"<(\w{1,4})>\s*(%s)" % _HEX_STRING_PATTERN, block
        ):
            characters[int(code, 16)] = decode_token(target)
    for block in re.findall(rb"beginbfrange(.*?)endbfrange", cmap, re.S):
        for low, high, target in re.findall(
            rb"<(\w{1,4})>\s*<(\w{1,4})>\s*(%s|\[[^]]*])" % _HEX_STRING_PATTERN, block
        ):
            codes = range(int(low, 16), int(high, 16) + 1)
            targets = [
                decode_token(token) for token in re.findall(_HEX_STRING_PATTERN, target)
            ]
            if target.startswith(b"<"):
                targets = [
                    targets[0][:-1] + chr(ord(targets[0][-1]) + n)
                    for n in range(len(codes))
                ]
            characters.update(zip(codes, targets))
    # A range may include surrogate code points, which are not valid characters.
    return {
        code: text.encode(errors="replace").decode()
        for code, text in characters.items()
    }


def _get_simple_font_widths(
    document: Document, font: dict, characters: dict[int, str]
) -> dict[int, float]:
    if declared_widths := document.items(font, "/Widths"):
        return dict(enumerate(declared_widths, document.get(font, "/FirstChar", 0)))
    font_name = document.get(font, "/BaseFont", "")
    if "Courier" in font_name:
        return dict.fromkeys(characters, 600)
    standard_widths = (
        _TIMES_WIDTHS if "Times" in font_name else _HELVETICA_WIDTHS
    ).split()
    width_by_char = {
        chr(code): int(width) for code, width in enumerate(standard_widths, ord(" "))
    }
    return {
        code: width_by_char.get(
            unicodedata.normalize("NFKD", character)[:1], width_by_char["n"]
        )
        for code, character in characters.items()
    }


def _parse_composite_font_widths(entries: list) -> dict[int, float]:
    widths, items = {}, iter(entries)
    for first_code, next_entry in zip(items, items):
        if not isinstance(next_entry, list):
            next_entry = [next(items)] * min(next_entry - first_code + 1, 1 << 16)
        widths.update(enumerate(next_entry, first_code))
    return widths


def load_font(document: Document, font: dict) -> Font:
    """Parse a PDF font dictionary into a ``Font``."""
    descendants = document.items(font, "/DescendantFonts")
    characters = {} if descendants else _parse_font_encoding(document, font)
    if isinstance(cmap := document.get(font, "/ToUnicode"), dict):
        characters |= _parse_cmap(document.content(cmap))
    if not characters:
        raise ValueError("a composite font does not say which characters it prints")
    if descendants:
        default_width = document.get(descendants[0], "/DW", 1000)
        widths = defaultdict(
            lambda: default_width,
            _parse_composite_font_widths(document.items(descendants[0], "/W")),
        )
    else:
        widths = defaultdict(float, _get_simple_font_widths(document, font, characters))
    space_width = next(
        (widths[code] for code, text in characters.items() if text == " "), 0
    )
    return Font(
        bool(descendants),
        defaultdict(lambda: _REPLACEMENT_CHARACTER, characters),
        widths,
        space_width or 250,
    )
