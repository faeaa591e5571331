"""A lenient HTML parser that produces elements and text blocks, with a digest for every subtree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

# Void elements have no content, raw text elements contain no markup, and inline elements do not end a text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby"
    " s samp small span strike strong sub sup svg time tt u var wbr".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:-->|\Z)) | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{9,}+|(&#)0+(?=[0-9])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``digest`` hashes the subtree's tags and text, but not attributes, which often vary by page."""

    tag: str
    raw_attributes: str
    parent: "Element | None"
    digest: int = 0
    n_chars: int = 0
    link_chars: int = 0

    @property
    def is_inline(self) -> bool:
        return self.tag in _INLINE_TAGS

    def attributes(self) -> dict[str, str]:
        return {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(self.raw_attributes.lower())
        }


class Page:
    """A parsed HTML page.

    ``elements`` are in document order, so parents precede their children. Each block is a list of (element, text).
    """

    def __init__(self, html: str):
        self.elements, self.blocks = [], [[]]
        self._open = []
        self._contents = []
        self._open_tags = Counter()
        self._push("", "")
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            if (tag := tag.lower()) in _RAW_TEXT_TAGS:
                end_match = (
                    None
                    if is_end_tag
                    else re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                        html, pos
                    )
                )
                pos = end_match.start() if end_match else pos
            elif tag not in ("", "html", "head", "body"):
                self._end(tag) if is_end_tag else self._start(tag, attributes)
        self._add_text(html[pos:])
        while self._open:
            self._pop()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_CHARREF_PATTERN.sub(lambda match: match[1] or "&#65533", text)
            )
        self.blocks[-1].append((self._open[-1], text))
        if text := text.strip():
            self._open[-1].n_chars += len(text)
            self._contents[-1].append(text)

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag not in _INLINE_TAGS and not self._open_tags["svg"]:
            self._end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._pop()
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._push(tag, attributes)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace. Two separated only by whitespace end the current block."""
        last_text = next(
            (
                text
                for _, text in reversed(self.blocks[-1])
                if text == "\v" or text.strip()
            ),
            None,
        )
        self._end_block() if last_text == "\v" else self._add_text("\v")

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open_tags["svg"]:
            self._end_block()
        # An unmatched end tag closes no element, and an inline end tag does not cross a block boundary.
        while self._open_tags[tag] and (
            tag not in _INLINE_TAGS or tag == "svg" or self._open[-1].is_inline
        ):
            if self._pop().tag == tag:
                break

    def _push(self, tag: str, attributes: str) -> None:
        self.elements.append(
            Element(tag, attributes, self._open[-1] if self._open else None)
        )
        self._open.append(self.elements[-1])
        self._contents.append([tag])
        self._open_tags[tag] += 1

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.digest = (
            xxhash.xxh3_64_intdigest("\0".join(self._contents.pop()).encode()) >> 1
        )
        if element.tag == "a" and "href" in element.raw_attributes.lower():
            element.link_chars = element.n_chars
        if element.parent and element.n_chars:
            element.parent.n_chars += element.n_chars
            element.parent.link_chars += element.link_chars
            self._contents[-1].append(str(element.digest))
        return element
