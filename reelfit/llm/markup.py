"""Lenient single-pass HTML parser that extracts visible elements and their text."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements have no content; the content of non-text elements is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_REGEX = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){_ATTRIBUTES_REGEX}
          (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_REGEX})>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,})")


class Element:
    """An HTML element whose `children` are elements and decoded text nodes."""

    __slots__ = ("tag", "parent", "children", "_attributes")

    def __init__(self, tag: str, attributes: str, parent: "Element | None") -> None:
        self.tag = tag
        self.parent = parent
        self._attributes = attributes
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes, keyed by lowercase name."""
        if isinstance(self._attributes, str):
            matches = (
                _ATTRIBUTE_PATTERN.findall(self._attributes) if self._attributes else ()
            )
            self._attributes = {
                name.lower(): "".join(value) for name, *value in matches
            }
        return self._attributes


def parse(page: str | None) -> list[Element]:
    """Parse any string as HTML. Return the root, then all elements, parents before children."""
    elements = [current := Element("body", "", None)]
    open_counts: Counter[str] = Counter()
    block_stack = [current]

    def close_element(tag: str) -> Element:
        element = current
        while True:
            open_counts[element.tag] -= 1
            if element is block_stack[-1]:
                block_stack.pop()
            if element.tag == tag:
                return element.parent
            element = element.parent

    tokens = iter(
        [
            *_MARKUP_PATTERN.split((page or "").removeprefix("\ufeff")),
            None,
            None,
            None,
            None,
        ]
    )
    for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5, strict=True):
        if text:
            current.children.append(decode_references(text) if "&" in text else text)
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if is_end_tag:
            if tag in HEADING_TAGS and block_stack[-1].tag in HEADING_TAGS:
                tag = block_stack[-1].tag
            current = close_element(tag) if open_counts[tag] else current
            continue
        while (
            tag in BLOCK_TAGS
            and tag != "br"
            and block_stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            current = close_element(block_stack[-1].tag)
        if tag == "a" and open_counts[tag]:
            current = close_element(tag)
        elements.append(element := Element(tag, attributes, current))
        if tag not in _NON_TEXT_TAGS:
            current.children.append(element)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            current = element
            open_counts[tag] += 1
            if tag in BLOCK_TAGS:
                block_stack.append(element)
    return elements


def split_at_block_boundaries(chunks: Iterable[str]) -> Iterator[str]:
    """Re-split a chunked page into similarly sized segments that can be parsed independently."""
    buffer, carryover_length = "", 0
    for chunk in filter(None, chunks):
        # If a block is longer than a chunk, rescan it only after the buffer has doubled.
        if len(buffer) > 2 * carryover_length:
            boundary = _last_block_start(buffer)
            yield buffer[:boundary]
            buffer, carryover_length = buffer[boundary:], len(buffer) - boundary
        buffer += chunk
    yield buffer


def _last_block_start(page: str) -> int:
    start, non_text_depth = 0, 0
    for match in _MARKUP_PATTERN.finditer(page):
        _, is_end_tag, tag, attributes = match.groups("")
        if (tag := tag.lower()) in _NON_TEXT_TAGS and not attributes.endswith("/"):
            non_text_depth = max(non_text_depth + (-1 if is_end_tag else 1), 0)
        elif tag in BLOCK_TAGS and not is_end_tag and not non_text_depth:
            start = match.start()
    return start


def extract_text(root: Element) -> str:
    """Return the text under `root`, one line per block, with whitespace collapsed."""
    lines = "".join(_iter_text_fragments(root)).split("\0")
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


def extract_title(page: str) -> str | None:
    """Return the text of the page's title element, or None if there is none."""
    match = _TITLE_PATTERN.search(page)
    return match and " ".join(decode_references(match[1]).split())


def _iter_text_fragments(root: Element) -> Iterator[str]:
    """Yield NUL-free text nodes in document order, with a NUL delimiter at each block boundary."""
    stack: list[Element | str | None] = root.children[::-1]
    while stack:
        node = stack.pop()
        if node is None:
            yield "\0"
        elif isinstance(node, str):
            yield node.replace("\0", "")
        else:
            if node.tag in BLOCK_TAGS:
                yield "\0"
                stack.append(None)
            stack += node.children[::-1]


def decode_references(text: str) -> str:
    """Decode the HTML character references in `text`."""
    # Python rejects integers with thousands of digits, so truncate overlong references first.
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(lambda m: f"&#{m[1].lstrip('0')[:9] or 0}", text)
    )
