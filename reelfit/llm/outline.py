"""Represent a web page as a tree of blocks whose leaves are lines of text."""

import re
from collections.abc import Callable, Container, Iterator, Mapping

from reelfit.llm.markup import BLOCK_TAGS, HEADING_TAGS, Element, parse, extract_title

# Elements used for authored content. The empty tag marks a line with no element of its own.
PROSE_TAGS = HEADING_TAGS | {
    "",
    *"blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split(),
}

_LINK_DENSITY_THRESHOLD = 0.7
_DIGITS_PATTERN = re.compile(r"\d+")
_END_OF_BLOCK, _END_OF_LINK = object(), object()


class Block:
    """A tree node holding either a single line of `text` or child blocks in `inner`.

    It contains `size` characters, of which `linked` are anchor text from `n_links` links. `start`
    is its index in the page's block list, and its descendants extend up to `end` (exclusive).
    """

    __slots__ = "tag attributes outer inner text size linked n_links start end".split()

    def __init__(
        self, tag: str, attributes: Mapping[str, str], parent: "Block | None", start: int
    ) -> None:
        self.tag, self.attributes, self.outer = tag, attributes, parent
        self.inner: list[Block] = []
        self.text, self.size, self.linked, self.n_links = "", 0, 0, 0
        self.start, self.end = start, start + 1

    @property
    def kind(self) -> str:
        """The tag and CSS classes, with instance-specific digits stripped from the classes."""
        classes = self.attributes.get("class")
        return f"{self.tag} {_DIGITS_PATTERN.sub('', classes)}" if classes else self.tag

    @property
    def is_links(self) -> bool:
        """Whether the block's link density exceeds the threshold."""
        return self.linked > _LINK_DENSITY_THRESHOLD * self.size

    def holds(self, other: "Block") -> bool:
        """Return whether `other` is this block or one of its descendants."""
        return self.start <= other.start < self.end

    def lineage(self) -> Iterator["Block"]:
        """Yield this block and then its ancestors up to the root."""
        block = self
        while block is not None:
            yield block
            block = block.outer


class Outline:
    """The `title` and `blocks` of any string parsed as HTML, minus elements matching `should_skip`.

    Blocks are in document order. The first is the root, the only block that may contain no text.
    """

    def __init__(self, html: str | None, should_skip: Callable[[Element], bool]) -> None:
        self.title = extract_title(html or "") or ""
        self.blocks = [current := Block("body", {}, None, 0)]
        stack = [_END_OF_BLOCK, *reversed(parse(html)[0].children)]
        fragments, link_chars, n_links, link_depth = [], 0, 0, 0
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                link_chars += len(node.strip()) if link_depth else 0
            elif node is _END_OF_LINK:
                link_depth -= 1
            elif node is _END_OF_BLOCK or node.tag in BLOCK_TAGS:
                if fragments:
                    self._add_line(current, "".join(fragments), link_chars, n_links)
                    fragments, link_chars, n_links = [], 0, 0
                if node is _END_OF_BLOCK:
                    current = self._close(current)
                elif node.children and not should_skip(node):
                    current = Block(node.tag, node.attributes(), current, len(self.blocks))
                    self.blocks.append(current)
                    stack += _END_OF_BLOCK, *reversed(node.children)
            elif not should_skip(node):
                if node.tag == "a" and "href" in node.attributes():
                    link_depth, n_links = link_depth + 1, n_links + 1
                    stack.append(_END_OF_LINK)
                stack += reversed(node.children)

    def lines(self, excluded: Container[Block] = ()) -> list[Block]:
        """Return the page's lines, omitting the `excluded` blocks and their descendants."""
        lines, idx = [], 0
        while idx < len(self.blocks):
            if (block := self.blocks[idx]) in excluded:
                idx = block.end
                continue
            if block.text:
                lines.append(block)
            idx += 1
        return lines

    def _add_line(self, parent: Block, text: str, link_chars: int, n_links: int) -> None:
        if text := " ".join(text.replace("\0", "").split()):
            self.blocks.append(line := Block("", {}, parent, len(self.blocks)))
            line.text, line.size, line.linked, line.n_links = text, len(text), link_chars, n_links
            self._close(line)

    def _close(self, block: Block) -> Block | None:
        """Attach a completed block to its parent, or drop it if empty, and return the parent."""
        if (parent := block.outer) and len(block.inner) == 1 and not block.inner[0].tag:
            block.text, block.inner = self.blocks.pop().text, []
        block.end = len(self.blocks)
        if parent and not block.size:
            self.blocks.pop()
        elif parent:
            parent.inner.append(block)
            parent.size += block.size
            parent.linked += block.linked
            parent.n_links += block.n_links
        return parent
