"""Extract the main article from an HTML page, using only that page.

The article spans the headline, the longest body of text near it, and any blocks that continue that
body. Blocks within this range are kept unless a rule excludes them.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate, islice, pairwise, takewhile

from reelfit.llm.furniture import (
    is_boilerplate,
    is_header,
    is_hidden,
    is_hidden_or_inline_advert,
    is_main,
    may_hold_content,
)
from reelfit.llm.markup import HEADING_TAGS
from reelfit.llm.outline import PROSE_TAGS, Block, Outline

_LIST_TAGS = frozenset("ol table td ul".split())
_TITLE_TAGS = frozenset("h1 h2 h3".split())

# Maximum length of a line treated as the author or date label of an entry, such as a user comment.
_MAX_LABEL_LENGTH = 48

# Penalty applied to a body candidate's text length for each heading or other text between the
# headline and that candidate.
_DISTANCE_PENALTY = 3


class ArticleExtractor(Outline):
    """A page outline that supports article extraction.

    With `markup_rules` it relies on semantic markup, such as nav and article tags or a comments
    class. Otherwise it uses only the positions of headings, paragraphs and links.
    """

    def __init__(self, html: str | None, markup_rules: bool = True) -> None:
        super().__init__(
            html, is_hidden_or_inline_advert if markup_rules else is_hidden
        )
        self._markup_rules = markup_rules

    def article(self, deleted: Collection[Block] = ()) -> list[Block]:
        """Return the article's lines, ignoring the `deleted` blocks."""
        excluded = {*deleted, *self._furniture(self.lines(deleted))}
        if self._markup_rules:
            excluded |= {*self._site_headers(self.lines(excluded)), *self._replies()}
        lines = self.lines(excluded)
        headline = self._headline(lines)
        body = self._declared("article", headline)
        if body is None or all(x.tag in HEADING_TAGS for x in lines if body.holds(x)):
            body = self._body(lines, headline) or body
        if body is None:
            return [
                line
                for line in lines
                if headline is None or line.start >= headline.start
            ]
        article_element = self._declared("article", body)
        if article_element and article_element.holds(headline or body):
            start, end = article_element.start, _find_article_end(article_element).end
        else:
            headline = headline or self._lesser_headline(lines, body)
            start, end = self._extent(headline, article_element or body, excluded)
            start = self._opening(headline, lines).start if headline else start
        lines = [line for line in lines if start <= line.start < end]
        # Drop trailing headings that have later siblings, since they introduce excluded content.
        while (
            lines[1:2]
            and lines[-1].tag in HEADING_TAGS
            and lines[-1].end < lines[-1].outer.end
        ):
            lines.pop()
        return lines

    def _furniture(self, lines: Sequence[Block]) -> Iterator[Block]:
        """Yield link lists and blocks marked up as boilerplate, unless they wrap the article."""
        root = self.blocks[0]
        headline = self._headline(lines)
        candidates = []
        headings = [line for line in lines if line.tag in HEADING_TAGS]
        top_heading = headline or min(
            headings, key=lambda heading: heading.tag, default=root
        )
        for block in self.blocks[1:]:
            is_list = (
                block.n_links > 1
                if block.tag in _LIST_TAGS
                else block.tag not in PROSE_TAGS
            )
            if is_list and block.is_links and not (headline and block.holds(headline)):
                yield block
            elif self._markup_rules and is_boilerplate(block):
                has_most_text = (
                    2 * (block.size - block.linked) > root.size - root.linked
                )
                is_wrapper = (
                    block.tag == "form" and not headings and len(block.inner) > 1
                )
                if not (has_most_text and (is_wrapper or block.holds(top_heading))):
                    candidates.append(block)
        if candidates:
            yield from {*candidates} - {*self._wrappers(candidates, lines, headline)}

    def _wrappers(
        self,
        candidates: Sequence[Block],
        lines: Sequence[Block],
        headline: Block | None,
    ) -> Iterator[Block]:
        """Yield blocks that wrap the article, even if they are boilerplate `candidates`.

        These are the main content element and its ancestors, plus ambiguous candidates that contain
        the first two paragraphs after the headline and either the headline or most of the text.
        """
        if main := next(filter(is_main, self.blocks), None):
            yield from main.lineage()
        if not (headline and (ambiguous := {*filter(may_hold_content, candidates)})):
            return
        possible_lines = {*self.lines({*candidates} - ambiguous)}
        certain_lines = {*self.lines({*candidates})}
        body_lines = [
            x
            for x in lines
            if x.start > headline.start and x in possible_lines and _is_body_text(x)
        ]
        cumulative_sizes = [0, *accumulate(line.size for line in body_lines)]
        outside_size = sum(line.size for line in body_lines if line in certain_lines)
        for block in ambiguous:
            n_contained = bisect_left(
                body_lines, block.end, key=lambda line: line.start
            )
            has_first_paragraphs = n_contained > 1 and block.holds(body_lines[0])
            if has_first_paragraphs and (
                block.holds(headline) or cumulative_sizes[n_contained] > outside_size
            ):
                yield block

    def _site_headers(self, lines: Sequence[Block]) -> Iterator[Block]:
        """Yield headers outside the content, except one with a headline followed by the text."""
        headline, content_end = self._headline(lines), 0
        for block in self.blocks:
            if block.tag in ("article", "main", "section"):
                content_end = max(content_end, block.end)
            elif block.start < content_end or not is_header(block):
                continue
            elif not (headline and block.holds(headline)):
                yield block
            elif not self._opens_title(headline):
                next_index = bisect_left(lines, block.end, key=lambda line: line.start)
                if (
                    headline.is_links
                    or next_index == len(lines)
                    or lines[next_index].tag in ("h1", "h2")
                ):
                    yield block

    def _replies(self) -> Iterator[Block]:
        """Yield comments: article elements nested after the outer article's first paragraph."""
        outer_end, seen_paragraph = 0, False
        for block in self.blocks:
            if block.tag != "article":
                seen_paragraph |= block.tag == "p"
            elif block.start >= outer_end:
                outer_end, seen_paragraph = block.end, False
            elif seen_paragraph:
                yield block

    def _headline(self, lines: Sequence[Block]) -> Block | None:
        """Return the longest heading found in the page title, falling back to the longest h1.

        The title may be just the site name, which is detected by a longer h1 later in the page.
        """
        headings = sorted(
            (x for x in lines if x.tag in HEADING_TAGS), key=lambda x: -x.size
        )
        matches = (
            x for x in headings if 3 * x.size > len(self.title) and x.text in self.title
        )
        title_match = next(matches, None)
        longest_h1 = next((x for x in headings if x.tag == "h1"), None)
        if title_match and longest_h1 and not self._opens_title(title_match):
            is_site_name = (
                longest_h1.start > title_match.start
                and longest_h1.size > title_match.size
            )
            return longest_h1 if is_site_name else title_match
        return title_match or longest_h1

    def _opens_title(self, heading: Block) -> bool:
        return self.title.startswith(heading.text) and self.title != heading.text

    def _lesser_headline(self, lines: Sequence[Block], body: Block) -> Block | None:
        """Find a fallback headline: an h2 or title that starts the body or a close ancestor."""
        for container in islice(body.lineage(), 3):
            first_line = next(line for line in lines if container.holds(line))
            if (
                first_line.tag == "h2"
                or first_line.text == self.title
                or "title" in first_line.kind.split()
            ):
                return first_line
        return None

    def _opening(self, headline: Block, lines: Sequence[Block]) -> Block:
        """Return the article's start: an earlier section, lead-in paragraphs or the headline."""
        main = self._declared("main", headline)
        parent = headline.outer
        for line, next_line in pairwise(lines):
            if line.start >= headline.start:
                break
            if (
                line.tag == headline.tag
                and next_line.tag != line.tag
                and line.outer.holds(next_line)
            ):
                parents_match = (
                    line.outer.outer is parent.outer and line.outer.kind == parent.kind
                )
                is_adjacent = (
                    line.outer.end == parent.start and headline.text not in self.title
                )
                is_section = parents_match and (
                    line.outer is parent or is_adjacent or _is_named_section(parent)
                )
                if (main and main.holds(line)) or (
                    is_section and next_line.tag in PROSE_TAGS
                ):
                    return line
        has_lead_in = parent.outer and all(
            x.kind == "p" and not x.linked for x in _preceding_siblings(headline)
        )
        return parent if has_lead_in else headline

    def _declared(self, tag: str, block: Block | None) -> Block | None:
        ancestors = block.lineage() if block and self._markup_rules else ()
        return next((ancestor for ancestor in ancestors if ancestor.tag == tag), None)

    def _body(self, lines: Sequence[Block], headline: Block | None) -> Block | None:
        """Return the container most likely to hold the article's paragraphs."""
        containers = [self.blocks[0]]
        for block in self.blocks[1:]:
            is_container = block.inner and (
                block.tag == "td" or block.tag not in PROSE_TAGS
            )
            containers.append(
                block
                if is_container or block.tag == "article"
                else containers[block.outer.start]
            )
        text_sizes, distances, distance = Counter(), {}, 0
        for line in lines[lines.index(headline) + 1 if headline else 0 :]:
            if line.tag in HEADING_TAGS:
                distance += bool(text_sizes)
                continue
            if (container := containers[line.start]) not in text_sizes:
                distances[container], distance = distance, distance + 1
            text_sizes[container] += line.size
        penalty = _DISTANCE_PENALTY if headline else 1 / _DISTANCE_PENALTY
        return max(
            text_sizes,
            key=lambda x: text_sizes[x] / (1 + penalty * distances[x]),
            default=None,
        )

    def _extent(
        self, headline: Block | None, body: Block, excluded: Collection[Block]
    ) -> tuple[int, int]:
        """Return the start and end block indices of an article that no article element encloses."""
        common_ancestor = next(x for x in body.lineage() if x.holds(headline or body))
        scope = self._declared("main", common_ancestor) or common_ancestor

        def iter_continuations(
            boundary: Block, siblings: Sequence[Block]
        ) -> Iterator[Block]:
            """Yield the siblings of `boundary` that continue the article text, nearest first."""
            entries = _find_labelled_entries(siblings)
            for block in takewhile(
                lambda x: not (x in entries or self._has_entries(x)), siblings
            ):
                if block not in excluded and self._continues(
                    block, boundary, body, scope
                ):
                    yield block
                elif len(block.inner) > 1 and not scope.holds(block):
                    return

        children = [x for x in body.inner if x not in excluded]
        prose = [
            x
            for x in children
            if x.tag in PROSE_TAGS - HEADING_TAGS
            and not _find_labelled_entries(x.inner)
        ]
        if 2 * sum(x.size for x in prose) < sum(x.size for x in children if x.text):
            prose = [x for x in children if x.text]
        last = (prose or children or [body])[-1]
        boundaries = [x for x in takewhile(scope.holds, last.lineage()) if x.outer]
        end = max(
            [
                last.end,
                *(
                    x.end
                    for b in boundaries
                    for x in iter_continuations(b, _following_siblings(b))
                ),
            ]
        )
        if headline:
            return headline.start, end
        ancestors = (b for b in boundaries if b.holds(body))
        earlier_starts = (
            x.start
            for b in ancestors
            for x in iter_continuations(b, _preceding_siblings(b))
        )
        return min([body.start, *earlier_starts]), end

    def _continues(
        self, block: Block, boundary: Block, body: Block, scope: Block
    ) -> bool:
        """Return whether the sibling `block` continues the article text in `boundary`."""
        tags = [x.tag for x in self.blocks[block.start : block.end] if x.text]
        is_nested = block.outer.outer is not None
        is_same_kind = block.kind == boundary.kind
        if scope.holds(block):
            is_in_article = is_nested and (
                is_same_kind or body.holds(block) or scope.tag == "main"
            )
            return is_in_article or block.tag in PROSE_TAGS or "p" in tags
        if block.tag in HEADING_TAGS:
            return block.end == boundary.start
        # A container with only a headline and a lead paragraph is rarely the whole article.
        may_continue = (is_same_kind and is_nested) or (
            len(boundary.inner) == 2 and block.start == boundary.end
        )
        return (may_continue and tags[:2] == ["p", "p"]) or (
            is_same_kind and _is_named_section(block)
        )

    def _has_entries(self, block: Block) -> bool:
        return any(
            _find_labelled_entries(x.inner)
            for x in self.blocks[block.start : block.end]
            if x.inner
        )


def _find_labelled_entries(siblings: Sequence[Block]) -> set[Block]:
    """Find comment-like blocks (label plus text): several of one kind, or one under a heading."""
    labelled = [
        x for x in siblings if x.tag in ("article", "div", "li") and _has_label(x)
    ]
    if len(siblings) == 2 and siblings[0].tag in HEADING_TAGS - {"h1"}:
        return {block for block in labelled if block.inner[0].kind != "p"}
    kind_counts = Counter(block.kind for block in labelled)
    return {block for block in labelled if kind_counts[block.kind] > 1}


def _has_label(block: Block) -> bool:
    if len(block.inner) < 2:
        return False
    first, last = block.inner[0], block.inner[-1]
    has_trailing_label = (
        last.size <= _MAX_LABEL_LENGTH and last.kind not in PROSE_TAGS - {""}
    )
    return first.tag not in _TITLE_TAGS and (
        has_trailing_label or first.size <= _MAX_LABEL_LENGTH
    )


def _is_body_text(line: Block) -> bool:
    return (
        line.size > _MAX_LABEL_LENGTH
        and line.tag not in HEADING_TAGS
        and not line.is_links
    )


def _find_article_end(article: Block) -> Block:
    """Return `article`, or the last of the plain paragraphs after it if they contain more text."""
    paragraphs = list(
        takewhile(
            lambda x: x.kind == "p" and not x.is_links, _following_siblings(article)
        )
    )
    return (
        paragraphs[-1]
        if len(paragraphs) > 1 and sum(x.size for x in paragraphs) > article.size
        else article
    )


def _is_named_section(block: Block) -> bool:
    return block.tag == "section" or block.kind != block.tag


def _following_siblings(block: Block) -> list[Block]:
    return [x for x in block.outer.inner if x.start > block.start]


def _preceding_siblings(block: Block) -> list[Block]:
    return [x for x in reversed(block.outer.inner) if x.start < block.start]
