"""Detect page boilerplate from HTML tags, ARIA roles, class names and IDs."""

import re
from collections.abc import Sequence

from reelfit.llm.markup import BLOCK_TAGS, HEADING_TAGS, Element
from reelfit.llm.outline import Block

# Tags and ARIA roles that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)

# Keywords in class names and IDs. Advert and strong words indicate boilerplate on their own. Weak
# words also occur in titles (e.g. related-work), so they count only alone or with layout words.
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts promo sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs disqus footer masthead nav navbar newsletter pager pagination popup "
    "sidebar signup subscribe toolbar".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "banner comment comments consent cookie cookies copyright menu modal navigation notice related "
    "replies reply respond share sharing social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons container content entry "
    "form gdpr global header icons inner item items left link links list main media meta news "
    "outer page panel policy post posts primary privacy reader right row secondary section site "
    "slot stories story text thread title top user widget wrap wrapper".split()
)

# Modifiers in classes that describe the page, not the element (e.g. has-sidebar, ads-enabled).
_MODIFIER_WORDS = frozenset("category has is layout no tag with without".split())
_MODIFIER_SUFFIXES = frozenset("disabled enabled free".split())

# Leading words in the names of article containers, and words that identify comment sections.
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_hidden(element: Element) -> bool:
    """Return whether an element is hidden by its attributes or inline style."""
    return bool(attributes := element.attributes()) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )


def is_hidden_or_inline_advert(element: Element) -> bool:
    """Return whether an element is hidden or is an inline advert."""
    classes = "" if element.tag in BLOCK_TAGS else element.attributes().get("class", "")
    return is_hidden(element) or not _ADVERT_WORDS.isdisjoint(classes.split())


def is_header(block: Block) -> bool:
    """Return whether a block is a site or article header."""
    names = block.attributes.values() if block.tag == "div" else [block.tag]
    return not {"header", "site-header"}.isdisjoint(names)


def is_boilerplate(block: Block) -> bool:
    """Return whether a block is marked up as a menu, footer, advert, comment or similar.

    A footer in a blockquote or figure is a source attribution, so it is not boilerplate.
    """
    if block.tag in _BOILERPLATE_TAGS:
        return block.tag != "footer" or block.outer.tag not in ("blockquote", "figure")
    if not block.attributes or is_main(block):
        return False
    return block.attributes.get("role") in _BOILERPLATE_ROLES or any(
        map(_is_boilerplate_name, _tokenize_class_and_id(block))
    )


def is_main(block: Block) -> bool:
    """Return whether a block is marked up as the page's main content."""
    role = block.attributes.get("role")
    itemprop = block.attributes.get("itemprop")
    return "main" in (block.tag, role) or itemprop == "articleBody"


def may_hold_content(block: Block) -> bool:
    """Return whether apparent boilerplate may hold content, e.g. a form or content-sidebar-wrap."""
    tokenized_names = _tokenize_class_and_id(block)
    if block.tag in _BOILERPLATE_TAGS - {"form"} or any(
        _COMMENT_WORDS.intersection(words) for words in tokenized_names
    ):
        return False
    return block.tag in ("article", "form") or any(
        words[0] in _CONTENT_WORDS and not _is_boilerplate_name(words[-1:])
        for words in tokenized_names
    )


def _tokenize_class_and_id(block: Block) -> list[list[str]]:
    """Split each class and the ID into words, skipping title slug IDs such as ad-hoc-networks."""
    id_words = _words(block.attributes.get("id", ""))
    is_titled_section = block.tag == "section" and any(
        child.tag in HEADING_TAGS for child in block.inner[:1]
    )
    id_is_title = block.tag in HEADING_TAGS or (
        is_titled_section and len(_unknown_words(id_words)) > 1
    )
    class_words = map(_words, block.attributes.get("class", "").split())
    return [words for words in (*class_words, [] if id_is_title else id_words) if words]


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]


def _unknown_words(words: Sequence[str]) -> set[str]:
    return (
        {word for word in words if len(word) > 2}
        - _STRONG_BOILERPLATE_WORDS
        - _WEAK_BOILERPLATE_WORDS
        - _LAYOUT_WORDS
    )


def _is_boilerplate_name(words: Sequence[str]) -> bool:
    if words[-1] in _MODIFIER_SUFFIXES or not _MODIFIER_WORDS.isdisjoint(words[:-1]):
        return False
    if not _STRONG_BOILERPLATE_WORDS.isdisjoint(words):
        return True
    return not (_WEAK_BOILERPLATE_WORDS.isdisjoint(words) or _unknown_words(words))
