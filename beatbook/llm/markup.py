"""Parse an HTML page into text blocks, skipping elements that the markup identifies as boilerplate."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# The zone of a block: anywhere on the page, in the main region, or in an article.
PAGE, MAIN, ARTICLE = range(3)

# The layout key (``setting``) of a page's headline, regardless of its position.
HEADLINE = 1

# HTML element categories.
_NON_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q rb rp
    rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
# Usually boilerplate too, but some sites wrap the whole page in a form, and an article's header holds its title.
_WRAPPER_TAGS = frozenset(("form", "header"))

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Class, id or role keywords that indicate boilerplate, and name patterns for articles and the main region.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
_MAIN_NAME = re.compile(r"main([-_]*content)?")
# A class such as "has-sidebar" or "tag-social" describes the element's contents rather than its role.
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(category|has|no|tag|with)[-_]")

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | ({"|".join(_NON_TEXT_TAGS)})(?![\w-]) .*? (?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    text: str
    zone: int
    setting: int  # Layout key: a hash of the tag names and classes of the enclosing elements.


class _Element(NamedTuple):
    name: str = ""
    zone: int = PAGE
    setting: int = 0
    is_furniture: bool = False
    is_wrapped: bool = False
    is_link: bool = False


class PageParser:
    """Linear-time HTML parser that, like a browser, tolerates unclosed, unmatched and truncated tags."""

    def __init__(self):
        self._opened = lru_cache(4096)(_opened)

    def blocks(self, html: str) -> list[Block]:
        """Return the text blocks of the page's articles, falling back to the main region and then the whole page.

        Outside an article, blocks that are mostly link text are treated as navigation and dropped.
        """
        all_blocks = list(self._all_blocks(html))
        innermost_zone = max((block.zone for block in all_blocks), default=PAGE)
        return [block for block in all_blocks if block.zone == innermost_zone]

    def _all_blocks(self, html: str) -> Iterator[Block]:
        for fragments in self._runs(html):
            text = " ".join("".join(fragment for fragment, _ in fragments).split())
            container = fragments[0][1]
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.is_link
            )
            if text and (container.zone == ARTICLE or 2 * link_chars <= len(text)):
                yield Block(text, container.zone, container.setting)

    def _runs(self, html: str) -> Iterator[list[tuple[str, _Element]]]:
        """Yield the text fragments between consecutive block boundaries, each paired with its enclosing element."""
        stack = [_Element()]
        open_tag_counts = Counter()
        fragments = []

        def pop_element() -> str:
            name = stack.pop().name
            open_tag_counts[name] -= 1
            return name

        parts = _MARKUP.split(html) + [None, "/", "html", ""]
        for text, is_end_tag, name, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not (stack[-1].is_furniture or stack[-1].is_wrapped):
                fragments.append((unescape(text), stack[-1]))
            if not name:
                continue
            name = name.lower()
            if name not in _INLINE_TAGS and fragments:
                yield fragments
                fragments = []
            if is_end_tag:
                while open_tag_counts[name] and pop_element() != name:
                    pass
            elif name not in _VOID_TAGS and not (
                attributes == "/" or attributes.endswith((" /", '"/', "'/"))
            ):
                while (open_tag_counts["p"] and name not in _INLINE_TAGS) or stack[
                    -1
                ].name in _IMPLIED_END_TAGS.get(name, ()):
                    pop_element()
                stack.append(self._opened(stack[-1], name, attributes))
                open_tag_counts[name] += 1


def _opened(parent: _Element, name: str, attributes: str) -> _Element:
    """Classify an element from its start tag and the state inherited from its parent."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = (
        ""
        if name in ("html", "body")
        else " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    )
    labels = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", labels).lower().split()
    labels = [label for label in labels if not _DESCRIPTIVE_NAME.search(label)]
    words = {word for label in labels for word in re.findall("[a-z]+", label)}

    names = (name, *labels)
    is_article, is_main = (
        any(map(pattern.fullmatch, names)) for pattern in (_ARTICLE_NAME, _MAIN_NAME)
    )
    zone = ARTICLE if is_article else MAIN if is_main else PAGE
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    is_boilerplate = name in _BOILERPLATE_TAGS or bool(
        is_hidden or words & _BOILERPLATE_KEYWORDS
    )
    is_wrapper = (
        name == "form"
        if parent.zone == ARTICLE
        else name in _WRAPPER_TAGS or "header" in words
    )
    return _Element(
        name,
        max(zone, parent.zone),
        _layout_key(parent.setting, name, attrs.get("class", "")),
        is_boilerplate or (parent.is_furniture and name != "main"),
        is_wrapper or (parent.is_wrapped and zone == PAGE),
        "href" in attrs if name == "a" else parent.is_link,
    )


def _layout_key(parent_key: int, name: str, classes: str) -> int:
    """Hash an element's position in the site layout, ignoring digits and page-level classes, which vary by page."""
    if name in _INLINE_TAGS or name in ("html", "body"):
        return parent_key
    return (
        HEADLINE
        if name == "h1"
        else zlib.crc32(f"{name} {re.sub('[0-9]+', '', classes)}".encode(), parent_key)
    )
