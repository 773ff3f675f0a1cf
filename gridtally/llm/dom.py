"""Lenient single-pass HTML parser that extracts a page's layout elements and text blocks."""

import re
from collections import Counter
from enum import Enum
from functools import lru_cache
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_PREFIX_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by how they affect text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_LIST_TAGS = frozenset("dl figure hgroup ol ul".split())
_TABLE_TAGS = frozenset("tbody td tfoot th thead tr".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LIST_TAGS | _TABLE_TAGS | CONTAINER_TAGS
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}

# Tags, ARIA roles and class name tokens that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_TITLE_NAMES = frozenset("headline intro lead standfirst subtitle title".split())


class MarkupHint(Enum):
    """An element's role, as inferred from its own tag and attributes."""

    NONE, ARTICLE, MAIN, TITLE, HEADER, FURNITURE, INVISIBLE = range(7)


class Element:
    """A layout tree node. Plain paragraphs, headings and list items are stored as text blocks of their parent."""

    __slots__ = "parent tag label hint in_article has_headline children style blocks chars link_chars key".split()

    def __init__(
        self, parent: "Element | None", tag: str, label: str, hint: MarkupHint
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.label = label
        self.hint = hint
        self.in_article = (
            hint is MarkupHint.ARTICLE or parent is not None and parent.in_article
        )
        self.has_headline = False
        self.children: list[Element] = []
        self.style: list[str] = []
        self.blocks: list[str] = []
        self.chars = self.link_chars = self.key = 0


class Page:
    """A parsed page: ``elements`` (parents first) and ``blocks`` (element and visible text pairs, in document order).

    Elements on different pages share a ``key`` if they have the same position in the same layout.
    """

    def __init__(self, html: str) -> None:
        root = Element(None, "body", "body", MarkupHint.NONE)
        self.elements = [root]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [("body", root)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._hidden: list[str] = []
        self._read(
            _MARKUP.split(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        )
        self._assign_keys()

    def _read(self, tokens: list[str]) -> None:
        self._text.append(unescape(tokens[0].removeprefix("\N{BYTE ORDER MARK}")))
        in_link = False
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            tag = tag and tag.lower()
            if self._hidden and self._stays_hidden(tag, closing):
                continue
            if tag in _BLOCK_TAGS:
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, *_classify_element(tag, attributes))
                in_link = in_link and not closing
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag and not closing and _hides_content(tag, attributes):
                self._hidden.append(tag)
            if text and not self._hidden:
                self._text.append(text := unescape(text))
                if in_link:
                    self._open[-1][1].link_chars += len(text.strip())
        self._end_block()

    def _stays_hidden(self, tag: str | None, closing: str | None) -> bool:
        """Track tags in a hidden inline element, returning true until it or its enclosing block closes."""
        if tag == self._hidden[0] or tag in _BLOCK_TAGS:
            if not closing:
                self._hidden.append(tag)
            else:
                while self._hidden and self._hidden.pop() != tag:
                    pass
        return bool(self._hidden)

    def _start(self, tag: str, label: str, hint: MarkupHint) -> None:
        self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._open_tags[self._open.pop()[0]] -= 1
        element = parent = self._open[-1][1]
        parent.style.append(label)
        is_plain = label == tag and hint is MarkupHint.NONE
        if not (
            is_plain
            and (tag in _PROSE_TAGS or parent.in_article and tag in _TABLE_TAGS)
        ):
            element = Element(parent, tag, label, hint)
            parent.children.append(element)
            self.elements.append(element)
        element.has_headline |= tag == "h1"
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            element = self._open[-1][1]
            element.blocks.append(text)
            element.chars += len(text)
            self.blocks.append((element, text))
        self._text.clear()

    def _assign_keys(self) -> None:
        for parent in self.elements:
            children_by_label: dict[str, list[Element]] = {}
            for child in parent.children:
                children_by_label.setdefault(child.label, []).append(child)
            for label, siblings in children_by_label.items():
                for index, child in enumerate(siblings):
                    child.key = digest(f"{parent.key}/{label}/{index}/{len(siblings)}")


def digest(text: str) -> int:
    """Hash text to a value that fits Spark's signed 64-bit integer type."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def visible_text(html: str) -> str:
    """Extract a page's text, one block per line, excluding markup, scripts and styles."""
    return "\n".join(text for _, text in Page(html).blocks)


def _hides_content(tag: str, attributes: str) -> bool:
    if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or attributes.endswith("/"):
        return False
    return _classify_element(tag, attributes)[1] is MarkupHint.INVISIBLE


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, MarkupHint]:
    """Return an element's label and hint, ignoring numeric suffixes (``post-1234``) and states (``has-sidebar``)."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        values.get(attribute, "") for attribute in ("id", "class", "role")
    )
    names = " ".join(
        sorted(
            re.sub(r"[-_]\d+\b", "", name)
            for name in raw_names.split()
            if not _STATE_PREFIX_PATTERN.search(name)
        )
    )
    label = f"{tag} {names}".strip()
    words = {word.lower() for word in _NAME_PART.findall(names)}
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in values
        or _INVISIBLE_STYLE.search(values.get("style", ""))
    ):
        return label, MarkupHint.INVISIBLE
    if "main" in (tag, values.get("role")):
        return label, MarkupHint.MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_NAMES:
        return label, MarkupHint.FURNITURE
    if "article" in (tag, values.get("role")):
        return label, MarkupHint.ARTICLE
    if tag == "header" or "header" in words:
        return label, MarkupHint.HEADER
    return label, MarkupHint.TITLE if words & _TITLE_NAMES else MarkupHint.NONE
