"""Parse a web page into a tree of block elements, with text blocks as the leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Pseudo-tags for a text block, and for an inline element inside one that has an ad-like name.
TEXT, INSERT = "#text", "#insert"

# Block-level elements, void elements, and elements whose text is ignored.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# The open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that commonly identify page components.
_AD_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adv)\b|\bads(?:by|ense|lot)|advert|promo|sponsor"
)
_COMMENT_NAME_PATTERN = re.compile("comment(?!ary)|disqus")
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"""{_AD_NAME_PATTERN.pattern}|{_COMMENT_NAME_PATTERN.pattern}
    |\b(?:aside|bottom|cta|foot|form|legal|meta|more|rail|replies|reply|side|skip|tags)\b
    |alert|banner|breadcrumb|byline|complementary|consent|contentinfo
    |cookie|copyright|dialog|discussion|footer|gdpr|header|login|masthead|menu|modal
    |\bnav|nav\b|newsletter|notice|pager|pagination|popular|popup|recommend|related
    |respon[ds]e?s?\b|\bsearch|shar(?:e|ing)|sidebar|signup|social|subscri|teaser
    |toolbar|topbar|trending|widget""",
    re.VERBOSE,
)
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|body|content|entry|main|post|prose|story|text)\b"
)
# Words that describe only a component's position or structure.
_LAYOUT_WORDS = frozenset(
    """area articles bar block box container inner left links list outer page posts right section
    site slot stories thread top wrap wrapper""".split()
)
# Modifier classes such as has-sidebar describe an element's context rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S+")

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(iframe|noscript|script|style|textarea|title)(?=[\s/>])[^>]*+(?:>|\Z)(.*?)(?:</\1[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A node in the page tree.

    `parent` is an index into the page's nodes. `classes` distinguishes elements with the same tag.
    `id_word` is a boilerplate keyword found in an id that may just be a section anchor.

    For a text node with inserts, `pieces` alternates between its own text and the inserts' text,
    and the insert nodes immediately follow it.
    """

    parent: int
    depth: int
    tag: str
    classes: str = ""
    clutter_name: bool = False
    content_name: bool = False
    text: str = ""
    link_share: float = 0.0
    id_word: str = ""
    pieces: tuple[str, ...] = ()


class _AttributeHints(NamedTuple):
    """Classification hints derived from an element's attributes."""

    classes: str
    clutter: bool
    content: bool
    advert: bool
    id_word: str
    hidden: bool


class _OpenElement(NamedTuple):
    """An unclosed element, with its own or enclosing block node and the flags its text inherits."""

    tag: str
    node: int
    unseen: bool
    in_link: bool
    in_clutter: bool
    in_insert: bool


@dataclass(frozen=True)
class Page:
    """A page's title and its nodes in document order, root first. Parsing accepts any string."""

    title: str
    nodes: list[Node]

    @classmethod
    def parse(cls, html: str | None) -> "Page":
        builder, title = _TreeBuilder(), ""
        leading_text, *parts = _MARKUP_PATTERN.split(html or "")
        builder.text(leading_text.removeprefix("\ufeff"))
        for raw_tag, raw_text, slash, tag, attributes, trailing_text in zip(
            *[iter(parts)] * 6
        ):
            if slash:
                builder.end(tag.lower())
            elif tag:
                builder.start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                title = title or " ".join(_unescape_html(raw_text).split())
            if trailing_text:
                builder.text(trailing_text)
        builder.end_block()
        return cls(title, builder.nodes)


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, "body")]
        self._open = [_OpenElement("", 0, False, False, False, False)]
        self._open_count = Counter()
        self._pending: list[tuple[str, _OpenElement]] = []

    def text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._pending.append((_unescape_html(text), self._open[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self.end_block()
            return
        hints = _parse_attributes(tag, attributes)
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (open_tag := self.nodes[self._open[-1].node].tag) in tags_to_close:
                self.end(open_tag)
            self.end_block()
        _, node, hidden, in_link, in_boilerplate, in_insert = self._open[-1]
        if tag in _BLOCK_TAGS:
            hint_fields = hints.classes, hints.clutter, hints.content
            depth = self.nodes[node].depth + 1
            self.nodes.append(
                Node(node, depth, tag, *hint_fields, id_word=hints.id_word)
            )
            node = len(self.nodes) - 1
        else:
            in_boilerplate = in_boilerplate or hints.clutter
            in_insert = in_insert or hints.advert
        hidden = (
            hidden
            or tag in _IGNORED_TAGS
            or hints.hidden
            and tag not in ("html", "body")
        )
        self._open.append(
            _OpenElement(
                tag, node, hidden, in_link or tag == "a", in_boilerplate, in_insert
            )
        )
        self._open_count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_count[tag] - 1
        # An inline end tag cannot close a block that was opened after its start tag.
        while 0 <= remaining < self._open_count[tag] and (
            tag in _BLOCK_TAGS or self._may_end(tag)
        ):
            self._open_count[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        pending, self._pending = self._pending, []
        non_inserts = [
            (fragment, elem) for fragment, elem in pending if not elem.in_insert
        ]
        fragments = ()
        if len(non_inserts) < len(pending) and block_text(
            fragment for fragment, _ in non_inserts
        ):
            runs = groupby(
                [("", non_inserts[0][1]), *pending], lambda item: item[1].in_insert
            )
            fragments = tuple(
                "".join(fragment for fragment, _ in run) for _, run in runs
            )
            pending = non_inserts
        if pending and (text := block_text([fragment for fragment, _ in pending])):
            parent = pending[0][1].node
            link_chars = sum(
                len(fragment) for fragment, elem in pending if elem.in_link
            )
            is_boilerplate = all(
                elem.in_clutter or fragment.isspace() for fragment, elem in pending
            )
            depth = self.nodes[parent].depth + 1
            link_density = min(link_chars / len(text), 1.0)
            inserts = [Node(len(self.nodes), depth + 1, INSERT, "", True)] * (
                len(fragments) // 2
            )
            self.nodes += [
                Node(
                    parent,
                    depth,
                    TEXT,
                    "",
                    is_boilerplate,
                    False,
                    text,
                    link_density,
                    pieces=fragments,
                )
            ]
            self.nodes += inserts

    def _may_end(self, tag: str) -> bool:
        innermost = self._open[-1]
        return (
            innermost.tag not in _BLOCK_TAGS
            or innermost.unseen
            and tag in _IGNORED_TAGS
        )


def block_text(fragments: Iterable[str]) -> str:
    """Join a block's text fragments into one line, collapsing whitespace."""
    return " ".join("".join(fragments).split())


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, source: str) -> _AttributeHints:
    """Parse an element's attribute string into classification hints.

    An id is often derived from heading text, so it counts only if it clearly names a component.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    words = _split_name_words(
        " ".join(attrs.get(name, "") for name in ("class", "role", "itemprop"))
    )
    id_text = _split_name_words(attrs.get("id", ""))
    classes = attrs.get("class") or (id_text if tag == "div" else "")
    is_component_id = not re.fullmatch("h[1-6]", tag) and all(
        word in _LAYOUT_WORDS
        or _BOILERPLATE_NAME_PATTERN.search(word)
        or _CONTENT_NAME_PATTERN.search(word)
        for word in id_text.split()
    )
    is_ad_or_comment = _AD_NAME_PATTERN.search(id_text) or _COMMENT_NAME_PATTERN.search(
        id_text
    )
    if is_component_id and (tag != "section" or is_ad_or_comment):
        words, id_text = f"{words} {id_text}", ""
    patterns = _BOILERPLATE_NAME_PATTERN, _CONTENT_NAME_PATTERN, _AD_NAME_PATTERN
    matches = (bool(pattern.search(words)) for pattern in patterns)
    id_word = next(iter(_BOILERPLATE_NAME_PATTERN.findall(id_text)), "")
    return _AttributeHints(classes, *matches, id_word, hidden)


def _split_name_words(names: str) -> str:
    return " ".join(
        re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", names))
    ).lower()


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are replaced with U+FFFD first, because Python raises an error
    when parsing integers with thousands of digits.
    """
    return unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text)) if "&" in text else text
