"""Lenient HTML parser that builds trees of block elements with text runs as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"

# HTML tags grouped by parsing behavior.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noscript script select style svg template textarea title "
    "video".split()
)
_SELF_NESTING_TAGS = frozenset("svg template".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Common keywords in class names, ids and roles, grouped by the page section they indicate.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": (
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar"
    ),
    "header": "banner brand hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts promo sponsor sponsored",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "teasers": "more popular recommended related share sharing social tags teaser trending",
    "form": "form login newsletter search signup subscribe",
    "byline": "author byline meta",
    "hidden": "hidden",
}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}

_WORD_TO_HINT_BIT = {
    word: HINT_BITS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element or text run. Its descendants are the following nodes, up to `end` (exclusive).

    Text runs with the same `block` ID are concatenated without a space.
    """

    tag: str
    parent: int
    depth: int
    end: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    block: int = 0


def parse_pages(pages: Iterable[str]) -> list[Node]:
    """Parse pages into a flat node list in document order. Each page has a root with parent -1."""
    nodes: list[Node] = []
    for html in pages:
        _TreeBuilder(nodes).read(html)
    return nodes


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


@lru_cache(maxsize=4096)
def hints(attributes: str) -> int:
    """Return the bitmask of `HINT_BITS` matched by an element's attributes."""
    attrs = parse_attributes(attributes)
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    matched_bits = {
        _WORD_TO_HINT_BIT.get(token.lower(), 0) for token in _NAME_PART.findall(names)
    }
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    if is_hidden or attrs.get("aria-hidden") == "true":
        matched_bits.add(HINT_BITS["hidden"])
    return sum(matched_bits)


@cache
def _compile_tag_pattern(tag: str) -> re.Pattern:
    slash = "/?" if tag in _SELF_NESTING_TAGS else "/"
    return re.compile(rf"<({slash}){tag}(?![\w:-])[^>]*>?", re.IGNORECASE)


def _find_non_rendered_end(html: str, tag: str, start: int) -> int:
    """Return the end offset of the element with content at `start`, or `len(html)` if unclosed."""
    depth = 1
    for match in _compile_tag_pattern(tag).finditer(html, start):
        depth += -1 if match[1] else not match[0].endswith("/>")
        if not depth:
            return match.end()
    return len(html)


class _OpenElement(NamedTuple):
    """Parser stack entry: tag, parent node for its children, and nearest block's stack index."""

    tag: str
    node: int
    block_at: int


class _TreeBuilder:
    """Parses one page in linear time and appends its nodes to a shared list.

    Inline elements are merged into the surrounding text unless they have a boilerplate hint.
    """

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._stack = [_OpenElement(ROOT, len(nodes), 0)]
        self._open_at: dict[str, list[int]] = defaultdict(list, {ROOT: [0]})
        self._run: list[str] = []
        self._link_chars = self._block = 0
        nodes.append(Node(ROOT, -1, 0, 0))

    def read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos, (is_end_tag, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag == "br":
                self._run.append(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag in _NON_RENDERED_TAGS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _find_non_rendered_end(html, tag, pos)
                )
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._close_down_to(0)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._run.append(text)
        if self._open_at["a"]:
            self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block:
            auto_closed_tags = ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block_at].tag in auto_closed_tags:
                self._close_down_to(self._stack[-1].block_at)
        _, node_idx, block_idx = self._stack[-1]
        if is_block or hints(attributes) & ~HINT_BITS["content"]:
            self._end_run(is_block)
            node_idx = self._add_node(tag, attributes=attributes)
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node_idx, len(self._stack) if is_block else block_idx)
        )
        if tag in ("hr", "input"):
            self._end(tag)

    def _end(self, tag: str) -> None:
        stack_indices = self._open_at[tag]
        is_block = tag not in INLINE_TAGS
        if stack_indices and (is_block or stack_indices[-1] > self._stack[-1].block_at):
            self._close_down_to(stack_indices[-1])
        elif is_block:
            self._run.append(" ")

    def _close_down_to(self, stack_idx: int) -> None:
        while len(self._stack) > stack_idx:
            tag, node_idx, _ = self._stack[-1]
            if self._nodes[node_idx].tag == tag:
                self._end_run(tag not in INLINE_TAGS)
                self._nodes[node_idx].end = len(self._nodes)
            self._open_at[tag].pop()
            self._stack.pop()

    def _end_run(self, ends_block: bool) -> None:
        text = "".join(self._run)
        self._block += text[:1].isspace()
        if normalized := " ".join(text.split()):
            link_chars = min(self._link_chars, len(normalized))
            self._add_node(
                TEXT, text=normalized, link_chars=link_chars, block=self._block
            )
        self._block += ends_block or text[-1:].isspace()
        self._run, self._link_chars = [], 0

    def _add_node(self, tag: str, **fields) -> int:
        parent = self._stack[-1].node
        node_idx = len(self._nodes)
        self._nodes.append(
            Node(tag, parent, self._nodes[parent].depth + 1, node_idx + 1, **fields)
        )
        return node_idx
