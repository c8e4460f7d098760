"""Node features for the content model: tag, attribute hints, text and position in the page."""

import re

import numpy as np

from shelfscope.llm.arrays import lengths_to_bounds
from shelfscope.llm.html_tree import HINT_BITS, INLINE_TAGS, ROOT, TEXT, Node, hints

# HTML tags grouped by role. Unlisted tags default to `div`.
_TAG_GROUPS = {
    "div": "div",
    "text": TEXT,
    "page": f"{ROOT} html body",
    "article": "article",
    "main": "main",
    "section": "section",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset",
    "control": "button input label legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr th caption",
    "cell": "td",
    "inline": " ".join(INLINE_TAGS),
}
_TAG_TO_GROUP = {
    tag: group
    for group, tags in enumerate(_TAG_GROUPS.values())
    for tag in tags.split()
}

# Phrases typical of notices and forms. Only matched in short texts.
_BOILERPLATE_PHRASES = re.compile(
    "©|rights reserved|cookies|privacy|subscribe|newsletter|advertisement|sponsored|comments|reply"
)
_SHORT_CHARS = 200


def node_features(nodes: list[Node]) -> np.ndarray:
    """Build a feature matrix with one row per `parse_pages` node and values roughly in [0, 1]."""
    tree = _NodeArrays(nodes)
    chars = tree.below(tree.own_chars)
    link_chars = tree.below(tree.own_link_chars)
    link_density = link_chars / np.maximum(chars, 1)
    non_link_chars = chars - link_chars
    is_structural = tree.is_container | tree.is_a("list", "table")
    has_headline = tree.below(tree.is_a("headline")) > 0
    has_marked = tree.below(tree.is_marked) > 0
    in_marked = tree.above(tree.is_marked) > 0
    headlines_before = lengths_to_bounds(tree.is_a("headline"))
    after_headline = headlines_before[tree.end] > headlines_before[tree.root]
    has_boilerplate_phrase = [_is_boilerplate_phrase(node.text) for node in nodes]
    text_node_count = np.maximum(tree.below(tree.is_a("text")), 1)

    candidate = tree.densest_container(has_headline, in_marked)
    has_candidate = (tree.number <= candidate) & (candidate < tree.end)
    in_candidate = (candidate < tree.number) & (tree.number < tree.end[candidate])
    title = tree.title_of(candidate)
    has_title = (tree.number <= title) & (title < tree.end)
    is_likely_boilerplate = tree.is_suspect
    context_features = [
        has_candidate,
        in_candidate,
        tree.number == candidate,
        tree.end <= candidate,
        tree.number >= tree.end[candidate],
        ~has_candidate & (tree.parent == tree.parent[candidate]),
        ~has_candidate & (tree.kin == tree.kin[candidate]),
        has_headline,
        has_headline & ~has_candidate,
        has_title & ~has_candidate,
        has_title & in_marked,
        has_title & has_candidate & (tree.children(has_title & has_candidate) == 0),
        has_headline[tree.root] & ~after_headline,
        has_marked,
        in_marked,
        has_marked[tree.root] & ~has_marked & ~in_marked,
        link_density,
        link_density > 0.5,
        np.minimum(np.log1p(chars) / 6, 1),
        np.minimum(np.log1p(chars / text_node_count) / 6, 1)
        * ~(has_candidate | in_candidate),
        non_link_chars / np.maximum(non_link_chars[tree.root], 1),
        tree.below(tree.is_a("control")) > 0,
        tree.below(np.array(has_boilerplate_phrase)) / text_node_count,
        np.bincount(tree.kin)[tree.kin] > 1,
        tree.children(tree.is_container) > 1,
        tree.children(tree.is_a("paragraph")) > 0,
    ]
    features = [
        *(tree.group == group for group in range(len(_TAG_GROUPS))),
        *(tree.hints & bit > 0 for bit in HINT_BITS.values()),
        *context_features,
        *(is_structural * feature for feature in context_features),
        is_likely_boilerplate & has_candidate,
        is_likely_boilerplate & ~has_candidate & has_title,
        is_likely_boilerplate & ~has_candidate & ~has_title,
        ~is_likely_boilerplate & in_candidate,
        tree.is_a("inline") & tree.is_a("paragraph")[tree.parent],
        tree.is_a("article") & ~has_candidate,
    ]
    return np.array(features, np.float32).T


def _is_boilerplate_phrase(text: str) -> bool:
    return 0 < len(text) < _SHORT_CHARS and bool(
        _BOILERPLATE_PHRASES.search(text.lower())
    )


class _NodeArrays:
    """Columnar view of the nodes, with aggregations over descendants, ancestors and children."""

    def __init__(self, nodes: list[Node]):
        sibling_groups: dict[tuple, int] = {}
        rows = [
            (
                node.parent,
                node.end,
                _TAG_TO_GROUP.get(node.tag, 0),
                hints(node.attributes),
                len(node.text),
                node.link_chars,
                sibling_groups.setdefault(
                    (node.parent, node.tag, node.attributes), len(sibling_groups)
                ),
            )
            for node in nodes
        ]
        # `kin` is a group ID shared by siblings with the same tag and attributes.
        self.parent, self.end, self.group, self.hints, *char_counts, self.kin = (
            np.array(rows).T
        )
        self.own_chars, self.own_link_chars = char_counts
        self.number = np.arange(len(nodes))
        self.root = np.maximum.accumulate(self.number * (self.parent < 0))
        self.parent = np.where(self.parent < 0, self.number, self.parent)
        is_page_chrome = self.is_a("nav", "header", "footer", "aside", "form")
        is_main = self.is_a("article", "main")
        self.is_container = (
            is_page_chrome | is_main | self.is_a("div", "page", "section", "cell")
        )
        self.is_suspect = (
            is_page_chrome | self.is_a("control") | (self.hints > HINT_BITS["content"])
        )
        self.is_marked = ~self.is_suspect & (
            is_main | (self.hints == HINT_BITS["content"])
        )
        # Index of each node's nearest container, which may be the node itself.
        self.holder = np.where(self.is_container, self.number, self.parent)
        while not self.is_container[self.holder].all():
            self.holder = self.holder[self.holder]

    def is_a(self, *groups: str) -> np.ndarray:
        return np.array([name in groups for name in _TAG_GROUPS])[self.group]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )

    def children(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged children."""
        return np.bincount(
            self.parent[flags & (self.parent != self.number)], minlength=len(flags)
        )

    def densest_container(
        self, has_headline: np.ndarray, in_marked: np.ndarray
    ) -> np.ndarray:
        """For each node, return its page's best candidate for the main-content container.

        Containers are scored by the non-link text they directly contain, adjusted for content and
        boilerplate signals.
        """
        non_link_chars = np.bincount(
            self.holder, self.own_chars - self.own_link_chars, len(self.holder)
        )
        in_article = self.above(self.is_a("article")) > 0
        boost = sum([has_headline, has_headline[self.parent], in_marked, in_article])
        score = (
            np.log(non_link_chars + 1e-9)
            + 1.5 * boost
            - 4.0 * self.above(self.is_suspect)
        )
        return np.lexsort([-score, self.root])[self.root]

    def title_of(self, container: np.ndarray) -> np.ndarray:
        """Return the page's last heading that starts before the container's own text, or -1."""
        first_text = self.end - 1
        np.minimum.at(
            first_text, self.holder[self.is_a("text")], self.number[self.is_a("text")]
        )
        heading = np.maximum.accumulate(
            np.where(self.is_a("headline", "heading"), self.number, -1)
        )
        title = heading[first_text[container]]
        return np.where(title > self.root, title, -1)
