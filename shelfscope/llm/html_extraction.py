"""Extract the main text of web pages using a graphical model over each page's DOM tree."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_bounds
from shelfscope.llm.html_features import node_features
from shelfscope.llm.html_tree import ROOT, Node, parse_pages
from shelfscope.llm.tasks import convert_column, sanitize_text
from shelfscope.llm.tree_model import BOILERPLATE, CONTENT, WRAPPER, Trees, fit_weights

TRAINING_PAGES = 2_000

_LABEL = re.compile(r"""\sdata-main=["']?([01])["']?""")
_PAGES_PER_STEP = 24
_EPOCHS, _LEAST_STEPS = 8, 200


@dataclass(frozen=True)
class ContentExtractor:
    """Main-content extraction model, defined by the weights of its parent-child potentials."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = TRAINING_PAGES
    ) -> ContentExtractor:
        """Train on a deterministic sample of up to `max_pages` labelled pages from column `html`.

        Text is main content if its nearest enclosing block element with a `data-main` attribute
        sets it to 1 rather than 0. Null pages are skipped; at least one page is required.
        """
        pages = labelled_df.filter(F.isnotnull("html")).select(
            sanitize_text("html").alias("html")
        )
        sample = [html for (html,) in pages.orderBy(F.xxhash64("html")).take(max_pages)]
        if not sample:
            raise ValueError("there are no labelled pages to learn from")
        batches = []
        for start in range(0, len(sample), _PAGES_PER_STEP):
            nodes = parse_pages(sample[start : start + _PAGES_PER_STEP])
            states = _pop_labels(nodes)
            batches.append((_build_trees(nodes), states))
        return cls(fit_weights(batches, max(_LEAST_STEPS, _EPOCHS * len(batches))))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace `html` with `text`: the blocks with content probability above 0.5, in order.

        Character references are decoded, whitespace is collapsed, and blocks are joined with one
        space. Null or empty pages yield empty text, and malformed markup is tolerated. Rows are
        processed independently. Other columns pass through, except an existing `text` column.
        """
        return convert_column(
            pages, "html", lambda html: [self.main_texts(html)], "text string"
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        nodes = parse_pages(pages.to_pylist())
        marginals = (
            _build_trees(nodes).edge_marginals(self.weights)[:, :, CONTENT].sum(axis=1)
        )
        texts, prev_block = [], None
        for node, is_content in zip(nodes, (marginals > 0.5).tolist()):
            if node.tag == ROOT:
                texts.append([])
            elif is_content and node.text:
                texts[-1] += [
                    " " if texts[-1] and node.block != prev_block else "",
                    node.text,
                ]
                prev_block = node.block
        return pa.array(map("".join, texts), pa.string())


def _build_trees(nodes: list[Node]) -> Trees:
    parent, depth = np.array([(node.parent, node.depth) for node in nodes]).T
    return Trees(parent, depth, node_features(nodes))


def _pop_labels(nodes: list[Node]) -> np.ndarray:
    """Return each node's ground-truth state and strip the labels to prevent label leakage."""
    is_main = []
    for node in nodes:
        label = _LABEL.search(node.attributes)
        is_main.append(
            label[1] == "1" if label else node.parent >= 0 and is_main[node.parent]
        )
        node.attributes = _LABEL.sub("", node.attributes)
    parent, end, is_text = np.array([(n.parent, n.end, bool(n.text)) for n in nodes]).T
    prefix_sums = lengths_to_bounds(is_text * is_main)
    main_runs = prefix_sums[end] - prefix_sums[:-1]
    # Nodes containing all of a page's main text form a path from the root. The deepest one is
    # content and its ancestors are wrappers.
    root = np.maximum.accumulate(np.arange(len(nodes)) * (parent < 0))
    has_all_main = (
        (main_runs == main_runs[root])
        & (main_runs > 0)
        & (parent >= 0)
        & (is_text == 0)
    )
    states = np.where(main_runs > 0, CONTENT, BOILERPLATE)
    states[parent[has_all_main]] = WRAPPER
    return states
