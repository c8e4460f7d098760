import itertools
import time
from random import Random

import numpy as np
import pytest

from shelfscope.llm.html_extraction import ContentExtractor
from shelfscope.llm.html_tree import parse_pages
from shelfscope.llm.tree_model import STATES, WRAPPER, Trees
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows, table


def page(seed: int, article: str) -> str:
    """Wrap the article markup in a synthetic, labelled HTML page."""
    rng = Random(seed)

    def make_filler(max_words: int) -> str:
        return generate_text(rng.randrange(10**6), rng.randint(1, max_words))

    menu = "".join(
        f'<li><a href="/">{make_filler(2)}</a>' for _ in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div><p>{make_filler(60)}</p></div>" for _ in range(rng.randint(0, 6))
    )
    tag, css_class = rng.choice([("article", ""), ("div", "post")])
    return (
        f"<html><head><title>{make_filler(5)}</title></head><body><nav><ul>{menu}</ul></nav>"
        f'<{tag} class="{css_class}" data-main="1">{article}'
        f'<div class="ad" data-main="0">{make_filler(20)}</div></{tag}>'
        f'<section id="comments">{comments}</section><footer>{make_filler(15)}</footer>'
    )


def strip_labels(html: str) -> str:
    return html.replace(' data-main="1"', "").replace(' data-main="0"', "")


def make_article(seed: int, num_paragraphs: int) -> tuple[str, str]:
    """Return the markup and plain text of a synthetic article."""
    sizes = (1 + (seed + 7 * i) % 50 for i in range(num_paragraphs + 1))
    title, *texts = (
        generate_text(seed * 5_000 + i, size) for i, size in enumerate(sizes)
    )
    markup = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in texts)
    return markup, " ".join([title, *texts])


@pytest.fixture(scope="module")
def extractor(spark) -> ContentExtractor:
    labelled_pages = [
        page(seed, make_article(seed, 1 + seed % 8)[0]) for seed in range(60)
    ]
    return ContentExtractor.fit(
        table(spark, "html string", zip([None, *labelled_pages]))
    )


def extract_texts(
    spark, extractor: ContentExtractor, pages: list[str | None]
) -> list[str]:
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string, text string", enumerate(pages))
    )
    return [text for _, text in rows(extractor.extract(pages_df), "page_id", "text")]


def test_extracts_articles_of_any_length_from_unseen_pages(spark, extractor):
    articles = [make_article(seed, 1 + seed % 9) for seed in range(100, 140)] + [
        make_article(7, 3_000)
    ]
    pages = [
        strip_labels(page(500 + i, markup)) for i, (markup, _) in enumerate(articles)
    ]
    assert extract_texts(spark, extractor, pages) == [text for _, text in articles]


def test_handles_markup_html_entities_and_edge_case_pages(spark, extractor):
    article = (
        "<h1>Fish &amp; chips</h1><p>un<b>bro</b>ken\n  caf&eacute;&nbsp;&#x41; 1 < 2<br>next"
        '<p title="a > b">open <i>tags<!-- <p>no</p> --><script>a = "</p>";</script><p>last</P>'
    )
    malformed_page = strip_labels(page(1, article))
    expected = "Fish & chips unbroken café A 1 < 2 next open tags last"
    pages = [malformed_page, malformed_page, None, "", "<div></div>"]
    assert extract_texts(spark, extractor, pages) == [expected, expected, "", "", ""]


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", '<a href="', "<!--", "<", "&#9", "<p>x"]
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    start = time.process_time()
    parse_pages([unit * 30_000 + "&#" + "9" * 5_000])
    assert time.process_time() - start < 5


def test_sum_product_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent, depth = np.array([[-1, 0, 1, 1, 0, 4, -1], [0, 1, 2, 2, 1, 2, 0]])
    features = rng.normal(size=(7, 3))
    weights = rng.normal(size=(3, 3, 4))
    scores = np.exp(np.tensordot(features, weights, 1))
    expected = np.zeros((7, 3, 3))
    for states in itertools.product(STATES, repeat=7):
        parent_states = [
            WRAPPER if parent_id < 0 else states[parent_id] for parent_id in parent
        ]
        weight = 1.0
        for node, (parent_state, state) in enumerate(zip(parent_states, states)):
            is_allowed = state >= parent_state and (state != WRAPPER or node in parent)
            parent_factor = scores[node, parent_state, 3] ** (
                1 / sum(parent == parent[node])
            )
            softmax = (
                scores[node, parent_state, state]
                / scores[node, parent_state, parent_state:3].sum()
            )
            weight *= is_allowed * parent_factor * softmax
        expected[range(7), parent_states, states] += weight
    actual = Trees(parent, depth, features).edge_marginals(weights)
    assert actual == pytest.approx(expected / expected[0].sum())


def test_empty_tables(spark, extractor):
    empty_df = table(spark, "html string", [])
    assert extractor.extract(empty_df).count() == 0
    with pytest.raises(ValueError):
        ContentExtractor.fit(empty_df)


@pytest.mark.parametrize(
    "markup",
    [
        "one <svg><svg><text>no</text></svg><svg/><text>no</text></SVG>two",
        "one <template><template>no</template><p>no</p></template>two",
        'one <script>write("<script>")</script>two',
        'one <video src="v">This browser plays no films.</video>two',
        "one <!-->t<!--->wo<!-- no -->",
        "o<acronym>n</acronym>e <ruby>t</ruby>w<picture><img></picture>o",
        "one two<svg><svg></svg>never closed",
    ],
)
def test_parses_only_visible_text_without_splitting_words(markup):
    assert [node.text for node in parse_pages([f"<p>{markup}"]) if node.text] == [
        "one two"
    ]
