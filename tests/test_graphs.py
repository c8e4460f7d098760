"""Compare the graph queries against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfscope.operators.graphs import page_rank
from shelfscope.plans import market
from tests.odd_dataset import write_dataset
from tests.sql import run_reference_query
from tests.support import sort_rows, product, read_raw_rows, rows


@pytest.fixture(scope="module")
def shapes_data(tmp_path_factory) -> str:
    """Write a graph with a long chain ending in a cycle and a hub linking to a five-node ring."""
    graph = {f"chain{i:02d}": [f"chain{i + 1:02d}"] for i in range(20)}
    graph |= {
        "chain20": ["chain19"],
        "hub": ["ring0"],
        "alone": ["alone", "unlisted", None],
    }
    graph |= {f"spoke{i}": ["hub"] for i in range(60)}
    graph |= {f"ring{i}": [f"ring{(i + 1) % 5}"] for i in range(5)}
    products = [
        product(asin, also_buy=dsts, also_view=dsts) for asin, dsts in graph.items()
    ]
    products += [
        product(asin, "Amazon Devices", "Amazon")
        for asin in ("chain00", "spoke9", "spoke10")
    ]
    return write_dataset(tmp_path_factory.mktemp("shapes"), raw_products=products)


@pytest.fixture(params=["sample_data", "odd_data", "shapes_data"])
def data(request) -> str:
    if request.param == "odd_data":
        request.getfixturevalue("as_large_data")
    return request.getfixturevalue(request.param)


def build_graph(data_path: str, column: str) -> dict[str, set[str]]:
    graph = defaultdict(set)
    for row in read_raw_rows(data_path, "raw_products"):
        if row["asin"] is not None:
            graph[row["asin"]].update(row[column] or [])
    return {asin: (targets & graph.keys()) - {asin} for asin, targets in graph.items()}


def test_influence_matches_exact_page_rank(spark, data):
    graph = build_graph(data, "also_buy")
    node_index = {asin: index for index, asin in enumerate(graph)}
    transitions = np.zeros((len(graph), len(graph)))
    for asin, targets in graph.items():
        target_indices = [node_index[target] for target in targets or graph]
        transitions[target_indices, node_index[asin]] = 0.85 / len(target_indices)
    scores = np.linalg.solve(
        np.eye(len(graph)) - transitions, np.full(len(graph), 0.15)
    )
    in_degree = Counter(target for targets in graph.values() for target in targets)
    expected = [
        (asin, in_degree[asin], scores[node_index[asin]]) for asin in sorted(graph)
    ]
    assert rows(market.also_buy_influence(spark, data)) == [
        (asin, count, pytest.approx(score, rel=0.01)) for asin, count, score in expected
    ]


def test_also_view_groups_match_connected_components(spark, data):
    graph = build_graph(data, "also_view")
    components = {asin: {asin} for asin in graph}
    for asin, targets in graph.items():
        merged = components[asin].union(*(components[target] for target in targets))
        components |= dict.fromkeys(merged, merged)
    review_counts = Counter(row["asin"] for row in read_raw_rows(data, "raw_reviews"))
    expected = [
        (
            asin,
            min(component),
            len(component),
            sum(review_counts[member] for member in component),
        )
        for asin, component in components.items()
    ]
    assert rows(market.also_view_groups(spark, data)) == sort_rows(expected)


def test_purchase_reach_matches_breadth_first_search(spark, data):
    graph = build_graph(data, "also_buy")
    frontier = {
        asin: (0, asin)
        for asin in run_reference_query(data, "device_products").asin.dropna()
    }
    visited = {}
    while frontier:
        visited |= frontier
        paths = [
            (target, (hops + 1, origin))
            for asin, (hops, origin) in frontier.items()
            for target in graph[asin] - visited.keys()
        ]
        frontier = dict(sorted(paths, reverse=True))
    expected = [(asin, *path) for asin, path in visited.items()]
    assert rows(market.device_purchase_reach(spark, data)) == sort_rows(expected)


def test_page_rank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError):
        page_rank(spark.range(0), spark.range(0), damping=1)
