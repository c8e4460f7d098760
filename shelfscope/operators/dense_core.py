"""The k-core of the reviews: each reviewer has at least k products, and each product k reviewers.

Reviewers and products form a bipartite graph, from which nodes with degree below k are pruned
until none remain. Rewriting the edge list only pays off when many edges are removed, so small
cascades are followed by scanning for the neighbors of the few nodes pruned so far.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.skew import SaltedFacts, selective_join
from shelfscope.schemas import REVIEW_KEY, quoted
from shelfscope.sources.scratch import materialize, materialize_with_metric
from shelfscope.sources.sizes import fits_broadcast, materialize_unless_small

_MIN_REWRITE_FRACTION = 0.02


def core_reviews(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the unmodified reviews whose reviewer and product are both in the k-core, if any."""
    reviewer = _node_id("reviewerID")
    product = _node_id("asin")
    both_directions = F.stack(F.lit(2), reviewer, product, product, reviewer).alias(
        "node", "neighbor"
    )
    pairs = reviews.select(*REVIEW_KEY).dropna().distinct()
    while True:
        # Each pair is stored and shuffled once, and only expanded to two directed edges on read.
        pairs = materialize(pairs)
        edges = pairs.select(both_directions)
        degrees, edge_count = materialize_with_metric(
            edges.groupBy("node").count(), F.sum("count")
        )
        pruned_nodes = _find_nodes_to_prune(
            edges, degrees, k, enough=(edge_count or 0) * _MIN_REWRITE_FRACTION
        )
        if pruned_nodes is None:
            break
        pairs = _join_endpoints(
            pairs, {name: _ids(pruned_nodes, name) for name in REVIEW_KEY}, "left_anti"
        )
    core = selective_join(reviews, pairs, REVIEW_KEY, "left_semi")
    return core.select(*map(quoted, reviews.columns))


def pair_degrees(reviews: DataFrame) -> DataFrame:
    """Return each reviewer-product pair with its `reviews` count and the degree of both nodes."""
    pairs = materialize(
        reviews.groupBy("reviewerID", "asin").agg(F.count("*").alias("reviews"))
    )
    degree_cols = {"reviewerID": "reviewer_products", "asin": "product_reviewers"}
    degrees = {
        key: materialize_unless_small(
            pairs.groupBy(key).agg(F.count("*").alias(degree_cols[key]))
        )
        for key in degree_cols
    }
    return _join_endpoints(pairs, degrees, "inner").select(
        *pairs.columns, *degree_cols.values()
    )


def _join_endpoints(
    pairs: DataFrame, tables: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join materialized `pairs` to one table per key column. Each must be unique on its join key."""
    joined = pairs
    for key, table in tables.items():
        if fits_broadcast(table):
            joined = joined.join(F.broadcast(table), key, how)
        else:
            joined = SaltedFacts(joined, [key], origin=pairs).join(table, how)
    return joined


def _ids(nodes: DataFrame, column: str) -> DataFrame:
    """Extract the original `column` values from the node IDs that have that column's prefix."""
    matching_nodes = nodes.filter(F.col("node").startswith(column[0]))
    return matching_nodes.select(F.substr("node", F.lit(2)).alias(column))


def _node_id(column: str) -> Column:
    """Build a node ID, prefixed so that reviewer and product IDs never collide."""
    return F.concat(F.lit(column[0]), column)


def _find_nodes_to_prune(
    edges: DataFrame, degrees: DataFrame, k: int, enough: float
) -> DataFrame | None:
    """Return the nodes to prune, or None if there are none.

    Follow the cascade until the pruned nodes' total degree reaches `enough` or stops growing.
    """
    low_degree_nodes = degrees.filter(F.col("count") < k)
    total_degree = F.sum("count")
    pruned_nodes = low_degree_nodes
    pruned_degree = low_degree_nodes.agg(total_degree).first()[0]
    prev_pruned_degree = 0
    if not pruned_degree:
        return None
    while prev_pruned_degree < pruned_degree < enough:
        removed_edges = selective_join(
            edges, pruned_nodes.select("node"), ["node"], "left_semi"
        )
        degree_decrements = materialize(
            removed_edges.groupBy("neighbor").count().toDF("node", "cut")
        )
        affected_nodes = selective_join(
            degrees.filter(F.col("count") >= k), degree_decrements, ["node"]
        )
        cascaded_nodes = affected_nodes.filter(F.col("count") - F.col("cut") < k).drop(
            "cut"
        )
        prev_pruned_degree = pruned_degree
        pruned_nodes, pruned_degree = materialize_with_metric(
            low_degree_nodes.unionByName(cascaded_nodes), total_degree
        )
    return pruned_nodes
