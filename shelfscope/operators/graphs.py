"""Graph algorithms over materialized tables of `node` ids and distinct `source` to `target` edges.

Each runs until convergence, with no iteration limit. Every pass is checkpointed to the shared
scratch directory, which truncates lineage and limits recomputation after executor loss to one pass.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.skew import SaltedFacts, balanced_join, lookup_join
from shelfscope.sources.scratch import materialize, materialize_with_metric

# The steps of a pass share one query plan, so the edges are shuffled only once per pass.
_STEPS_PER_PASS = 8
# Pruning rewrites the edges, so wait until newly visited nodes reach this fraction of the edge count.
_MIN_PRUNE_FRACTION = 0.05

_ENDPOINT_COLUMNS = ("source", "target")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Add each node's PageRank `score`, scaled to mean 1, with a relative error below `tolerance`.

    Dangling nodes contribute equally to every node, which only rescales the solution. The iteration
    is therefore score = 1 + (damped scores `received` along edges), normalized at the end. Scores
    increase monotonically. If step k increases every score by at most e, or by at most the fraction
    e / (k + 1), the relative error is at most e. The second criterion avoids slow convergence on hubs.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    source_weights = edges.groupBy("source").agg(
        (damping / F.count("*")).alias("share")
    )
    weighted_edges = materialize(
        lookup_join(edges, source_weights, ["source"], unique=True)
    )
    salted_edges = _salt_edges(weighted_edges, "source")
    score = 1 + F.coalesce("received", F.lit(0.0))
    delta = F.col("change")
    target_node = F.col("target").alias("source")
    weight = F.col("share")
    rank_aggs = F.sum(score * weight).alias("received"), F.sum(delta * weight).alias(
        "change"
    )
    convergence_metrics = F.struct(
        F.max(delta), F.max(delta / score), F.sum("received")
    )

    # Only nodes with incoming edges have a row; all other nodes keep a score of 1.
    ranks = weighted_edges.groupBy(target_node).agg(F.sum(weight).alias("received"))
    ranks = ranks.withColumn("change", F.col("received"))
    step = 1
    while True:
        for _ in range(_STEPS_PER_PASS):
            contributions = salted_edges.join(ranks.hint("shuffle_hash"), "left")
            ranks = contributions.groupBy(target_node).agg(*rank_aggs)
            step = step + 1
        ranks, (max_delta, max_relative_delta, total_received) = (
            materialize_with_metric(ranks, convergence_metrics)
        )
        if not total_received or min(
            max_delta, max_relative_delta * (step + 1)
        ) <= tolerance / (1 + tolerance):
            break

    mean_score = 1 + total_received / nodes.count() if total_received else 1.0
    scored_nodes = nodes.join(ranks.withColumnRenamed("source", "node"), "node", "left")
    return scored_nodes.select(*nodes.columns, (score / mean_score).alias("score"))


def _salt_edges(edges: DataFrame, join_key: str) -> SaltedFacts:
    # Filter explicitly: Spark would infer this for only some steps and shuffle the edges twice.
    return SaltedFacts(edges.filter(F.isnotnull("target")), [join_key])


def shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's minimum `hops` and nearest `origin` (lowest id on a tie).

    Runs a breadth-first search from `start_nodes`, one step per hop. Edges into visited nodes are
    pruned. Those nodes cannot be revisited and leave the working set, so a long tail of small
    frontiers processes little data regardless of how many nodes were visited earlier.
    """
    node = F.col("node")
    hops = F.col("hops")
    is_self_loop = F.col("cost") == 0
    # Zero-cost self-loops carry the nodes visited in one step into the next.
    self_loops = edges.select("target").distinct().select("target", "target", F.lit(0))
    active_edges = (
        edges.select(*_ENDPOINT_COLUMNS, F.lit(1))
        .union(self_loops)
        .toDF("node", "target", "cost")
    )
    active_edges, edge_count = materialize_with_metric(active_edges, F.count("*"))
    salted_edges = _salt_edges(active_edges, "node")
    target_node = F.col("target").alias("node")
    shortest_path_aggs = (
        F.min(hops + F.col("cost")).alias("hops"),
        F.coalesce(F.min(F.when(is_self_loop, F.col("origin"))), F.min("origin")).alias(
            "origin"
        ),
    )
    progress_metrics = F.struct(F.max(hops), F.count("*"))

    settled_batches = []
    visited = start_nodes.select(node, F.lit(0).alias("hops"), node.alias("origin"))
    paths, depth = visited, 0
    while True:
        for _ in range(_STEPS_PER_PASS):
            candidate_paths = salted_edges.join(paths.hint("shuffle_hash")).filter(
                is_self_loop | (hops == depth)
            )
            paths = candidate_paths.groupBy(target_node).agg(*shortest_path_aggs)
            depth = depth + 1
        visited = visited.union(paths.join(visited, "node", "left_anti"))
        visited, (max_hops, visited_count) = materialize_with_metric(
            visited, progress_metrics
        )
        if max_hops != depth:
            return reduce(DataFrame.union, settled_batches, visited)
        paths = visited.filter(hops == depth)
        if visited_count >= edge_count * _MIN_PRUNE_FRACTION:
            visited_targets = visited.select(node.alias("target"))
            remaining_edges = balanced_join(
                active_edges, visited_targets, ["target"], "left_anti"
            )
            active_edges, edge_count = materialize_with_metric(
                remaining_edges, F.count("*")
            )
            settled_batches.append(visited)
            salted_edges = _salt_edges(active_edges, "node")
            visited = visited.limit(0)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `component`, labeled with a member's id. Edges are treated as undirected.

    In each pass every node merges into the neighbor, or itself, that comes first in a new random
    order (randomised contraction: Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor on average, so even long chains take a logarithmic number of passes.
    """
    mappings, remaining_edges = [], edges
    while not remaining_edges.isEmpty():
        mapping, remaining_edges = contract(remaining_edges, seed=len(mappings))
        mappings.append(mapping)
    identity_mapping = nodes.withColumn("component", F.col("node"))
    return reduce(follow_merges, [*reversed(mappings), identity_mapping])


def contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass; return the `node` to `component` mapping and the contracted edges."""
    mapping = materialize(_min_neighbors(edges, seed))
    for endpoint in _ENDPOINT_COLUMNS:
        labeled_edges = balanced_join(
            edges, mapping.toDF(endpoint, "component"), [endpoint], unique=True
        )
        edges = labeled_edges.drop(endpoint).withColumnRenamed("component", endpoint)
    undirected_edges = edges.select(
        F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS)
    ).toDF(*_ENDPOINT_COLUMNS)
    return mapping, materialize(
        undirected_edges.filter(F.col("source") != F.col("target")).distinct()
    )


def _min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in _ENDPOINT_COLUMNS]
    min_hash_endpoint = F.when(hashes[0] < hashes[1], F.col("source")).otherwise(
        F.col("target")
    )
    return (
        edges.withColumn("node", F.explode(F.array(*_ENDPOINT_COLUMNS)))
        .groupBy("node")
        .agg(F.min_by(min_hash_endpoint, F.least(*hashes)).alias("component"))
    )


def follow_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two mappings, replacing each `component` in `earlier` with its `later` one, if any."""
    final_components = later.select("node", "component").toDF("component", "final")
    joined = lookup_join(earlier, final_components, ["component"], "left")
    return joined.withColumn("component", F.coalesce("final", "component")).drop(
        "final"
    )
