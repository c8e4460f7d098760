"""Connected components of an edge list (`source`, `target`) with 64-bit node IDs."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.tasks import map_batches
from shelfscope.operators.graphs import contract, follow_merges
from shelfscope.sources.scratch import materialize

LINK_SCHEMA = "source long, target long"
LINKS_PER_TASK = 10_000

_LINKS_PER_STEP = 1_000_000


def spanning_links(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[root][is_non_root]}
    )


def components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return a materialized mapping of each connected `node` to its `component`, a member's ID.

    Each partition first drops its redundant edges. Salted joins then contract the graph until at
    most `links_per_task` edges remain. A single task merges those, avoiding a long tail of
    iterations over very little data.
    """
    edges = materialize(map_batches(edges, _reduce_links, LINK_SCHEMA))
    merges = []
    while edges.count() > links_per_task:
        merged, edges = contract(edges, seed=len(merges))
        merges.append(merged)
    contracted_labels = map_batches(
        edges.coalesce(1), _merge_components, "node long, component long"
    )
    return materialize(
        reduce(follow_merges, reversed(merges), contracted_labels).select(
            "node", "component"
        )
    )


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return spanning_links(
        *(column.to_numpy() for column in pa.concat_batches(batches).columns)
    )


def _reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_STEP:
            yield _stars(buffer)
            buffer = []
    if buffer:
        yield _stars(buffer)


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        star_edges = _stars(batches)
        roots = star_edges["target"].unique()
        yield star_edges.rename_columns(["node", "component"])
        yield pa.record_batch({"node": roots, "component": roots})
