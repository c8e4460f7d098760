"""Per-shard graph index in NumPy: greedy search and robust pruning (Subramanya et al., 2019).

Searches maximize the inner product and are batched, with one query per array row. `links` has one
row of out-neighbors per point. Partial rows are padded with the number of points as a sentinel.
"""

from dataclasses import dataclass

import numpy as np

from shelfscope.llm.arrays import cells, run_bounds

_SEARCHES_AT_ONCE = 256
_EXPANDED_PER_STEP = 4
_ENTRY_POINTS = 32


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    A point keeps up to `degree` links when pruned, and can accumulate 1.5 times as many before it
    is pruned again. `beam` is the beam width of the candidate search. A link is dropped if a
    selected neighbor is `relaxation` times closer to its target; values above 1 preserve some
    long-range links.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def to_scaled_points(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32, max-abs scaled (globally or along `axis`) to stay in range."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the `links` adjacency array. The points must be in random order.

    Points are inserted in batches of increasing size. Each point searches the current graph and
    links to a pruned subset of the visited nodes, which then get reverse links to it.
    """
    count = len(points)
    links = np.full((count, settings.degree * 3 // 2), count, np.int32)
    inserted = 1
    while inserted < count:
        new_nodes = np.arange(
            inserted, min(count, inserted + min(1 + inserted // 4, _SEARCHES_AT_ONCE))
        )
        entry_points = np.arange(min(inserted, _ENTRY_POINTS))
        _, visited = _expand_beams(
            points, links, entry_points, points[new_nodes], settings.beam
        )
        links[new_nodes, : settings.degree] = robust_prune(
            points, new_nodes, visited, settings
        )
        _add_reverse_links(points, links, new_nodes, settings)
        inserted += len(new_nodes)
    return links


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top `beam_width` points found for each query, unordered.

    The search starts from the points with the largest norms and a few random points.
    """
    high_norm_nodes = np.argsort(-np.square(points).sum(axis=1), kind="stable")[
        : beam_width // 2
    ]
    random_nodes = np.setdiff1d(
        np.arange(min(beam_width, len(points))), high_norm_nodes
    )
    entry_points = np.concatenate([high_norm_nodes, random_nodes])[:beam_width]
    batches = np.array_split(queries, -(-len(queries) // _SEARCHES_AT_ONCE))
    return np.vstack(
        [
            _expand_beams(points, links, entry_points, batch, beam_width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to `degree` nearby, directionally diverse candidates for each of the `nodes`.

    Candidates are considered by descending inner product. Each is selected unless it is closer to
    an already selected neighbor than to the node. Remaining slots go to candidates that pass the
    relaxed test. Distances use normalized vectors; otherwise a single high-norm vector would
    dominate all others.
    """
    sentinel = len(points)
    order = np.argsort(
        -_inner_products(points, candidates, points[nodes]), axis=1, kind="stable"
    )
    candidates = np.take_along_axis(
        candidates, order[:, : (candidates < sentinel).sum(1).max()], 1
    )
    vectors = points.take(np.column_stack([nodes, candidates]), axis=0, mode="clip")
    gram = vectors @ vectors.transpose(0, 2, 1)
    norms = np.sqrt(gram.diagonal(axis1=1, axis2=2) + np.finfo(np.float32).tiny)
    sq_dists = 2 - 2 * gram / norms[:, :, None] / norms[:, None, :]
    node_dists = np.where(candidates < sentinel, sq_dists[:, 0, 1:], np.inf)
    pairwise_dists = sq_dists[:, 1:, 1:]
    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), settings.degree)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for factor in 1.0, settings.relaxation**2:
        for rank in range(candidates.shape[1]):
            is_eligible = factor * dist_to_selected[:, rank] > node_dists[:, rank]
            rows = np.flatnonzero(
                is_eligible & (free_slots > 0) & ~is_selected[:, rank]
            )
            is_selected[rows, rank] = True
            free_slots[rows] -= 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dists[rows, rank]
            )
    neighbors = np.full((len(nodes), settings.degree), sentinel, np.int32)
    neighbors[cells(settings.degree - free_slots)] = candidates[is_selected]
    return neighbors


def _inner_products(
    points: np.ndarray, indices: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    products = (points.take(indices, axis=0, mode="clip") @ queries[:, :, None])[
        :, :, 0
    ]
    return np.where(indices < len(points), products, -np.inf)


def _expand_beams(
    points: np.ndarray,
    links: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand open nodes best-first until none remain. Return the beams and all expanded nodes."""
    sentinel = len(points)
    rows = np.arange(len(queries))[:, None]
    beam = np.full(
        (len(queries), max(beam_width, len(entry_points), _EXPANDED_PER_STEP)),
        sentinel,
        np.int32,
    )
    beam[:, : len(entry_points)] = entry_points
    scores = _inner_products(points, beam, queries)
    is_open = beam < sentinel
    is_seen = np.zeros((len(queries), sentinel + 1), bool)
    is_seen[:, [*entry_points, sentinel]] = True
    expanded = []
    while is_open.any():
        best = _top_k_indices(np.where(is_open, scores, -np.inf), _EXPANDED_PER_STEP)
        expanded.append(np.where(is_open[rows, best], beam[rows, best], sentinel))
        is_open[rows, best] = False
        discovered = []
        for node in expanded[-1].T:
            neighbors = np.where(
                node[:, None] < sentinel,
                links.take(node, axis=0, mode="clip"),
                sentinel,
            )
            discovered.append(np.where(is_seen[rows, neighbors], sentinel, neighbors))
            is_seen[rows, neighbors] = True
        candidates = np.sort(np.hstack(discovered), axis=1)
        candidates = candidates[:, : (candidates < sentinel).sum(axis=1).max()]
        scores = np.hstack([scores, _inner_products(points, candidates, queries)])
        top_k = _top_k_indices(scores, beam.shape[1])
        beam = np.hstack([beam, candidates])
        is_open = np.hstack([is_open, candidates < sentinel])
        beam = beam[rows, top_k]
        scores = scores[rows, top_k]
        is_open = is_open[rows, top_k]
    return beam, np.hstack(expanded)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _add_reverse_links(
    points: np.ndarray,
    links: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
):
    """Add the reverse of each link from `new_nodes`, and prune the rows that overflow."""
    sentinel, max_degree = len(points), links.shape[1]
    row, column = np.nonzero(links[new_nodes] < sentinel)
    order = np.argsort(links[new_nodes[row], column], kind="stable")
    sources = new_nodes[row[order]]
    targets = links[new_nodes[row], column][order]
    bounds = run_bounds(targets)
    targets = targets[bounds[:-1]]
    reverse_counts = np.diff(bounds)
    reverse_links = np.full((len(targets), reverse_counts.max()), sentinel, np.int32)
    reverse_links[cells(reverse_counts)] = sources
    merged = np.sort(np.hstack([links[targets], reverse_links]), axis=1)
    links[targets] = merged[:, :max_degree]
    overflow_rows = np.flatnonzero(merged[:, max_degree] < sentinel)
    for start in range(0, len(overflow_rows), _SEARCHES_AT_ONCE):
        batch = overflow_rows[start : start + _SEARCHES_AT_ONCE]
        nodes = targets[batch]
        links[nodes] = sentinel
        links[nodes, : settings.degree] = robust_prune(
            points, nodes, merged[batch], settings
        )
