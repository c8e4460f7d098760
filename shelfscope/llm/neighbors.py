"""Approximate nearest neighbors by inner product, over a sharded, robust-pruned graph index.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each shard has its own graph. Each query block searches every shard, and the top results are merged.

Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a null,
NaN or infinite component. Duplicate ids keep their lexicographically smallest vector. Only vectors
of the same dimension are compared. Columns other than the id and `embedding` are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_bounds, cells, to_list_array
from shelfscope.llm.pruned_graph import (
    GraphSettings,
    to_scaled_points,
    beam_search,
    build_graph,
)
from shelfscope.llm.tasks import ship_package
from shelfscope.operators.ranking import ranking_order, top_n_per_group
from shelfscope.operators.skew import explode_range
from shelfscope.sources.scratch import materialize, materialize_with_metric

SHARD_VECTORS = 8192
BLOCK_QUERIES = 16_384
SEARCH_BEAM = 40

_BEAM_PER_RESULT = 3
_QUERIES_PER_STEP = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build an index over (`vec_id`, `embedding`) rows as a materialized table that can be saved.

    The index has one row per (`shard`, `dimensions`, `node`), with the node's `embedding`, its
    `links` and the `vec_ids` in the shard that share this vector.
    """
    ship_package(vectors.sparkSession)
    valid_vectors, count = materialize_with_metric(
        _filter_valid_vectors(vectors, "vec_id"), F.count("*")
    )
    num_shards = max(1, -(-count // shard_vectors))
    group_keys = ["shard", "dimensions"]
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards) + 1
    )
    schema = (
        "shard long, dimensions int, node int, vec_ids array<long>, "
        f"embedding {dict(valid_vectors.dtypes)['embedding']}, links array<int>"
    )
    grouped = _repartition_by_group(sharded, num_shards, group_keys).groupBy(
        *group_keys
    )
    return materialize(
        grouped.applyInArrow(lambda shard: _index_shard(shard, settings), schema)
    )


def nearest_neighbors(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    base_beam_width: int = SEARCH_BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top `k` (`rank`, `vec_id`, `score`) per (`query_id`, `embedding`).

    The score is the inner product of the original vectors in double precision; ties go to the
    smaller vec_id. A vec_id equal to the query's own id is excluded. The beam width grows with `k`
    from `base_beam_width` and is independent of the number of shards.
    """
    ship_package(index.sparkSession)
    queries, count = materialize_with_metric(
        _filter_valid_vectors(queries, "query_id"), F.count("*")
    )
    num_shards = index.agg(F.max("shard")).first()[0] or 1
    num_blocks = max(1, -(-count // block_queries))
    beam_width = max(k + 1, base_beam_width + _BEAM_PER_RESULT * k)
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), num_blocks) + 1
    )
    tile_keys = ["shard", "block", "dimensions"]
    index_tiles, query_tiles = (
        _repartition_by_group(
            explode_range(df, F.lit(copies), name, spread=False),
            num_shards * num_blocks,
            tile_keys,
        )
        for df, copies, name in (
            (index, num_blocks, "block"),
            (queries, num_shards, "shard"),
        )
    )
    candidates = (
        index_tiles.groupBy(*tile_keys)
        .cogroup(query_tiles.groupBy(*tile_keys))
        .applyInArrow(
            lambda graph, query_block: _search_shard(graph, query_block, k, beam_width),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], ranking_order("score", "vec_id"), k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        vectors.filter(
            F.isnotnull(id_column) & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col(id_column).cast("long").alias(id_column))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _repartition_by_group(
    df: DataFrame, num_groups: int, group_keys: list[str]
) -> DataFrame:
    """Set an explicit partition count so AQE does not coalesce small but compute-heavy groups."""
    max_partitions = 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(4 * num_groups, max_partitions), *group_keys)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _index_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    unique_vectors, inverse = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    count = len(unique_vectors)
    ids = shard["vec_id"].to_numpy()
    order = np.random.default_rng(0).permutation(count)
    unique_vectors = unique_vectors[order]
    nodes = np.argsort(order)[inverse]
    links = build_graph(to_scaled_points(unique_vectors), settings)
    return pa.table(
        {
            "shard": shard["shard"][:count],
            "dimensions": shard["dimensions"][:count],
            "node": np.arange(count, dtype=np.int32),
            "vec_ids": to_list_array(
                ids[np.lexsort([ids, nodes])], lengths_to_bounds(np.bincount(nodes))
            ),
            "embedding": to_list_array(
                unique_vectors.ravel(), np.arange(count + 1) * unique_vectors.shape[1]
            ),
            "links": to_list_array(
                links[links < count], lengths_to_bounds((links < count).sum(axis=1))
            ),
        }
    )


def _search_shard(
    graph: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(graph) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    graph = graph.sort_by("node")
    vectors = _to_embedding_matrix(graph).astype(float)
    adjacency = graph["links"].combine_chunks()
    degrees = adjacency.value_lengths().to_numpy()
    links = np.full((len(graph), degrees.max() + 1), len(graph), np.int32)
    links[cells(degrees)] = adjacency.flatten().to_numpy()
    points = to_scaled_points(vectors)
    members = graph["vec_ids"].combine_chunks()
    results = []
    for start in range(0, len(query_block), _QUERIES_PER_STEP):
        batch = query_block.slice(start, _QUERIES_PER_STEP)
        queries = _to_embedding_matrix(batch).astype(float)
        beams = beam_search(
            points, links, to_scaled_points(queries, axis=1), beam_width
        )
        results.append(
            _rerank_top_k(
                beams, vectors, members, queries, batch["query_id"].to_numpy(), k
            )
        )
    return pa.concat_tables(results)


def _rerank_top_k(
    beams: np.ndarray,
    vectors: np.ndarray,
    members: pa.ListArray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Rerank the nodes in each query's beam by exact score and return the top `k` vector ids."""
    query_idx, beam_idx = np.nonzero(beams < len(vectors))
    nodes = beams[query_idx, beam_idx]
    # Sum one dimension at a time so that equal vectors get identical scores in every shard.
    scores = sum(q[query_idx] * v[nodes] for q, v in zip(queries.T, vectors.T))
    sizes = members.value_lengths().to_numpy()
    hit_idx, member_idx = cells(np.minimum(sizes[nodes], k + 1))
    vec_ids = members.flatten().to_numpy()[
        lengths_to_bounds(sizes)[nodes[hit_idx]] + member_idx
    ]
    not_self = vec_ids != query_ids[query_idx[hit_idx]]
    query_idx, scores, vec_ids = (
        query_idx[hit_idx[not_self]],
        scores[hit_idx[not_self]],
        vec_ids[not_self],
    )
    top_k = np.lexsort([vec_ids, -scores, query_idx])[
        cells(np.bincount(query_idx))[1] < k
    ]
    return pa.table(
        [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
        schema=_RESULT_SCHEMA,
    )
