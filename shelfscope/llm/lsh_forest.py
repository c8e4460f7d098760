"""MinHash signatures and an LSH forest over them (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with eight one-byte MinHash values. A region is an LSH bucket of sets that
share a label prefix, using the longest prefix that preserves recall at the threshold. Sparse
regions are compared pairwise. Oversized regions are passed whole to the exact comparison, because
splitting them on a longer prefix would separate similar sets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    matrix_to_binary_array,
    cells,
    to_flat_bytes,
    to_list_array,
    run_bounds,
)
from shelfscope.llm.components import LINK_SCHEMA, spanning_links
from shelfscope.llm.tasks import map_batches, align_batches_to_groups
from shelfscope.llm.words import mix
from shelfscope.operators.skew import HotKeys, lookup_join

TREES = 32
DEPTH = 8
MAX_REGION_SETS = 24
SIGNATURE_SCHEMA = "node long, size long, labels array<long>, sketch binary"

# Probability that a pair exactly at the threshold does not share a region in any tree.
_MISS_PROBABILITY = 1e-7
# The sketch Hamming distance of such a pair may exceed its mean by this many standard deviations.
_SKETCH_DEVIATIONS = 5.5
_PAIRS_PER_STEP = 1 << 18

_MIN_HASHES = TREES * DEPTH
_PERMUTATIONS = (
    mix(np.arange(1, _MIN_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def compute_signatures(elements: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    """Compute the `SIGNATURE_SCHEMA` fields for each set of well-mixed 64-bit `elements`.

    `node` is a hash of the whole set, `labels` has one label per tree, and `sketch` has one bit
    per MinHash value, used to estimate the similarity of two sets.
    """
    sizes = np.diff(bounds)
    non_empty = np.flatnonzero(sizes)
    nodes = np.zeros(len(sizes), np.uint64)
    nodes[non_empty] = np.add.reduceat(mix(elements), bounds[non_empty])
    elements32 = elements.astype(np.uint32)
    starts = bounds[non_empty]
    min_hashes = np.zeros((len(sizes), _MIN_HASHES), np.uint64)
    min_hashes[non_empty] = np.transpose(
        [np.minimum.reduceat(elements32 * perm, starts) for perm in _PERMUTATIONS]
    )
    hash_bytes = mix(min_hashes).astype(np.uint8)
    labels = to_list_array(
        hash_bytes.view("<i8").ravel(), np.arange(len(bounds)) * TREES
    )
    fields = [
        nodes.view(np.int64),
        sizes,
        labels,
        matrix_to_binary_array(np.packbits(hash_bytes & 1, axis=1)),
    ]
    return pa.StructArray.from_arrays(fields, ["node", "size", "labels", "sketch"])


def candidate_links(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return links that directly or transitively connect sets meeting the Jaccard `threshold`.

    `signatures` follows `SIGNATURE_SCHEMA`, with one row per node. In regions of up to
    `MAX_REGION_SETS` sets, pairs whose sketches are too dissimilar are dropped. In larger regions,
    all sets are connected regardless of their sketches. There is at most one link per set and tree.
    The false negative rate at the threshold is under one in a million, regardless of region size.
    """
    depth = _max_safe_depth(threshold)
    mismatch_prob = (1 - threshold) / 2
    stddev = math.sqrt(_MIN_HASHES * mismatch_prob * (1 - mismatch_prob))
    max_hamming = _MIN_HASHES * mismatch_prob + _SKETCH_DEVIATIONS * stddev

    entries = signatures.select(
        "node", "sketch", F.posexplode("labels").alias("tree", "label")
    )
    entries = entries.withColumn("prefix", F.shiftright("label", 8 * (DEPTH - depth)))
    region_keys = ["prefix", "tree"]
    if hot_keys := HotKeys(entries, region_keys):
        hot_entries, entries = hot_keys.split(entries)
    forest = (
        entries.repartition(*region_keys)
        .sortWithinPartitions(*region_keys)
        .select(F.xxhash64(*region_keys).alias("region"), "node", "sketch")
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "region"):
            regions, nodes = (column.to_numpy() for column in batch.columns[:2])
            pairs, star_links = _sparse_pairs_and_star_links(regions)
            sketches = (
                to_flat_bytes(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(len(nodes), -1)
            )
            similar_pairs = [
                chunk[
                    :,
                    np.bitwise_count(np.bitwise_xor(*sketches[chunk])).sum(1)
                    <= max_hamming,
                ]
                for chunk in np.array_split(
                    pairs, pairs.shape[1] // _PAIRS_PER_STEP + 1, axis=1
                )
            ]
            yield spanning_links(*nodes[np.hstack([*similar_pairs, star_links])])

    links = map_batches(forest, find_links, LINK_SCHEMA)
    return (
        links.union(_tied(hot_entries, region_keys)) if hot_keys else links
    ).distinct()


def _tied(entries: DataFrame, region_keys: list[str]) -> DataFrame:
    """Link each entry to its region's minimum node, without shuffling the region to one task."""
    min_nodes = entries.groupBy(*region_keys).agg(F.min("node").alias("target"))
    links = lookup_join(
        entries.select(*region_keys, "node"), min_nodes, region_keys, unique=True
    )
    return links.select(F.col("node").alias("source"), "target").filter(
        "source != target"
    )


def _max_safe_depth(threshold: float) -> int:
    depths = (
        d
        for d in range(1, DEPTH + 1)
        if (1 - threshold**d) ** TREES <= _MISS_PROBABILITY
    )
    return max(depths, default=1)


def _sparse_pairs_and_star_links(regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs within sparse regions, and star links to the first entry of oversized ones.

    Both are two-row index arrays whose size is linear in the number of entries.
    """
    sizes = np.diff(run_bounds(regions))
    region_idx, offsets = cells(sizes)
    is_oversized = sizes[region_idx] > MAX_REGION_SETS
    source, lag = cells(offsets * ~is_oversized)
    oversized = np.flatnonzero(is_oversized)
    return np.array([source, source - lag - 1]), np.array(
        [oversized, oversized - offsets[oversized]]
    )
