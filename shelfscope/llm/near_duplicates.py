"""Near-duplicate detection with LSH forest candidates and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. The connected components
of the LSH candidate graph form neighborhoods, which contain all true links. Each text is then
shuffled to a size-bounded tile of its neighborhood for comparison, rather than once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import lsh_forest
from shelfscope.llm.arrays import lengths_to_bounds, to_list_array, run_bounds
from shelfscope.llm.components import LINK_SCHEMA, components
from shelfscope.llm.tasks import (
    chunk_slices,
    map_batches,
    row_key,
    stored,
    make_text_udf,
    align_batches_to_groups,
    sanitize_text,
)
from shelfscope.llm.words import Words
from shelfscope.operators.skew import (
    balanced_join,
    prefilter_by_keys,
    lookup_join,
    repartition_wide,
    split_by_key_bitmap,
)
from shelfscope.sources.scratch import materialize, materialize_with_metric

BLOCK_BYTES = 8 << 20
# Bytes added to each text's weight to cap the number of short texts in a block.
_TEXT_OVERHEAD = 4096


@dataclass(frozen=True)
class Similarity:
    """Links texts whose word shingle sets have a Jaccard similarity of at least `percent`.

    ASCII letters are lowercased first. Shingles and shingle sets are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 50 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def holds(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest doc_id in the row's connected component, and `kept` is true if
    that is the row's own doc_id. Null texts and texts without words have no shingles or links.
    Duplicate rows get the same result. A row with a null doc_id can be linked, but never supplies
    the `component_id` and is not `kept`. Extra input columns are ignored. `block_bytes` limits how
    much text is compared at once and does not affect the result.
    """
    rows = _components_of_rows(docs, similarity, block_bytes)
    component_ids = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return lookup_join(rows, component_ids, ["component"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each near-duplicate group.

    All columns are preserved. Rows with the same doc_id and text are deduplicated. Each text
    without words forms its own group.
    """
    canonical_row = F.min_by(
        "row", F.struct(F.isnull("doc_id"), "doc_id", "row")
    ).alias("row")
    rows = _components_of_rows(docs, similarity, BLOCK_BYTES)
    groups = rows.groupBy("component").agg(canonical_row, F.count("*").alias("members"))
    groups = materialize(groups.filter(F.col("members") > 1))
    member_keys = materialize(
        lookup_join(rows, groups, ["component"], "left_semi").select("row")
    )
    keyed = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    # Shuffle only the texts that may belong to a duplicate group.
    candidates, unique_docs = split_by_key_bitmap(keyed, member_keys, ["row"])
    duplicate_keys = member_keys.subtract(groups.select("row"))
    deduplicated = candidates.dropDuplicates(["row"]).join(
        duplicate_keys, "row", "left_anti"
    )
    return unique_docs.union(deduplicated).select("document.*")


@stored
def _components_of_rows(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    signature_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: lsh_forest.compute_signatures(*similarity.sets(texts)),
        lsh_forest.SIGNATURE_SCHEMA,
    )
    rows = docs.select(
        row_key().alias("row"), "doc_id", sanitize_text("text").alias("text")
    )
    weight = (F.octet_length("text").cast("long") + _TEXT_OVERHEAD).alias("weight")
    signatures = rows.select(
        "row", "doc_id", weight, signature_udf("text").alias("signature")
    )
    signatures = materialize(
        signatures.select("row", "doc_id", "weight", "signature.*")
    )
    nodes = materialize(
        signatures.filter(F.col("size") > 0).drop("doc_id").dropDuplicates(["node"])
    )

    candidates = lsh_forest.candidate_links(nodes, similarity.percent / 100)
    members = components(candidates).withColumnRenamed("component", "neighborhood")
    members = materialize(
        members.join(nodes.select("node", "row", "size", "weight"), "node")
    )
    texts = prefilter_by_keys(
        rows.select("row", "text"), members, ["row"]
    ).dropDuplicates(["row"])
    block_counts = _count_required_blocks(members, block_bytes, "blocks")
    members = (
        lookup_join(members, block_counts, ["neighborhood"], "left")
        .join(texts, "row")
        .drop("row")
    )

    verified = _verify_components(members, similarity, block_bytes)
    fallback_id = F.when(F.col("size") > 0, F.col("node")).otherwise(F.col("row"))
    joined = balanced_join(
        signatures.select("row", "doc_id", "size", "node"), verified, ["node"], "left"
    )
    return joined.select(
        "row", "doc_id", "size", F.coalesce("component", fallback_id).alias("component")
    )


def _verify_components(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Compute the exact connected components within each neighborhood.

    A neighborhood that spans multiple blocks is first split on its rare shingles. Any part that
    still spans multiple blocks is hash-partitioned twice with different seeds, which connects most
    of a large group. Only the outliers outside its largest component are then replicated to every
    block.
    """
    is_split = F.col("blocks") > 1
    members, any_split = materialize_with_metric(members, F.bool_or(is_split))
    if any_split:
        refined = _split_neighborhoods(
            members.filter(is_split), similarity, block_bytes
        )
        refined, any_split = materialize_with_metric(refined, F.bool_or(is_split))
        members = members.filter(~is_split).unionByName(refined)
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    )
    links = _verify_links(
        _assign_tiles(replicated, "deal", _block("blocks", "deal")), similarity
    )
    initial_components = components(links)
    if not any_split:
        return initial_components

    oversized = members.filter(is_split).join(initial_components, "node", "left")
    oversized = materialize(
        oversized.withColumn("component", F.coalesce("component", "node"))
    )
    outliers = _find_linkable_outliers(oversized, similarity)
    if outliers.isEmpty():
        return initial_components
    outlier_blocks = materialize(
        _count_required_blocks(outliers, block_bytes, "parties")
    )
    outlier_copies = balanced_join(
        outliers, outlier_blocks, ["neighborhood"]
    ).withColumn("block", _explode_range("blocks"))
    member_copies = balanced_join(
        oversized, outlier_blocks, ["neighborhood"]
    ).withColumn("party", _explode_range("parties"))
    outlier_tiles = _assign_tiles(outlier_copies, _block("parties"), "block")
    links = _verify_links(
        outlier_tiles.union(_assign_tiles(member_copies, "party", _block("blocks"))),
        similarity,
    )
    return components(links.union(initial_components))


def _split_neighborhoods(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Regroup the members that may have a link into new neighborhoods, losing no true links."""
    assignments = components(_prefix_filter_links(members, similarity)).toDF(
        "node", "neighborhood"
    )
    weights = assignments.join(members.select("node", "weight"), "node")
    block_counts = _count_required_blocks(weights, block_bytes, "blocks")
    assignments = lookup_join(assignments, block_counts, ["neighborhood"], "left")
    return members.drop("neighborhood", "blocks").join(assignments, "node")


def _prefix_filter_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Use prefix and size filtering to build candidate links that connect every similar pair.

    Each set is ordered by ascending shingle frequency. The overlap of two sets is at most the
    suffix length (`rest`) of either at their first shared shingle, so that shingle must be in the
    prefix of both, and in an even shorter prefix of the smaller set. All sets with a shingle in
    their prefix link to a single anchor set.
    """
    suffix_length, size = F.col("rest"), F.col("size")
    shingles = members.select(
        "node", "size", _explode_shingles(members, similarity).alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = materialize(
        lookup_join(shingles, shared_shingles, ["shingle"], unique=True)
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(similarity.holds(suffix_length, size, suffix_length))
        .drop("count")
    )
    anchors = (
        prefixes.filter(similarity.holds(suffix_length, size, size))
        .groupBy("shingle")
        .agg(F.min("node").alias("target"), F.min("size").alias("least_size"))
    )
    return (
        lookup_join(prefixes, anchors, ["shingle"], unique=True)
        .filter(similarity.holds(suffix_length, size, F.greatest("rest", "least_size")))
        .select(F.col("node").alias("source"), "target")
        .filter("source != target")
        .distinct()
    )


def _find_linkable_outliers(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members outside the largest component that could link to another component.

    The similarity upper bound assumes that a single match contains all of the member's shingles
    that occur in other components, and is as small as the neighborhood's smallest set. This rules
    out most large groups of documents that only share a template.
    """
    neighborhood_stats = (
        members.groupBy("neighborhood", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("neighborhood")
        .agg(
            F.max_by("component", F.struct("members", "component")).alias("largest"),
            F.min("size").alias("least_size"),
        )
    )
    with_stats = lookup_join(members, neighborhood_stats, ["neighborhood"], "left")
    outliers = materialize(with_stats.filter(F.col("component") != F.col("largest")))
    if outliers.isEmpty():
        return outliers

    shingle = _explode_shingles(members, similarity)
    join_keys = ["neighborhood", "shingle"]
    shared_shingles = (
        members.withColumn("shingle", shingle)
        .groupBy(*join_keys)
        .agg((F.min("component") != F.max("component")).alias("crosses"))
        .filter("crosses")
    )
    outlier_shingles = outliers.select("neighborhood", "node", shingle.alias("shingle"))
    overlaps = (
        lookup_join(outlier_shingles, shared_shingles, join_keys, "left_semi")
        .groupBy("node")
        .count()
    )
    may_link = similarity.holds(
        F.col("count"), F.col("size"), F.greatest("count", "least_size")
    )
    return materialize(outliers.join(overlaps, "node").filter(may_link))


def _explode_shingles(members: DataFrame, similarity: Similarity) -> Column:
    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, bounds = similarity.sets(texts)
        return to_list_array(shingles.view(np.int64), bounds)

    return F.explode_outer(
        make_text_udf(members.sparkSession, to_shingle_lists, "array<long>")("text")
    )


def _count_required_blocks(
    members: DataFrame, block_bytes: int, output_column: str
) -> DataFrame:
    num_blocks = F.ceil(F.least(F.sum("weight") / block_bytes, F.count("*") / 2))
    return members.groupBy("neighborhood").agg(num_blocks.alias(output_column))


def _block(count_column: str, *seed_columns: str) -> Column:
    return F.pmod(F.xxhash64("node", *seed_columns), F.col(count_column))


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))


def _assign_tiles(members: DataFrame, *tile_keys: Column | str) -> DataFrame:
    return members.select(
        F.xxhash64("neighborhood", *tile_keys).alias("tile"), "node", "text"
    )


def _verify_links(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        )
        for batch in align_batches_to_groups(chunks, "tile"):
            shingled = (
                similarity.sets(batch["text"][rows])
                for rows in chunk_slices(batch["text"])
            )
            shingle_sets = [
                s
                for shingles, bounds in shingled
                for s in np.split(shingles, bounds[1:-1])
            ]
            links = [
                (start + source, start + target)
                for start, end in pairwise(run_bounds(batch["tile"].to_numpy()))
                for source, target in _spanning_forest(
                    shingle_sets[start:end], similarity
                )
            ]
            sources, targets = batch["node"].to_numpy()[
                np.array(links, int).reshape(-1, 2).T
            ]
            yield pa.record_batch({"source": sources, "target": targets})

    # Materialize the result: a second Python operator in the same task would double the number of
    # Python workers, and they stay alive afterwards.
    sorted_tiles = repartition_wide(tiles, ["tile"]).sortWithinPartitions("tile")
    return materialize(map_batches(sorted_tiles, verify_batches, LINK_SCHEMA))


def _spanning_forest(
    shingle_sets: list[np.ndarray], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield verified links that form a spanning tree of each connected component.

    Each set is compared only with unvisited sets. Sets with too many shingles that occur in no
    other set cannot meet the threshold and are skipped.
    """
    sizes = np.array([len(s) for s in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    bounds = lengths_to_bounds(sizes)
    in_current = np.zeros(len(vocabulary), bool)
    max_overlaps = np.add.reduceat(
        (np.bincount(codes) > 1)[codes], bounds[:-1], dtype=int
    )
    may_link = similarity.holds(max_overlaps, sizes, max_overlaps)
    unvisited, unvisited_codes = (
        np.flatnonzero(may_link),
        codes[np.repeat(may_link, sizes)],
    )
    frontier = []
    while len(unvisited):
        current = frontier.pop() if frontier else unvisited[0]
        current_codes = codes[bounds[current] : bounds[current + 1]]
        in_current[current_codes] = True
        overlaps = np.add.reduceat(
            in_current[unvisited_codes],
            lengths_to_bounds(sizes[unvisited])[:-1],
            dtype=int,
        )
        in_current[current_codes] = False
        is_linked = similarity.holds(overlaps, len(current_codes), sizes[unvisited])
        if is_linked.any():
            neighbors = [other for other in unvisited[is_linked] if other != current]
            yield from ((other, current) for other in neighbors)
            frontier += neighbors
            unvisited_codes = unvisited_codes[np.repeat(~is_linked, sizes[unvisited])]
            unvisited = unvisited[~is_linked]
