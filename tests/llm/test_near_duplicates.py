from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import lsh_forest
from shelfscope.llm.components import LINK_SCHEMA, components
from shelfscope.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicates,
)
from shelfscope.operators.graphs import contract
from shelfscope.operators.skew import ROWS_PER_SALT_SETTING
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, rows, settings, table

FOUR_GRAM_SIMILARITY = Similarity(shingle_words=4)


def cluster_brute_force(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingles.append(
            {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))}
        )
    labels = list(range(len(texts)))
    for left, right in combinations(labels, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def replace_random_words(seed: int, words: list[str], num_edits: int) -> str:
    positions = Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"{seed}-{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Build star and chain clusters, templated texts, and pairs above and below the threshold."""
    center = generate_words(1, 200)
    chain_words = generate_words(2, 500)
    template = generate_text(3, 100)
    texts = [
        " ".join(center),
        *(replace_random_words(seed, center, 3 + seed % 6) for seed in range(90)),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        f"{template} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(2, 60)
    ]
    texts += [
        generate_text(seed, size)
        for seed in range(200, 215)
        for size in (103, 82 + seed % 2)
    ]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "École",
        "école",
        *EDGE_CASE_TEXTS * 2,
    ]
    Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert collect_sorted_by_id(
        near_duplicates(documents(spark, texts), FOUR_GRAM_SIMILARITY)
    ) == cluster_brute_force(texts)


def test_clusters_match_brute_force_with_small_blocks_and_salting(spark, as_large_data):
    texts = make_edge_case_texts()
    clusters_df = near_duplicates(
        documents(spark, texts), FOUR_GRAM_SIMILARITY, block_bytes=40_000
    )
    assert collect_sorted_by_id(clusters_df) == cluster_brute_force(texts)


def test_finds_isolated_pairs_in_hot_buckets_of_dissimilar_documents(spark):
    # Synthetic data: each passage prefixes one pair right at the threshold and 2,000 longer texts.
    passages = [generate_text(seed, 43) for seed in range(4)]
    texts = []
    for num_copies, suffix_len in (2, 5), (2_000, 75):
        for passage in passages:
            seeds = range(10 + len(texts), 10 + len(texts) + num_copies)
            texts += [f"{passage} {generate_text(seed, suffix_len)}" for seed in seeds]
    with settings(spark, {ROWS_PER_SALT_SETTING: "1"}):
        clusters_df = near_duplicates(
            documents(spark, texts), FOUR_GRAM_SIMILARITY, block_bytes=1 << 20
        )
        dropped = rows(clusters_df.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(1, 0), (3, 2), (5, 4), (7, 6)]


@pytest.mark.parametrize("label_values", [1, 1 << 32], ids=["one label", "one prefix"])
def test_pairs_far_apart_in_a_large_bucket_are_connected(spark, label_values):
    # Synthetic signatures: only nodes 500 apart are similar, and the smallest set has no match.
    rng = Random(0)
    sketches = [rng.randbytes(32) for _ in range(500)]
    labels = [
        [rng.randrange(label_values) for _ in range(lsh_forest.TREES)]
        for _ in range(600)
    ]
    records = [
        (i, 10 if i == 300 else 100, labels[i], sketches[i % 500]) for i in range(600)
    ]
    links = lsh_forest.candidate_links(
        table(spark, lsh_forest.SIGNATURE_SCHEMA, records), 0.8
    )
    component_ids = dict(components(links).collect())
    assert all(
        component_ids.get(node, node) == component_ids.get(node + 500)
        for node in range(100)
    )


def test_candidate_count_is_linear_in_cluster_size(spark):
    center = generate_words(1, 150)
    texts = pa.array([replace_random_words(seed, center, 2) for seed in range(1_500)])
    signatures = pa.Table.from_struct_array(
        lsh_forest.compute_signatures(*FOUR_GRAM_SIMILARITY.sets(texts))
    )
    links = lsh_forest.candidate_links(spark.createDataFrame(signatures), 0.8)
    assert links.count() <= lsh_forest.TREES * len(texts)
    assert list(
        Counter(row.component for row in components(links).collect()).values()
    ) == [1_500]


def test_null_ids_and_duplicate_rows(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    records = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_b),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, records))
    assert rows(near_duplicates(docs), "doc_id", "component_id", "kept") == sort_rows(
        [
            (None, 5, False),
            (5, 5, True),
            (5, 5, True),
            (7, 5, False),
            (None, None, False),
        ]
        + [(8, 8, True), (9, 9, True)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text_b),
        (5, text_a),
        (8, None),
        (9, ""),
    ]


def test_components_too_large_for_one_task_are_contracted_first(spark):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    chains = nodes[:40], nodes[40:]
    links = table(
        spark, LINK_SCHEMA, [pair for chain in chains for pair in zip(chain, chain[1:])]
    )
    component_ids = dict(components(links, links_per_task=12).collect())
    assert [len({component_ids[node] for node in chain}) for chain in chains] == [1, 1]
    assert len(component_ids) == 60 and len(set(component_ids.values())) == 2


def test_large_edge_list_is_pruned_per_partition_and_merged_by_joins(spark):
    nodes = spark.range(30_000, numPartitions=4)
    triangles = nodes.selectExpr("id AS source", "id - id % 3 + (id + 1) % 3 AS target")
    with patch("shelfscope.llm.components.contract", wraps=contract) as contract_spy:
        component_ids = dict(components(triangles).collect())
    assert [call.args[0].count() for call in contract_spy.call_args_list] == [20_000]
    assert len(component_ids) == 30_000 and len(set(component_ids.values())) == 10_000
    assert all(node // 3 == component // 3 for node, component in component_ids.items())
