"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm import jaccard_join, text_blocks
from stepledger.llm.components import find_component_roots
from stepledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from stepledger.llm.ragged import Ragged, factorize_in_place, prefix_sums
from stepledger.llm.set_index import SetIndex, JaccardThreshold
from tests.llm.corpora import (
    make_edge_case_rows,
    apply_random_edits,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def build_component_lookup(edges):
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return find


def brute_force_jaccard_clusters(rows, shingle_size, threshold):
    shingle_sets = []
    for doc_id, text in normalize_rows(rows):
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[i : i + shingle_size]) for i in starts})
        )
    neighbors = [
        [
            doc_id
            for doc_id, other in shingle_sets
            if other is not shingles
            and meets_jaccard_threshold(shingles, other, threshold)
        ]
        for _, shingles in shingle_sets
    ]
    find = build_component_lookup(
        (src, dst) for (src, _), ids in zip(shingle_sets, neighbors) for dst in ids
    )
    return sorted(
        (doc_id, len(shingles), find(doc_id), len(ids))
        for (doc_id, shingles), ids in zip(shingle_sets, neighbors)
    )


@settings(max_examples=200, deadline=None)
@given(
    base=st.sets(st.integers(0, 39), min_size=1),
    changes=st.lists(st.sets(st.integers(0, 39), max_size=12), min_size=2, max_size=25),
    similarity=st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
)
def test_index_pruning_misses_no_matches(base, changes, similarity):
    sets = [base ^ change or {0} for change in changes]
    indexed_sets = sets[::2]
    sizes = np.array([len(token_set) for token_set in indexed_sets])
    tokens = np.array(
        [token for token_set in indexed_sets for token in sorted(token_set)]
    )
    index = SetIndex(
        Ragged(tokens, prefix_sums(sizes)), sizes, 40, JaccardThreshold.of(similarity)
    )
    for probe in sets:
        expected = [
            n
            for n, token_set in enumerate(indexed_sets)
            if meets_jaccard_threshold(probe, token_set, similarity)
        ]
        assert index.similar(np.array(sorted(probe)), len(probe)).tolist() == expected


def test_components_and_link_counts_match_brute_force(documents, rows):
    components_df = jaccard_components(
        documents, shingle_words=4, similarity=0.85, count_links=True
    )
    assert collect_sorted_tuples(components_df) == brute_force_jaccard_clusters(
        rows, 4, 0.85
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_cluster_chain_and_exact_threshold_across_index_shards(
    spark, monkeypatch, no_broadcasts, count_links
):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(jaccard_join, "_HOSTS_AT_FIRST", 1)
    base = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    # The second text consists of four of the first's five shingles: a similarity of exactly 0.8.
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    rows = list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))
    components_df = jaccard_components(
        create_documents_df(spark, rows), count_links=count_links, shelf_shingles=400
    )
    assert collect_sorted_tuples(components_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard_clusters(rows, 5, 0.8)
    ]


@given(
    st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)), st.integers(0, 600)
)
def test_factorize_in_place_matches_numpy(random_values, num_sequential):
    values = np.array([*random_values, *range(num_sequential)], np.int64)
    distinct, codes = np.unique(values, return_inverse=True)
    assert factorize_in_place(values).tolist() == distinct.tolist()
    assert values.tolist() == codes.tolist()


def test_shingling_large_block_is_complete_and_uses_bounded_memory():
    texts = [generate_text(seed, 500) for seed in range(600)] * 2
    block = text_blocks.TextBlock(
        0, 0, np.arange(len(texts)), Ragged.of(pa.array(texts))
    )
    tracemalloc.start()
    try:
        keys, shingle_sets = jaccard_join._shingle_sets(4, block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    tokenized_docs = [tokenize_lowercase(text) for text in texts]
    expected = [
        set(zip(words, words[1:], words[2:], words[3:])) for words in tokenized_docs
    ]
    assert shingle_sets.sizes.tolist() == [len(shingles) for shingles in expected]
    assert len(keys) == len(set().union(*expected))
    assert all(
        np.array_equal(shingle_sets[row], shingle_sets[row + 600]) for row in range(600)
    )
    assert peak_bytes < 40 * sum(map(len, tokenized_docs))


def test_blocks_are_not_compressed_twice(spark):
    (file,) = text_blocks.pack_blocks(
        create_documents_df(spark, [(1, generate_text(1, 100))]).coalesce(1)
    ).inputFiles()
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert {column["compression"] for column in columns} == {"UNCOMPRESSED"}


def test_drop_near_duplicates_keeps_lowest_id_per_component(spark):
    rows = make_edge_case_rows()
    documents = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected_ids = [
        (doc_id,)
        for doc_id, _, root, _ in brute_force_jaccard_clusters(rows, 5, 0.8)
        if doc_id == root
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == expected_ids


def test_finds_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(70, 130) if leaf != 100),
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, parent long"
    )
    find = build_component_lookup(edges)
    nodes = {node for edge in edges for node in edge}
    expected = sorted((node, find(node)) for node in nodes if find(node) != node)
    assert (
        collect_sorted_tuples(find_component_roots(edges_df, edges_per_task=30))
        == expected
    )
