"""Tests that a training mix meets its targets, preserves document words and is deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from stepledger.llm.mixing import permute_index, plan_mix, weights_by_name
from stepledger.llm.queries import training_mix
from tests.llm.corpora import (
    create_documents_df,
    collect_sorted_tuples,
    normalize_rows,
    tokenize,
)

# Each word encodes its document ID and position.
NUMBERED_DOCS = [
    (n, " ".join(f"{n}/{pos}" for pos in range(n * 7 % 90))) for n in range(400)
]


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        if not (
            capped_sources := [
                source for source in weights if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def plan_small_mix(documents):
    weights = weights_by_name({"a": 1, "b": 2, None: 0.25})
    return plan_mix(
        documents, weights, budget=0.7, max_epochs=1.5, block_words=16, shard_blocks=20
    )


@pytest.fixture(scope="module")
def numbered(spark):
    documents = create_documents_df(spark, NUMBERED_DOCS)
    mix = plan_small_mix(documents)
    return documents, mix, mix.blocks(documents).collect()


def test_source_targets_are_met_within_one_word(documents, rows):
    result = training_mix(documents).taken_words().collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        (doc_id, len(tokenize(text))) for doc_id, text in set(normalize_rows(rows))
    )
    sizes, sampled_counts = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_counts[row.source] - row.target) <= 1
        )


def test_blocks_are_full_and_shards_are_multinomial(numbered):
    *_, blocks = numbered
    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    full_shards = [shards[shard] for shard in range(len(shards) - 1)]
    assert all(
        sorted(block.slot for block in shard) == list(range(20))
        for shard in full_shards
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 4
    assert {block.source for block in blocks} == {"a", "b", None}

    counts = np.array(
        [sum(block.source == "a" for block in shard) for shard in full_shards]
    )
    assert 0.5 < counts.var() / (counts.mean() * (1 - counts.mean() / 20)) < 2


def test_blocks_documents_and_word_counts_are_consistent(numbered):
    documents, mix, blocks = numbered
    word_counts = Counter(word for block in blocks for word in block.words)
    mixed_df = mix.documents(documents)
    assert mixed_df.dtypes == documents.dtypes and max(word_counts.values()) == 2
    assert (
        Counter(word for row in mixed_df.collect() for word in tokenize(row.text))
        == word_counts
    )
    sampled_counts = Counter(int(word.split("/")[0]) for word in word_counts.elements())
    assert (
        Counter(dict(collect_sorted_tuples(mix.taken_words(), "doc_id", "taken")))
        == sampled_counts
    )


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, numbered, no_broadcasts
):
    documents = create_documents_df(spark, NUMBERED_DOCS[::-1]).repartition(5)
    actual_blocks = plan_small_mix(documents).blocks(documents).collect()
    assert sorted(actual_blocks) == sorted(numbered[2])


def test_duplicate_rows_do_not_change_mix(spark, numbered):
    documents, mix, blocks = numbered
    duplicated_df = create_documents_df(
        spark, NUMBERED_DOCS + NUMBERED_DOCS[::3] + NUMBERED_DOCS[1:2] * 200
    )
    actual_mix = plan_small_mix(duplicated_df)
    assert sorted(actual_mix.blocks(duplicated_df).collect()) == sorted(blocks)
    expected = collect_sorted_tuples(mix.documents(documents), "doc_id", "text")
    assert (
        collect_sorted_tuples(actual_mix.documents(duplicated_df), "doc_id", "text")
        == expected
    )


def test_permutations_are_one_to_one_and_differ_by_key(spark):
    indices_df = spark.range(1, 60).select(
        "id", explode(sequence(lit(0), col("id") - 1))
    )
    permuted_df = indices_df.select(
        "id", *(permute_index(col("col"), col("id"), lit(k)) for k in (1, 2))
    )
    actual = collect_sorted_tuples(permuted_df)
    assert [row[:2] for row in actual] == [
        (n, i) for n in range(1, 60) for i in range(n)
    ]
    assert sum(left == right for _, left, right in actual) < 0.1 * len(actual)
