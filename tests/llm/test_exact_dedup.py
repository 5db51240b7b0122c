"""Tests that fingerprinting misses no duplicates and that candidates are verified by content."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stepledger.llm import golomb, repeat_filter
from stepledger.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from stepledger.llm.ragged import Ragged, prefix_sums
from stepledger.llm.repeat_filter import RepeatFilter
from tests.llm.corpora import create_documents_df, collect_sorted_tuples, normalize_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(normalize_rows(rows)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 5_000), min_size=1), st.integers(0, 14)))
)
def test_golomb_round_trips_messages_with_different_widths(messages):
    encoded = Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    for numbers, width in messages:
        duplicated = Ragged(
            np.array(sorted(numbers) * 2), prefix_sums([len(numbers)] * 2)
        )
        encoded = encoded.followed_by(golomb.encode(duplicated, width))
    counts = np.array([len(numbers) for numbers, _ in messages], np.int64).repeat(2)
    widths = np.array([width for _, width in messages], np.int64).repeat(2)
    decoded = [row.tolist() for row in golomb.decode(encoded, counts, widths)]
    assert decoded == [sorted(numbers) for numbers, _ in messages for _ in range(2)]


def test_golomb_encoded_size_is_near_entropy_bound():
    numbers = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1_024, 10_000))
    width = golomb.optimal_remainder_width(10_000, 10_000 * 1_024)
    assert (
        8 * len(golomb.encode(Ragged(numbers, np.array([0, 10_000])), width).values)
        < 117_000
    )


def test_repeat_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr("xxhash64(id % 29000) AS mark")
    fingerprints = df.toArrow()["mark"].to_numpy()
    duplicate_filter = RepeatFilter.exchange(
        df, lambda batch: batch["mark"].to_numpy(), 30_000
    )
    first_partition_filter = duplicate_filter.for_partition(0)
    unknown_partition_filter = duplicate_filter.for_partition(7)
    assert (
        first_partition_filter(fingerprints[:1_000]).all()
        and first_partition_filter(fingerprints[1_000:10_000]).mean() < 0.005
    )
    assert unknown_partition_filter(fingerprints).all()


def test_duplicate_groups_match_brute_force(documents, rows):
    assert collect_sorted_tuples(find_duplicate_groups(documents)) == brute_force_dedup(
        rows
    )


def test_handles_fingerprint_collisions_and_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(repeat_filter, "CELLS_PER_FINGERPRINT", 1)
    rows = [
        (n, "the same" if n % 3 == 0 else f"text {n % 2_500}") for n in range(3_000)
    ]
    assert collect_sorted_tuples(
        find_duplicate_groups(create_documents_df(spark, rows).repartition(5))
    ) == brute_force_dedup(rows)


def test_drop_exact_duplicates_preserves_all_columns(documents, rows):
    deduplicated_df = drop_exact_duplicates(documents)
    text_by_id = dict(rows)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "plain") == [
        (doc_id, text_by_id[doc_id], ["plain"])
        for doc_id, _, _, is_canonical, _ in brute_force_dedup(rows)
        if is_canonical
    ]
