"""Test that duplicate spans cover exactly the n-grams that occur in an earlier document."""

import random

from stepledger.llm.substring_dedup import (
    find_duplicate_spans,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
    tokenize,
)


def brute_force_dedup(rows, window_size):
    documents = [
        (doc_id, tokenize(text)) for doc_id, text in sorted(normalize_rows(rows))
    ]
    first_doc_by_ngram, result = {}, []
    for doc_id, words in documents:
        removed_positions = set()
        for i in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window_size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window_size))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sorted(result)


def to_tokenized_rows(df):
    return sorted(
        (*counts, tokenize(text)) for *counts, text in collect_sorted_tuples(df)
    )


def test_removed_words_match_brute_force(documents, rows):
    assert to_tokenized_rows(remove_repeated_passages(documents)) == brute_force_dedup(
        rows, 13
    )


def test_dense_overlapping_duplicates_across_many_shards(spark, no_broadcasts):
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(100),
            " ".join(rng.choices("abc", k=rng.choice([3, 7, 40, 1_500]))),
        )
        for _ in range(60)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows).repartition(4), window=7, shelf_words=500
    )
    assert to_tokenized_rows(deduped_df) == brute_force_dedup(rows, 7)


def test_removes_duplicate_crossing_span_boundary(spark):
    rows = [(1, "a b c d x"), (2, "y c d e"), (3, " q\na b  c d e\tf g")]
    documents = create_documents_df(spark, rows)
    spans = collect_sorted_tuples(
        find_duplicate_spans(documents, window=3).drop("version")
    )
    assert spans == [(3, 1, 4, 1, 0), (3, 3, 3, 2, 1)]
    assert collect_sorted_tuples(remove_repeated_passages(documents, window=3))[2] == (
        3,
        8,
        5,
        " q\nf g",
    )


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(0, 60)
    rows = [(n, f"w{n} {passage} z{n}") for n in range(600, 0, -1)]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), shelf_words=2_000
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "n_removed") == [
        (1, 0),
        *((n, 60) for n in range(2, 601)),
    ]
