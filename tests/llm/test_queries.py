"""Test the corpus queries and pipeline on a realistic dataset."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stepledger.llm import queries, queries_sql
from stepledger.storage.scratch import materialize
from tests.llm import test_exact_dedup, test_jaccard_join, test_quality
from tests.llm.corpora import collect_sorted_tuples, tokenize

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def sample(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


@pytest.fixture(scope="module")
def sample_ids(sample, tokenizer):
    encodings = tokenizer.encode_batch([text for _, text in sample])
    return [np.array(encoding.ids, "<u4") for encoding in encodings]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["exact_duplicates", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns and collect_sorted_tuples(
            actual
        ) == sorted(expected.fetchall())


def test_bpe_digests(spark, sample_dir, sample, sample_ids):
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir).drop("reused_bytes")
    ) == [
        (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        for (doc_id, text), ids in zip(sample, sample_ids)
    ]


def test_token_file_checksums(spark, sample_dir, sample, sample_ids):
    start_offsets = np.cumsum([0, *(len(ids) + 1 for ids in sample_ids)])
    assert collect_sorted_tuples(queries.token_files(spark, sample_dir)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(ids.tobytes() + bytes(4)))
        for (doc_id, _), ids, start in zip(sample, sample_ids, start_offsets)
    ]


def test_secret_digests(spark, sample_dir, sample):
    expected = []
    for doc_id, text in sample:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_RULES
            )
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in spans)
        serialized_spans = ",".join(span for *_, span in spans)
        expected.append(
            (doc_id, counts[0], counts[1], counts[2], sha256(serialized_spans.encode()))
        )
    assert (
        collect_sorted_tuples(queries.secret_spans(spark, sample_dir).drop("spans"))
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, documents, rows, tokenizer, tmp_path
):
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    labels = pa.table(
        {"doc_id": doc_ids, "quality": pa.array([1] * len(rows), pa.int32())}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    stage_dfs = [documents]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == documents.dtypes for df in stage_dfs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    expected_filtered = [
        row
        for row in rows
        if None not in row and not test_quality.brute_force_quality_counts(row[1])[-1]
    ]
    assert filtered == sorted(expected_filtered)
    duplicate_groups = test_exact_dedup.brute_force_dedup(filtered)
    assert [row[0] for row in exact_deduped] == sorted(
        {row[1] for row in duplicate_groups}
    )
    components = test_jaccard_join.brute_force_jaccard_clusters(exact_deduped, 5, 0.8)
    assert [row[0] for row in near_deduped] == sorted({row[2] for row in components})
    n_words_before, n_words_after = (
        sum(len(tokenize(text)) for _, text in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=4)
    expected_encoded = sorted(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in mixed
    )
    assert collect_sorted_tuples(stage_dfs[-1], "doc_id", "ids") == expected_encoded


def test_pipeline_removes_low_quality_and_duplicate_documents(
    spark, sample_dir, sample
):
    doc_counts = Counter(
        row[0]
        for row in collect_sorted_tuples(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert not any(
        doc_counts[label["doc_id"]] for label in labels if label["quality"] == 0
    )
    assert len({text for doc_id, text in sample if doc_id in doc_counts}) == len(
        doc_counts
    )
    assert len(doc_counts) > 0.6 * len(sample) and max(doc_counts.values()) == 2
