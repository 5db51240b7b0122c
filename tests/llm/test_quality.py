"""Test quality metrics against a brute-force reference, and likelihood ratio classification."""

import re
from collections import Counter

from pyspark.sql.functions import col

from stepledger.llm.quality import LikelihoodRatio, QualityRules
from stepledger.llm.queries import read_documents
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
    tokenize,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_RULES = QualityRules(LikelihoodRatio((0,)))


def brute_force_quality_counts(text):
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_and_filter_match_brute_force(documents, rows):
    rules = QualityRules(LikelihoodRatio.fit(documents, documents, buckets=256))
    expected = sorted(
        (doc_id, *brute_force_quality_counts(text))
        for doc_id, text in normalize_rows(rows)
    )
    scored_rows = collect_sorted_tuples(
        rules.judge(documents), "doc_id", *COUNT_COLUMNS, "kept", "score"
    )
    assert scored_rows == [(*row, not row[-1], 0.0) for row in expected]
    filtered_rows = collect_sorted_tuples(rules.filter(documents), "doc_id", "kept")
    assert filtered_rows == [(row[0], ["kept"]) for row in expected if not row[-1]]


def test_base_rule_edge_cases(spark):
    def make_unique_words(start, count):
        return " ".join(f"w{n}" for n in range(start, start + count))

    repeated_text = f"{make_unique_words(0, 15)} x {make_unique_words(0, 15)}"
    texts = [
        make_unique_words(0, 49),
        make_unique_words(0, 50),
        f"{repeated_text} {make_unique_words(20, 29)}",
    ]
    texts += [
        f"{repeated_text} {make_unique_words(20, 28)}",
        "a <b>\n\n \na <b>\na <b>\r\n \n",
        "a a a a",
    ]
    assert collect_sorted_tuples(
        NEUTRAL_RULES.judge(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [
        (0, 49, 137, 0, 0, 0, True),
        (1, 50, 140, 0, 0, 0, False),
        (2, 60, 158, 0, 0, 30, False),
        (3, 59, 155, 0, 0, 30, True),
        (4, 6, 12, 6, 1, 6, True),
        (5, 4, 4, 0, 0, 4, True),
    ]


def test_only_base_rules_apply_without_trusted_text(spark):
    documents = create_documents_df(spark, [(1, generate_text(1, 80)), (2, "short")])
    model = LikelihoodRatio.fit(
        documents, create_documents_df(spark, [(None, None), (7, None)]), buckets=64
    )
    scored_rows = collect_sorted_tuples(
        QualityRules(model).judge(documents), "doc_id", "kept", "score"
    )
    assert scored_rows == [(1, True, 0.0), (2, False, 0.0)]


def test_accuracy_on_held_out_labels(spark, sample_dir):
    documents = read_documents(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_train = col("doc_id") % 2 == 0
    model = LikelihoodRatio.fit(
        documents, labels_df.where(is_train & (col("quality") == 1))
    )
    scored_df = (
        QualityRules(model).judge(documents).join(labels_df.where(~is_train), "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(scored_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 10
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
