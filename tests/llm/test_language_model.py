"""Tests that n-gram scores match a reference implementation and learned weights fit the data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import pmod

from stepledger.llm import text_blocks
from stepledger.llm.language_model import LanguageModel
from tests.llm.corpora import (
    create_documents_df,
    tokenize_lowercase,
    collect_sorted_tuples,
    normalize_rows,
)

START, END = 0, 1


def fit(documents, **options):
    return LanguageModel.fit(documents, pmod("doc_id", 5) == 1, **options)


def ngrams(text, order):
    tokens = [START] * (order - 1) + tokenize_lowercase(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def count_ngrams(texts, order):
    highest_order_ngrams = [ngram for text in texts for ngram in ngrams(text, order)]
    counts = Counter(ngram[i:] for ngram in highest_order_ngrams for i in range(order))
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    return counts, context_counts


def bucket_and_estimates(ngram, counts, context_counts, vocab_size):
    bucket, estimates = 0, [1 / (vocab_size + 1)]
    for length in range(1, len(ngram) + 1):
        context_count = context_counts[ngram[-length:-1]]
        bucket = (
            64 * length + context_count.bit_length() - 1 if context_count else bucket
        )
        estimates.append(counts[ngram[-length:]] / max(context_count, 1))
    return bucket, np.array(estimates)


def brute_force_scores(rows, weights):
    order = weights.shape[1] - 1
    counts, context_counts = count_ngrams(
        (text for doc_id, text in normalize_rows(rows) if doc_id % 5 != 1), order
    )
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for doc_id, text in sorted(normalize_rows(rows)):
        unigram_counts = [counts[token] for token in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        model = (counts, context_counts, vocab_size)
        events = (bucket_and_estimates(ngram, *model) for ngram in ngrams(text, order))
        score = sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in events
        )
        token_stats = (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
        )
        yield doc_id, doc_id % 5 == 1, *token_stats, pytest.approx(
            base_score
        ), pytest.approx(score)


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, words = random.Random(seed), [0]
    for _ in range(60):
        words.append((7 * words[-1] + rng.randrange(3)) % 50)
    return " ".join(f"w{word}" for word in words)


def test_bigram_scores_match_brute_force(documents, rows):
    model = fit(documents, max_iterations=2)
    assert collect_sorted_tuples(model.scores()) == list(
        brute_force_scores(rows, model.weights)
    )


def test_trigram_weights_and_scores_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 1)
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(60)]
    documents = create_documents_df(spark, rows, 8)
    model = fit(documents, order=3, delete_one_in=4, max_iterations=3, tolerance=0)
    assert collect_sorted_tuples(model.scores()) == list(
        brute_force_scores(rows, model.weights)
    )

    validation_ids = {
        row.doc_id for row in documents.where("pmod(xxhash64(doc_id), 4) = 0").collect()
    }
    training_texts = {doc_id: text for doc_id, text in rows if doc_id % 5 != 1}
    retained_counts = count_ngrams(
        (
            text
            for doc_id, text in training_texts.items()
            if doc_id not in validation_ids
        ),
        3,
    )
    events = [
        bucket_and_estimates(ngram, *retained_counts, model.sizes.vocabulary)
        for doc_id in validation_ids & training_texts.keys()
        for ngram in ngrams(training_texts[doc_id], 3)
    ]
    expected = prior = np.tri(4).repeat(64, axis=0)
    for _ in range(3):
        weights = expected / expected.sum(axis=1, keepdims=True)
        expected = prior.copy()
        for bucket, estimates in events:
            expected[bucket] += (
                weights[bucket] * estimates / (weights[bucket] @ estimates)
            )
    assert model.weights == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True), rel=1e-5
    )


def test_model_beats_unigram_baseline_on_held_out_text_unless_shuffled(spark):
    words = generate_markov_text(1).split()
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(400)] + [
        (1_001, shuffled)
    ]
    held_out_df = fit(create_documents_df(spark, rows)).scores().where("held_out")
    scores = {row.doc_id: row for row in held_out_df.collect()}
    assert scores.pop(1_001).score < scores[1].base_score
    perplexity = 10 ** -np.mean([row.score / row.n_tokens for row in scores.values()])
    assert perplexity < 3.5 and all(
        row.score > row.base_score for row in scores.values()
    )
