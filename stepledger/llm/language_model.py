"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each order. The mixture weights depend on the token's *bucket*: its longest context seen in
training, and that context's frequency as a power of two. To learn the weights, a subset of the
training documents is *deleted* from the counts, and expectation-maximisation fits the weights to
the deleted split's n-gram counts. Scoring then uses the counts of all training documents.

Tokens are the ASCII-lowercased words followed by one end token; a null or empty text has only the
end token. Duplicate rows are each counted and scored. N-grams are identified by their hashes.
Without training documents, every token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, pmod, size, when, xxhash64

from stepledger.functions.columns import sum_of
from stepledger.llm.corpus_counts import CorpusCounts, PartialCounts, Totals
from stepledger.llm.ragged import Ragged
from stepledger.llm.text_blocks import TextBlock, pack_blocks
from stepledger.llm.word_hashes import Words, ascii_lower, mix64, sequence_hashes
from stepledger.storage.scratch import materialize

_START, _END = mix64(np.array([1, 2], np.uint64))
_FREQUENCY_CLASSES = 64
# Word keys are shuffled with all 64 bits. Longer n-grams need 48 besides their partitioning bits.
_WORD_KEY_BYTES, _NGRAM_KEY_BYTES = 8, 6
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _DataSplit(IntEnum):
    KEPT = 0
    DELETED = 1
    HELD_OUT = 2


@dataclass(frozen=True)
class _CorpusSizes:
    """Document and token counts for a split, and the vocabulary size of the full training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted on part of a corpus, with the counts needed to score the whole corpus."""

    counts: CorpusCounts
    sizes: _CorpusSizes
    #: Interpolation weights, one row per bucket: the uniform distribution first, then each order.
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        held_out: Column,
        *,
        order: int = 2,
        delete_one_in: int = 16,
        max_iterations: int = 15,
        tolerance: float = 1e-3,
    ) -> LanguageModel:
        """Fit on documents where ``held_out``, a predicate over ``doc_id`` and ``text``, is false.

        One in ``delete_one_in`` training documents goes to the deleted split, used to fit the
        weights. Fitting stops when an iteration gains less than ``tolerance`` nats per token.
        """
        if order < 1 or delete_one_in < 2:
            raise ValueError(
                "the order must be 1 or more, and some documents must be kept"
            )
        split = (
            when(held_out, _DataSplit.HELD_OUT.value)
            .when(
                pmod(xxhash64("doc_id"), delete_one_in) == 0, _DataSplit.DELETED.value
            )
            .otherwise(_DataSplit.KEPT.value)
        )
        blocks = pack_blocks(documents, split)
        counts = CorpusCounts.exchange(blocks, partial(_count_ngrams, order))
        split_sizes = dict(blocks.groupBy("kind").agg(F.sum(size("doc_ids"))).collect())
        num_kept_docs = split_sizes.get(_DataSplit.KEPT, 0)
        num_deleted_docs = split_sizes.get(_DataSplit.DELETED, 0)
        (vocab_size, num_tokens), (_, num_deleted_tokens) = counts.summary(
            1
        ), counts.summary(-1)

        estimate_cols = [f"p{length}" for length in range(order + 1)]
        events = counts.apply(
            partial(
                _deleted_ngram_events,
                order,
                _CorpusSizes(
                    num_kept_docs, num_tokens - num_deleted_tokens, vocab_size
                ),
            ),
            ", ".join(
                [
                    "bucket long",
                    "count long",
                    *(f"{name} float" for name in estimate_cols),
                ]
            ),
            _DataSplit.DELETED.value,
        )
        weights = _learn_weights(
            materialize(events), estimate_cols, max_iterations, tolerance
        )
        return cls(
            counts,
            _CorpusSizes(num_kept_docs + num_deleted_docs, num_tokens, vocab_size),
            weights,
        )

    def scores(self) -> DataFrame:
        """Return one row per document, with its base-10 log probability as ``score``.

        ``base_score`` is the same measure under a unigram model with add-0.5 smoothing. ``n_known``
        is how many of the document's ``n_tokens`` occur in the training set, whose size is
        ``train_tokens``.
        """
        return self.counts.apply(
            partial(_score_block, self.sizes, self.weights), _SCORES_SCHEMA
        )


class _Ngrams:
    """The n-grams that end at each token of a block; table ``n`` counts those of length ``n``."""

    def __init__(self, block: TextBlock, order: int):
        words = Words.of(ascii_lower(block.texts))
        tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.keys, self.places = {}, {}
        ngrams = tokens
        for length in range(1, order + 1):
            if length > 1:
                ngrams = sequence_hashes(self.previous(ngrams, _START), tokens)
            self.keys[length], self.places[length] = np.unique(
                ngrams, return_inverse=True
            )

    def previous(self, values: np.ndarray, fill_value: np.number | int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def estimates(
        self, totals: Totals, sizes: _CorpusSizes
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its probability under the uniform model and each order."""
        num_tokens = self.offsets[-1]
        buckets = np.zeros(num_tokens, np.int64)
        context_counts = np.full(num_tokens, sizes.tokens)
        probabilities = [np.full(num_tokens, 1 / (sizes.vocabulary + 1))]
        for length, key_indices in self.places.items():
            counts = totals[length][key_indices]
            probabilities.append(counts / np.maximum(context_counts, 1))
            frequency_class = np.frexp(context_counts)[1] - 1
            buckets = np.where(
                context_counts > 0,
                length * _FREQUENCY_CLASSES + frequency_class,
                buckets,
            )
            context_counts = self.previous(counts, sizes.documents)
        return buckets, probabilities


def _count_ngrams(order: int, block: TextBlock) -> Iterator[PartialCounts]:
    """Yield training counts for table ``n``; the deleted split also counts toward table ``-n``."""
    ngrams = _Ngrams(block, order)
    for length, keys in ngrams.keys.items():
        counts = np.bincount(ngrams.places[length])
        key_bytes = _WORD_KEY_BYTES if length == 1 else _NGRAM_KEY_BYTES
        yield PartialCounts(
            length, keys, counts * (block.kind != _DataSplit.HELD_OUT), key_bytes
        )
        if block.kind == _DataSplit.DELETED:
            yield PartialCounts(-length, keys, counts, key_bytes)


def _deleted_ngram_events(
    order: int, kept: _CorpusSizes, block: TextBlock, totals: Totals
) -> pa.Table:
    """Return a deleted block's distinct n-grams, with probabilities from the kept split."""
    ngrams = _Ngrams(block, order)
    kept_totals = {length: totals[length] - totals[-length] for length in ngrams.keys}
    buckets, estimates = ngrams.estimates(kept_totals, kept)
    _, first_indices, counts = np.unique(
        ngrams.places[order], return_index=True, return_counts=True
    )
    columns = {
        f"p{n}": estimate[first_indices].astype(np.float32)
        for n, estimate in enumerate(estimates)
    }
    return pa.table({"bucket": buckets[first_indices], "count": counts} | columns)


def _learn_weights(
    events: DataFrame, estimate_cols: list[str], max_iterations: int, tolerance: float
) -> np.ndarray:
    """Fit weights by expectation-maximisation, with one aggregation by bucket per iteration."""
    # Give each estimate available to a bucket a pseudocount of 1, so no weight reaches 0.
    prior = np.repeat(np.tri(len(estimate_cols)), _FREQUENCY_CLASSES, axis=0)
    weights, best_log_likelihood = prior / prior.sum(axis=1, keepdims=True), -np.inf
    for _ in range(max_iterations):
        weighted_probs = [
            col(name) * _constant_double_array(order_weights)[col("bucket").cast("int")]
            for name, order_weights in zip(estimate_cols, weights.T, strict=True)
        ]
        count, mixture_prob = col("count"), sum_of(weighted_probs)
        expected_count_aggs = [
            F.sum(count * prob / mixture_prob) for prob in weighted_probs
        ]
        bucket_stats = events.groupBy("bucket").agg(
            F.sum(count), F.sum(count * log(mixture_prob)), *expected_count_aggs
        )
        if not len(rows := np.array(bucket_stats.collect())):
            break
        expected_counts = prior.copy()
        expected_counts[rows[:, 0].astype(int)] += rows[:, 3:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        log_likelihood = rows[:, 2].sum() / rows[:, 1].sum()
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    return weights


def _constant_double_array(values: np.ndarray) -> Column:
    return F.split(lit(",".join(map(str, values))), ",").cast("array<double>")


def _score_block(
    sizes: _CorpusSizes, weights: np.ndarray, block: TextBlock, totals: Totals
) -> pa.Table:
    ngrams = _Ngrams(block, weights.shape[1] - 1)
    buckets, estimates = ngrams.estimates(totals, sizes)
    mixture_probs = sum(
        weights[buckets, n] * estimate for n, estimate in enumerate(estimates)
    )
    unigram_counts = totals[1][ngrams.places[1]]
    baseline_probs = (unigram_counts + 0.5) / (
        sizes.tokens + 0.5 * (sizes.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(block.doc_ids), block.kind == _DataSplit.HELD_OUT),
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": Ragged(unigram_counts > 0, ngrams.offsets).sums(),
            "train_tokens": np.full(len(block.doc_ids), sizes.tokens),
            "base_score": np.add.reduceat(
                np.log10(baseline_probs), ngrams.offsets[:-1]
            ),
            "score": np.add.reduceat(np.log10(mixture_probs), ngrams.offsets[:-1]),
        }
    )
