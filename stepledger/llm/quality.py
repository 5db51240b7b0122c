"""Quality filtering based on heuristic counts and a likelihood ratio against trusted text.

Two multinomial models over hashed n-grams are fitted, one on trusted documents and one on the full
raw corpus. A document's ``score`` is the mean natural log of their ratio over its n-grams: near 0
for text resembling the trusted set, and strongly negative for text found only in the raw corpus.
The n-grams are word unigrams, word bigrams and two-character word suffixes. Log ratios are summed
as fixed-point integers, so results never depend on row order. Runs entirely in Spark SQL.

Rows are evaluated independently, so duplicates get identical results. A text with no words scores 0
and fails the minimum length check. If the trusted set has no words, all scores are 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stepledger.functions.columns import all_of, let
from stepledger.llm.text import WORD, drop_null_ids, select_texts, text_or_empty, words

_SYMBOL = "[#*$%&|<>]"
_STEPS_PER_NAT = 1_000
_FEW_REPEATS_THRESHOLD = 100


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratios of trusted to raw probability per hash bucket, in thousandths of a nat."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted: DataFrame,
        *,
        buckets: int = 1 << 15,
        smoothing: float = 10.0,
        max_trusted: int = 200_000,
    ) -> LikelihoodRatio:
        """Fit on n-gram counts from all documents and from those with a ``doc_id`` in ``trusted``.

        Trusted ids are downsampled by hash to at most ``max_trusted``. ``smoothing`` is added to
        each raw count, and proportionally to each trusted count, to limit the influence of rare
        n-grams. ``buckets`` must be a power of two.
        """
        if buckets.bit_count() != 1:
            raise ValueError(f"{buckets} is no power of two")
        trusted_ids = _sample_ids(trusted, max_trusted).withColumn("trusted", lit(True))
        word = col("word")
        next_word = get("words", col("place") + 1)
        bigram_hash = when(
            next_word.isNotNull(), _hash_pair(F.hash(word), F.hash(next_word))
        )
        counts = (
            select_texts(documents)
            .join(broadcast(trusted_ids), "doc_id", "left")
            .select("trusted", words(col("text")).alias("words"))
            .select("*", posexplode_outer("words").alias("place", "word"))
            .where(word.isNotNull())
            .select(
                "trusted", explode(array(F.hash(word), bigram_hash, _hash_suffix(word)))
            )
            .where(col("col").isNotNull())
            .groupBy(_bucket(col("col"), buckets))
            .agg(F.count("*"), F.count("trusted"))
            .collect()
        )
        log_ratios = [0] * buckets
        if trusted_total := sum(trusted_count for _, _, trusted_count in counts):
            scale = sum(raw_count for _, raw_count, _ in counts) / trusted_total
            for bucket, raw_count, trusted_count in counts:
                ratio = (trusted_count * scale + smoothing) / (raw_count + smoothing)
                log_ratios[bucket] = round(_STEPS_PER_NAT * math.log(ratio))
        return cls(tuple(log_ratios))

    def score(self, ngrams: Column) -> Column:
        """Return the mean log ratio for an array of n-gram hashes."""
        # Spark constant-folds this into an array, much faster than building one from literals.
        lookup_table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<long>"
        )

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + get(lookup_table, _bucket(ngram, len(self.log_ratios)))

        def compute_mean(hashes: Column) -> Column:
            return aggregate(hashes, _zero(), add_log_ratio) / greatest(
                size(hashes), lit(1)
            )

        return let(ngrams, compute_mean) / _STEPS_PER_NAT


@dataclass(frozen=True)
class QualityRules:
    """Length, repetition and score thresholds that a document must meet to be kept."""

    model: LikelihoodRatio
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.4

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and ``score`` for each row.

        ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts
        characters in ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate an
        earlier line. ``n_repeat_words`` counts words covered by trigrams that occur more than once
        in the text. ``base_failed`` is true if the text fails the length or repetition check.
        """
        text = col("text")
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        duplicate_line_count = let(
            lines, lambda values: size(values) - size(array_distinct(values))
        )
        evaluated = select_texts(documents).select(
            "*", inline(array(self._verdict(text)))
        )
        return evaluated.select(
            "doc_id",
            "n_words",
            "word_chars",
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            duplicate_line_count.cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            "base_failed",
            "kept",
            "score",
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as kept, with all their columns."""
        return drop_null_ids(documents).where(self._verdict(text_or_empty())["kept"])

    def _verdict(self, text: Column) -> Column:
        def compute_metrics(tokens: Column, hashes: Column, bigrams: Column) -> Column:
            ngrams = concat(hashes, bigrams, transform(tokens, _hash_suffix))
            candidate_starts = let(
                _extend_ngrams(hashes, bigrams), _candidate_repeat_starts
            )
            return struct(
                size(tokens).cast("long").alias("n_words"),
                length(array_join(tokens, "")).cast("long").alias("word_chars"),
                _count_repeated_words(tokens, candidate_starts).alias("n_repeat_words"),
                self.model.score(ngrams).alias("score"),
            )

        def analyze_tokens(tokens: Column) -> Column:
            return let(
                transform(tokens, lambda word: F.hash(word)),
                lambda hashes: let(
                    _extend_ngrams(hashes, hashes),
                    partial(compute_metrics, tokens, hashes),
                ),
            )

        def apply_thresholds(metrics: Column) -> Column:
            is_repetitive = (
                100 * metrics["n_repeat_words"]
                > self.max_repeat_percent * metrics["n_words"]
            )
            base_failed = (metrics["n_words"] < self.min_words) | is_repetitive
            passed = ~base_failed & (metrics["score"] >= self.min_score)
            return metrics.withField("base_failed", base_failed).withField(
                "kept", passed
            )

        return let(let(words(text), analyze_tokens), apply_thresholds)


def _sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample the ids with the smallest hashes, prefiltering to sort only about ``2 * max_ids``."""
    ids = drop_null_ids(df).select(col("doc_id").cast("long")).distinct()
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        ids.where(normalized_hash * ids.count() < 2 * max_ids)
        .orderBy(normalized_hash, "doc_id")
        .limit(max_ids)
    )


def _hash_pair(one: Column, other: Column) -> Column:
    return F.hash(one, other)


def _hash_suffix(word: Column) -> Column:
    return F.hash(substring(word, -2, 2))


def _bucket(ngram: Column, buckets: int) -> Column:
    return ngram.bitwiseAND(buckets - 1)


def _extend_ngrams(hashes: Column, ngrams: Column) -> Column:
    """Combine word hashes and n-gram hashes into (n+1)-gram hashes."""
    count = greatest(size(ngrams) - 1, lit(0))
    return zip_with(F.slice(hashes, 1, count), F.slice(ngrams, 2, count), _hash_pair)


def _candidate_repeat_starts(windows: Column) -> Column:
    """Return a superset of the start positions of windows with duplicate hashes.

    Most texts have few repeated windows, and sorting hashes is much cheaper than sorting words.
    """

    def find_duplicates(sorted_hashes: Column) -> Column:
        return let(
            F.slice(sorted_hashes, 2, size(sorted_hashes)),
            lambda next_hashes: F.filter(
                sorted_hashes, lambda one, i: one == get(next_hashes, i)
            ),
        )

    def find_positions(duplicates: Column) -> Column:
        positions = transform(
            windows, lambda one, i: when(array_contains(duplicates, one), i)
        )
        return (
            when(size(duplicates) == 0, array())
            .when(
                size(duplicates) <= _FEW_REPEATS_THRESHOLD,
                array_except(positions, array(lit(None))),
            )
            .otherwise(sequence(lit(0), size(windows) - 1))
        )

    return let(
        array_distinct(let(sort_array(windows), find_duplicates)), find_positions
    )


def _count_repeated_words(tokens: Column, candidate_starts: Column) -> Column:
    """Sort the candidate trigrams by their words and count the words covered by duplicates."""
    field_names = ("first", "second", "third")

    def build_trigram(start: Column) -> Column:
        fields = (
            get(tokens, start + offset).alias(name)
            for offset, name in enumerate(field_names)
        )
        return struct(*fields, start.alias("start"))

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def matches(trigram: Column, index: Column) -> Column:
            return all_of(
                trigram[name] == get(sorted_trigrams, index)[name]
                for name in field_names
            )

        duplicates = F.filter(
            sorted_trigrams, lambda one, i: matches(one, i - 1) | matches(one, i + 1)
        )
        return sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(len(field_names)))

        return aggregate(
            transform(starts, count_non_overlapping), _zero(), lambda acc, n: acc + n
        )

    return let(
        let(
            sort_array(transform(candidate_starts, build_trigram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _zero() -> Column:
    return lit(0).cast("long")
