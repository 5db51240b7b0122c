"""Deduplicate passages that occur in an earlier document, using relative Lempel-Ziv parsing.

1. Each window of words has an *anchor* (minimizer): the minimum hash of its shorter n-grams.
   Exchanging anchor fingerprints proves most text unique. The rest is split into *reference blocks*.
2. Blocks are assigned to size-bounded buckets (the ``shelf`` column), co-locating similar blocks.
3. A global index of each bucket's distinct windows determines which blocks must be replicated to a
   bucket so that it contains the first occurrence of all its windows. Even a passage that occurs
   in a third of all documents therefore costs only one index entry per bucket.
4. Each bucket's blocks are greedily factorized against its references. Factors at least one window
   long are the duplicate spans.

Hashes are only used to find candidate sources; every factor is verified word by word.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from stepledger.llm.placement import assign_buckets, with_partition_id
from stepledger.llm.ragged import Ragged, run_bounds, prefix_sums
from stepledger.llm.relative_lz import ReferenceBlocks
from stepledger.llm.repeat_filter import RepeatFilter
from stepledger.llm.text import text_version, select_texts
from stepledger.llm.word_hashes import Words, shifted_views, window_hashes
from stepledger.llm.workers import Batches, split_batches
from stepledger.session import get_shuffle_partitions
from stepledger.storage.scratch import materialize

_BYTES_PER_WORD = 6
_MEAN_BLOCK_WINDOWS = 256
_MOST_BLOCK_WINDOWS = 1_024
_BLOCKS_SCHEMA = (
    "doc_id long, version long, start long, length long, family long, text binary"
)
_SPANS_SCHEMA = "doc_id long, version long, start long, length long, source_id long, source_start long"


def find_duplicate_spans(
    documents: DataFrame, *, window: int = 13, shelf_words: int = 300_000
) -> DataFrame:
    """Find spans of ``length`` words at ``start`` that occur in ``source_id`` at ``source_start``.

    A document's spans may overlap. Together they cover exactly the windows of ``window`` words that
    also occur in a document with a smaller ``doc_id``. Duplicates within one ``doc_id``, including
    duplicate rows, are ignored. ``version`` distinguishes different texts with the same ``doc_id``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(documents)
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    n_anchors = 2 * n_words // (window - _anchor_words(window) + 2)
    repeats = RepeatFilter.exchange(
        texts, partial(_distinct_anchors, window), n_anchors
    )
    blocks = materialize(
        with_partition_id(texts.withColumn("version", text_version()))
        .mapInArrow(partial(_build_reference_blocks, window, repeats), _BLOCKS_SCHEMA)
        .withColumn("block", monotonically_increasing_id())
    )
    # Use smaller buckets for a small corpus to balance the load across tasks.
    target_size = (
        n_words // (2 * get_shuffle_partitions(texts.sparkSession))
        + _MOST_BLOCK_WINDOWS
    )
    bucketed = assign_buckets(blocks, "family", "length", min(shelf_words, target_size))

    seeds = bucketed.groupBy("shelf").applyInArrow(
        lambda table: _find_first_occurrences(window, table),
        "seed long, shelf long, doc_id long, block long",
    )
    seed_window = Window.partitionBy("seed").orderBy("doc_id", "block")
    earliest = first(struct("doc_id", "block")).over(seed_window)
    required_blocks = materialize(
        seeds.withColumn("earliest", earliest)
        .where("earliest.doc_id < doc_id")
        .select("shelf", "earliest.block")
        .distinct()
    )
    replicated = blocks.join(required_blocks, "block").withColumn("target", lit(False))
    return (
        bucketed.withColumn("target", lit(True))
        .unionByName(replicated)
        .groupBy("shelf")
        .applyInArrow(lambda table: _factorize_bucket(window, table), _SPANS_SCHEMA)
    )


def remove_repeated_passages(
    documents: DataFrame, *, window: int = 13, shelf_words: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    Removes every word in a span from ``find_duplicate_spans``, along with its trailing whitespace.
    Spans are computed on the input and not recomputed after removal. Text shorter than a window is
    unchanged, and null text becomes an empty string.
    """
    spans = find_duplicate_spans(documents, window=window, shelf_words=shelf_words)
    span_set = collect_set(struct("start", "length")).alias("spans")
    spans = materialize(spans.groupBy("doc_id", "version").agg(span_set))
    return (
        select_texts(documents)
        .withColumn("version", text_version())
        .join(spans, ["doc_id", "version"], "left")
        .mapInArrow(
            _remove_spans, "doc_id long, n_words long, n_removed long, text string"
        )
    )


def _anchor_words(window: int) -> int:
    return (window + 1) // 2


class _Windows:
    """A batch's sliding windows: ``starts``, first n-gram hash (``opening``) and ``anchor``."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.words = Words.of(Ragged.of(batch["text"]))
        starts = self.words.window_starts(window)
        hashes = window_hashes(self.words.hashes(), _anchor_words(window))
        min_hashes = np.minimum.reduce(
            shifted_views(hashes, window - _anchor_words(window) + 1)
        )
        self.starts = starts.values
        self.rows = starts.row_of_values()
        self.opening, self.anchor = hashes[self.starts], min_hashes[self.starts]
        #: Boundaries of the runs of consecutive windows with the same row and anchor.
        self.stretches = run_bounds(self.rows, self.anchor)


def _distinct_anchors(window: int, batch: pa.RecordBatch) -> np.ndarray:
    chunk_windows = (_Windows(chunk, window) for chunk in split_batches([batch]))
    return np.concatenate(
        [windows.anchor[windows.stretches[:-1]] for windows in chunk_windows]
    )


def _build_reference_blocks(
    window: int, repeats: RepeatFilter, batches: Batches
) -> Batches:
    """Group candidate duplicate windows into blocks, keeping each window within a single block."""
    get_filter = cache(repeats.for_partition)
    for batch in split_batches(batches):
        windows = _Windows(batch, window)
        may_repeat = get_filter(batch["partition"][0].as_py())(
            windows.anchor[windows.stretches[:-1]]
        )
        candidates = np.flatnonzero(np.repeat(may_repeat, np.diff(windows.stretches)))
        if not len(candidates):
            continue
        rows = windows.rows[candidates]
        starts = windows.starts[candidates]
        positions = starts - windows.words.offsets[rows]
        # Content-defined chunking splits copies of a passage into identical blocks.
        chunk_ids = np.cumsum(
            windows.opening[candidates] % np.uint64(_MEAN_BLOCK_WINDOWS) == 0
        )
        gaps = candidates - np.arange(len(candidates))
        bounds = run_bounds(rows, gaps, chunk_ids, positions // _MOST_BLOCK_WINDOWS)
        first_window = bounds[:-1]
        last_word = starts[bounds[1:] - 1] + window - 1
        words = windows.words
        text = Ragged.slices(
            words.data, words.starts[starts[first_window]], words.ends[last_word]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first_window]),
                "version": batch["version"].take(rows[first_window]),
                "start": positions[first_window],
                "length": last_word + 1 - starts[first_window],
                "family": np.minimum.reduceat(
                    windows.anchor[candidates], first_window
                ).view(np.int64),
                "text": text.binary(),
            }
        )


def _build_index(window: int, table: pa.Table) -> tuple[pa.Table, ReferenceBlocks]:
    table = table.sort_by([("doc_id", "ascending"), ("block", "ascending")])
    return table, ReferenceBlocks(
        Ragged.of(table["text"]), table["doc_id"].to_numpy(), window
    )


def _find_first_occurrences(window: int, table: pa.Table) -> pa.Table:
    """Return each distinct window in a bucket with the bucket's earliest block that contains it."""
    table, references = _build_index(window, table)
    occurrences = table.select(["shelf", "doc_id", "block"])
    occurrences = occurrences.take(references.block_of_word[references.earliest])
    return occurrences.add_column(0, "seed", pa.array(references.seeds.view(np.int64)))


def _factorize_bucket(window: int, table: pa.Table) -> pa.Table:
    table, references = _build_index(window, table)
    factors = np.fromiter(
        references.factors(table["target"].to_numpy()), np.dtype((np.int64, 3))
    )
    start, length, source = factors.T
    block = references.block_of_word[start]
    source_block = references.block_of_word[source]
    shift = table["start"].to_numpy() - references.words.offsets[:-1]
    return pa.table(
        {
            "doc_id": table["doc_id"].take(block),
            "version": table["version"].take(block),
            "start": start + shift[block],
            "length": length,
            "source_id": table["doc_id"].take(source_block),
            "source_start": source + shift[source_block],
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = Ragged.of(batch["text"])
        words = Words.of(texts)
        spans = batch["spans"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts = words.offsets[rows] + spans.field("start").to_numpy()
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, starts + spans.field("length").to_numpy(), -1)
        remove_mask = np.cumsum(coverage_deltas[:-1]) > 0

        # A segment is either a word with its trailing whitespace or a text's leading whitespace.
        bounds = np.insert(words.starts, words.offsets, texts.offsets)
        keep_mask = np.insert(~remove_mask, words.offsets[:-1], True)
        row_offsets = words.offsets + np.arange(len(words.offsets))
        retained = Ragged(texts.values, bounds).take(np.flatnonzero(keep_mask))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": Ragged(remove_mask, words.offsets).sums(),
                "text": retained.joined(prefix_sums(keep_mask)[row_offsets])
                .binary()
                .cast(pa.string()),
            }
        )
