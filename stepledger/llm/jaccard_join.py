"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and sort each set by ascending shingle frequency. Sets with too
   many shingles that occur nowhere else cannot have a match and are pruned.
2. Deduplicate identical sets and assign the distinct sets to buckets of bounded size (the
   ``shelf`` column), co-locating similar ones.
3. Index each bucket in one task. The index is probed by the bucket's own sets and by sets from
   lower buckets whose prefix overlaps a prefix in it. See ``set_index`` for the skipping logic.
4. Emit only link counts and a spanning forest from each task, never the pairs, and merge the
   forests into connected components.
5. A very large cluster of near-duplicates spans many buckets, so its sets initially probe only a
   few of them. Only the sets still outside the cluster's component go on to probe the rest.

Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    max_by,
    pmod,
    rank,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from stepledger.llm.components import find_component_roots
from stepledger.llm.corpus_counts import CorpusCounts, PartialCounts, Totals
from stepledger.llm.placement import broadcast_if_small, assign_buckets
from stepledger.llm.ragged import (
    Ragged,
    factorize_in_place,
    ranges,
    run_starts,
    prefix_sums,
)
from stepledger.llm.set_index import SetIndex, JaccardThreshold
from stepledger.llm.text import drop_null_ids
from stepledger.llm.text_blocks import TextBlock, pack_blocks
from stepledger.llm.word_hashes import Words, ascii_lower, window_hashes
from stepledger.llm.workers import batch_ranges, run_with_memory_cleanup
from stepledger.storage.scratch import materialize, materialize_with_cleanup

# Frequencies only guide the search, so rare collisions between truncated hashes are harmless.
_FREQUENCY_KEY_BYTES = 4
_HOSTS_AT_FIRST = 8
_BYTES_HASHED_AT_ONCE = 512 << 10
_SETS = (
    "doc_id long, n_shingles long, digest binary, family long, tokens binary, "
    "prefix array<long>, largest array<long>"
)
_LINKS = "digest binary, node long, parent long, links long"


def jaccard_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    shelf_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    A document's set holds its distinct sequences of ``shingle_words`` consecutive words, after
    ASCII lowercasing. A shorter text is one shingle; a null text or one without words has no
    shingles and no links. Two rows are linked if their Jaccard similarity is at least
    ``similarity`` (inclusive). ``component_id`` is the smallest ``doc_id`` in the connected
    component. Repeated rows are linked like any other duplicates.

    ``count_links`` requires evaluating every near-duplicate pair, even within one component. That
    cost is quadratic in the number of distinct sets in a cluster.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold.of(similarity)

    def build_ordered_sets() -> DataFrame:
        counts = CorpusCounts.exchange(
            pack_blocks(documents), partial(_count_shingles, shingle_words)
        )
        return counts.apply(partial(_ordered_sets, shingle_words, threshold), _SETS)

    sets = materialize_with_cleanup(documents.sparkSession, build_ordered_sets)
    buckets = _BucketedSets(sets, threshold, shelf_shingles)

    in_first_pass = lit(count_links) | (col("rank") <= _HOSTS_AT_FIRST)
    links = buckets.search(
        buckets.postings, buckets.hosts.where(in_first_pass), first_time=True
    )
    roots = find_component_roots(links.where("parent < node"))
    if not (deferred_buckets := buckets.hosts.where(~in_first_pass)).isEmpty():
        postings = buckets.postings.join(
            deferred_buckets.select("prefix").distinct(), "prefix"
        )
        extra_links = buckets.search(
            _postings_outside_largest_component(postings, roots),
            buckets.hosts,
            first_time=False,
        )
        roots = find_component_roots(
            roots.union(extra_links.where("parent < node").select(roots.columns))
        )

    set_components = (
        links.groupBy("digest", "node")
        .agg(F.sum("links").alias("n_links"))
        .join(roots, "node", "left")
        .select("digest", coalesce("parent", "node").alias("component_id"), "n_links")
    )
    doc_digests = sets.select("doc_id", "n_shingles", "digest")
    singletons = doc_digests.where(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    result = (
        doc_digests.join(broadcast_if_small(set_components), "digest")
        .unionByName(singletons)
        .drop("digest")
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows with the smallest ``doc_id`` in each component, with all their columns."""
    components = jaccard_components(
        documents, shingle_words=shingle_words, similarity=similarity
    )
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    valid_docs = drop_null_ids(documents)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return valid_docs.join(
        duplicate_ids, valid_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _BucketedSets:
    """Distinct candidate sets in buckets, each identified by its smallest ``doc_id`` (``node``)."""

    def __init__(self, sets: DataFrame, threshold: JaccardThreshold, capacity: int):
        self._threshold = threshold
        self._capacity = capacity
        first_value_aggs = [
            first(name).alias(name) for name in sets.drop("doc_id", "digest").columns
        ]
        self._sets = materialize(
            sets.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                count("*").alias("copies"),
                *first_value_aggs,
            )
        )
        set_metadata = self._sets.drop("tokens", "copies")
        self._places = materialize(
            assign_buckets(set_metadata, "family", "n_shingles", capacity)
        )
        #: One row per ``prefix`` shingle, with the ``largest`` match size its position allows.
        self.postings = self._places.select(
            "digest",
            "node",
            "shelf",
            "n_shingles",
            inline(arrays_zip("prefix", "largest")),
        )
        #: Postings aggregated by bucket, with each bucket's ``rank`` among those with the shingle.
        self.hosts = materialize(
            self.postings.groupBy("prefix", col("shelf").alias("host"))
            .agg(
                F.min("n_shingles").alias("host_size"),
                F.max("largest").alias("host_largest"),
            )
            .withColumn(
                "rank", rank().over(Window.partitionBy("prefix").orderBy(desc("host")))
            )
        )

    def search(
        self, postings: DataFrame, target_buckets: DataFrame, *, first_time: bool
    ) -> DataFrame:
        """For each set in ``postings``, probe the target buckets that may contain a match.

        All sets take part in the first pass, so a pair only needs comparing in the higher of its
        two buckets. In that pass, each bucket's members also probe each other, in ``wave`` 0.
        """
        probes = materialize(
            postings.join(target_buckets, "prefix")
            .where("shelf < host" if first_time else "shelf != host")
            .where("host_size <= largest AND n_shingles <= host_largest")
            .select("digest", "n_shingles", col("host").alias("shelf"))
            .distinct()
        )
        # Split a hot bucket's probes into several shards (the ``wave`` column), one task each.
        bucket_loads = probes.groupBy("shelf").agg(
            (F.sum("n_shingles") / self._capacity).alias("load")
        )
        num_shards = coalesce(ceil("load"), lit(1))
        first_shard = lit(0 if first_time else 1)
        probe_shard = array(first_shard + pmod(xxhash64("digest"), num_shards))
        shard_ids = when(
            col("member"), sequence(first_shard, first_shard + num_shards - 1)
        ).otherwise(probe_shard)
        threshold = self._threshold
        return materialize(
            self._places.select("digest", "shelf", lit(True).alias("member"))
            .union(probes.select("digest", "shelf", lit(False)))
            .join(
                broadcast_if_small(bucket_loads),
                "shelf",
                "left" if first_time else "inner",
            )
            .select("digest", "shelf", "member", explode(shard_ids).alias("wave"))
            .join(self._sets.drop("prefix", "largest"), "digest")
            .groupBy("shelf", "wave")
            .applyInArrow(
                lambda rows: run_with_memory_cleanup(
                    _self_join_bucket, threshold, rows
                ),
                _LINKS,
            )
        )


def _postings_outside_largest_component(
    postings: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return postings outside their shingle's largest component; any missing link involves one."""
    labelled = materialize(
        postings.join(roots, "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        )
    )
    component_sizes = labelled.groupBy("prefix", "parent").count()
    largest_components = component_sizes.groupBy("prefix").agg(
        max_by("parent", "count").alias("main")
    )
    return labelled.join(materialize(largest_components), "prefix").where(
        "parent != main"
    )


def _hash_shingles(width: int, texts: Ragged) -> Ragged:
    """Return each text's shingle hashes, including duplicates."""
    words = Words.of(ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts = prefix_sums(lengths + padding)[:-1]
    counts = np.maximum(lengths + padding - width + 1, 0)
    return Ragged.slices(window_hashes(hashes, width), starts, starts + counts)


def _shingle_sets(width: int, block: TextBlock) -> tuple[np.ndarray, Ragged]:
    """Return a block's sorted distinct shingle hashes, and each set as sorted indices into them."""
    row_ranges = batch_ranges(block.texts.sizes, _BYTES_HASHED_AT_ONCE)
    batches = (
        _hash_shingles(width, block.texts.take(np.arange(*row_range)))
        for row_range in row_ranges
    )
    shingles = reduce(Ragged.followed_by, batches)

    keys = factorize_in_place(shingles.values)
    pairs = shingles.values.view(np.int64)
    shifted_row_ids = np.arange(len(shingles) + 1) << 32
    pairs |= np.repeat(shifted_row_ids[:-1], shingles.sizes)
    pairs.sort()
    pairs = pairs[run_starts(pairs)]
    return keys, Ragged(pairs & 0xFFFFFFFF, pairs.searchsorted(shifted_row_ids))


def _count_shingles(width: int, block: TextBlock) -> list[PartialCounts]:
    keys, sets = _shingle_sets(width, block)
    return [PartialCounts(0, keys, np.bincount(sets.values), _FREQUENCY_KEY_BYTES)]


def _ordered_sets(
    width: int, threshold: JaccardThreshold, block: TextBlock, totals: Totals
) -> pa.Table:
    """Return each set's size and, if it may have a match, its shared shingles, rarest first."""
    keys, sets = _shingle_sets(width, block)
    sizes = sets.sizes
    frequency = totals[0][sets.values]
    row_ids = sets.row_of_values()
    n_shared = Ragged(frequency > 1, sets.offsets).sums()
    prefix_length = threshold.prefix_length(sizes, n_shared)
    is_candidate = prefix_length > 0

    shared_indices = np.flatnonzero((frequency > 1) & is_candidate[row_ids])
    shared_indices = shared_indices[
        np.lexsort((frequency[shared_indices], row_ids[shared_indices]))
    ]
    tokens = Ragged(
        keys[sets.values[shared_indices]].view(np.int64),
        prefix_sums(n_shared * is_candidate),
    )
    prefix_indices = ranges(tokens.offsets[:-1], tokens.offsets[:-1] + prefix_length)
    prefix_rows = row_ids[shared_indices[prefix_indices]]
    prefix_offsets = prefix_sums(prefix_length)
    max_match_sizes = threshold.largest_size(
        sizes[prefix_rows], tokens.offsets[prefix_rows + 1] - prefix_indices
    )

    digests = [None] * len(sets)
    minhashes = np.zeros(len(sets), np.int64)
    for row in np.flatnonzero(is_candidate):
        digests[row] = xxh3_128_digest(keys[sets[row]])
        # Near-duplicates differ in rare shingles, so a MinHash of the rest tends to group them.
        minhashes[row] = tokens[row][n_shared[row] // 2 :].min()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "family": minhashes,
            "tokens": tokens.binary(),
            "prefix": Ragged(tokens.values[prefix_indices], prefix_offsets).lists(),
            "largest": Ragged(max_match_sizes, prefix_offsets).lists(),
        }
    )


def _self_join_bucket(threshold: JaccardThreshold, rows: pa.Table) -> pa.Table:
    """Return each set's link count and smallest reachable node within one task."""
    rows = rows.sort_by([("member", "descending"), ("family", "ascending")])
    sizes, copies, nodes = (
        rows[name].to_numpy() for name in ("n_shingles", "copies", "node")
    )
    num_members = int(rows["member"].to_numpy().sum())
    token_hashes = Ragged.of(rows["tokens"], np.int64)
    token_ids = token_hashes.values.copy()
    universe_size = len(factorize_in_place(token_ids))
    sets = Ragged(token_ids, token_hashes.offsets)
    member_sets = Ragged(
        token_ids[: sets.offsets[num_members]], sets.offsets[: num_members + 1]
    )
    index = SetIndex(member_sets, sizes[:num_members], universe_size, threshold)

    link_counts = np.zeros(len(rows), np.int64)
    parents = nodes.copy()
    for probe in range(num_members if rows["wave"][0].as_py() else 0, len(rows)):
        matches = index.similar(sets[probe], int(sizes[probe]))
        link_counts[probe] += copies[matches[matches != probe]].sum()
        if probe < num_members:
            link_counts[probe] += copies[probe] - 1
        else:
            link_counts[matches] += copies[probe]
        roots = np.append(parents[matches], parents[probe])
        if len(roots_to_merge := roots[roots > roots.min()]):
            parents[np.isin(parents, roots_to_merge)] = roots.min()
    return pa.table(
        {
            "digest": rows["digest"],
            "node": nodes,
            "parent": parents,
            "links": link_counts,
        }
    )
