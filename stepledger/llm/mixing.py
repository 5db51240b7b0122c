"""Mix sources to target weights in fixed-length word blocks. Runs entirely in Spark SQL.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its block count per source from a multinomial distribution weighted
   by the targets. Draws exceeding a source's target are reassigned to undersampled sources, so
   every source meets its target word count exactly.
3. A source's draws are mapped to its blocks by a pseudorandom permutation, with a new
   permutation for each epoch.
4. Draws are joined to documents on block index. Until then only ids and sizes are shuffled.

A null source is treated as a regular source. Documents with no words occupy no space and are never
sampled. Rows are deduplicated on ``doc_id``, ``source`` and text. The mix is deterministic for the
given rows and seed, regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stepledger.functions.columns import let
from stepledger.llm.placement import broadcast_if_small
from stepledger.llm.text import (
    SPACE,
    WORD,
    drop_null_ids,
    text_version,
    text_or_empty,
    words,
)
from stepledger.session import get_core_count
from stepledger.storage.scratch import materialize

_KEY_COLUMNS = ["doc_id", "origin", "version"]
_PACKING_BUCKETS = 4_096
_PERMUTATION_ROUNDS = 32
_SLOTS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class Mix:
    """A mixing plan. In each table, ``origin`` wraps the source as a non-null join key."""

    #: One row per source: ``source_size`` and ``target``, in words.
    sources: DataFrame
    #: One row per document: its ``size`` and its ``first_word`` offset in the source's stream.
    packed: DataFrame
    #: ``length`` words from document offset ``start``, at offset ``at`` in a ``shard``'s ``slot``.
    spans: DataFrame

    def taken_words(self) -> DataFrame:
        """Return the number of words sampled from each document.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self.spans.groupBy(_KEY_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        joined = self.packed.join(sampled_counts, _KEY_COLUMNS, "left").join(
            self.sources, "origin"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return the mix as blocks with columns ``shard``, ``slot``, ``source`` and ``words``.

        Only the last block of a source's epoch can be partial.
        """
        texts = _deduplicate_by_key(documents, text_or_empty().alias("text"))
        spans = self.spans.groupBy(_KEY_COLUMNS).agg(
            collect_list(struct("shard", "slot", "at", "start", "length")).alias(
                "spans"
            )
        )

        def add_span_words(tokens: Column) -> Column:
            return transform(
                "spans",
                lambda span: span.withField("words", _slice_tokens(tokens, span)),
            )

        segments = texts.join(spans, _KEY_COLUMNS).select(
            "origin.source", inline(let(words(col("text")), add_span_words))
        )
        sorted_segments = sort_array(collect_list(struct("at", "words")))
        return segments.groupBy("shard", "slot", "source").agg(
            flatten(sorted_segments["words"]).alias("words")
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per document and epoch.

        Fully sampled documents are unchanged. Partially sampled documents have their text reduced
        to the sampled words. Input rows with the same key are deduplicated.
        """
        draws = self.spans.groupBy(*_KEY_COLUMNS, "epoch").agg(
            (F.sum("length") == F.max("size")).alias("whole"),
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
        )
        deduplicated = _deduplicate_by_key(documents, struct("*").alias("row"))
        text = col("row.text")
        sampled_tokens = let(
            regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0),
            lambda tokens: flatten(
                transform("spans", lambda span: _slice_tokens(tokens, span))
            ),
        )
        text = when(col("whole"), text).otherwise(array_join(sampled_tokens, ""))
        sampled = deduplicated.join(draws, _KEY_COLUMNS)
        return sampled.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build an expression that maps each source to its weight, defaulting to 0."""
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[rank % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of documents, which must have a ``source`` column.

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``.
    ``budget`` times the total word count is allocated to the sources by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the others.
    """
    if budget < 0 or max_epochs < 0 or block_words < 1 or shard_blocks < 1:
        raise ValueError(
            "budget and epochs cannot be negative, nor blocks and shards empty"
        )
    packed = _pack_documents(documents, seed)
    sources = broadcast_if_small(
        _compute_quotas(
            _allocate_targets(packed, weight, budget, max_epochs), block_words
        )
    )
    draws = _sample_sources(sources, shard_blocks, seed).join(sources, "origin")
    slots = _assign_blocks(draws, block_words, seed)

    doc_start = col("first_word")
    doc_end = col("first_word") + col("size")
    overlapping_blocks = sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    doc_blocks = packed.where(col("size") > 0).withColumn(
        "block", explode(overlapping_blocks)
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("filled"))
    spans = slots.join(doc_blocks, ["origin", "block"]).select(
        *_KEY_COLUMNS,
        "size",
        "epoch",
        "shard",
        "slot",
        (span_start - block_start).alias("at"),
        (span_start - doc_start).alias("start"),
        (span_end - span_start).alias("length"),
    )
    return Mix(sources, packed, spans.where(col("length") > 0))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map an index through the pseudorandom permutation of ``0 .. count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), count) - position, count)
        should_swap = xxhash64(key, round_index, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        lit(list(range(_PERMUTATION_ROUNDS))), index.cast("long"), swap_or_not
    )


def _pack_documents(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset in its source's stream.

    Offsets are computed per hash bucket (``lane``) so that no task processes an entire source.
    """
    word_count = size(words(text_or_empty())).cast("long")
    bucket = pmod(xxhash64(lit(seed), "doc_id"), _PACKING_BUCKETS)
    doc_sizes = (
        drop_null_ids(documents)
        .select(*_key_columns(), word_count.alias("size"))
        .withColumn("lane", bucket)
    )
    sort_key = xxhash64("doc_id", lit(seed))
    bucket_window = Window.partitionBy("origin", "lane").orderBy(
        sort_key, "doc_id", "version"
    )
    doc_offsets = materialize(
        doc_sizes.repartition("origin", "lane")
        .distinct()
        .withColumn("ahead", _exclusive_prefix_sum("size", bucket_window))
    )
    bucket_sizes = doc_offsets.groupBy("origin", "lane").agg(
        F.sum("size").alias("size")
    )
    source_window = Window.partitionBy("origin").orderBy("lane")
    bucket_offsets = bucket_sizes.select(
        "origin",
        "lane",
        _exclusive_prefix_sum("size", source_window).alias("lane_start"),
    )
    first_word = (col("lane_start") + col("ahead")).alias("first_word")
    return materialize(
        doc_offsets.join(bucket_offsets, ["origin", "lane"]).select(
            *_KEY_COLUMNS, "size", first_word
        )
    )


def _allocate_targets(
    packed: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, subject to each source's cap."""
    sources = (
        packed.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap", when(col("weight") > 0, col("source_size") * float(max_epochs))
        )
    )
    global_window = Window.partitionBy()
    saturation_order = struct(try_divide("cap", "weight"), "source")
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_prefix_sum("cap", Window.orderBy(saturation_order))
    remaining_weight = F.sum("weight").over(Window.orderBy(saturation_order.desc()))
    # Assuming that only the preceding sources are capped gives a lower bound on the true level.
    levels = sources.withColumn("level", try_divide(remaining_budget, remaining_weight))
    target = least(col("cap"), col("weight") * F.max("level").over(global_window))
    return levels.select(
        "origin", "source_size", coalesce(target, lit(0.0)).alias("target")
    )


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``wanted`` (target rounded down), ``epoch_blocks`` and ``quota`` (total blocks)."""
    source_size = greatest(col("source_size"), lit(1))
    target_words = floor("target")
    epoch_blocks = _integer_divide(source_size + block_words - 1, block_words)
    partial_epoch_blocks = _integer_divide(
        target_words % source_size + block_words - 1, block_words
    )
    quota = (
        _integer_divide(target_words, source_size) * epoch_blocks + partial_epoch_blocks
    )
    return sources.withColumns(
        {"wanted": target_words, "epoch_blocks": epoch_blocks, "quota": quota}
    )


def _sample_sources(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return one row per slot with its ``shard``, sampled source and per-source ``draw`` index."""
    spark = sources.sparkSession
    num_slots, num_sources = sources.agg(
        coalesce(F.sum("quota"), lit(0)), F.count("*")
    ).first()
    num_partitions = max(get_core_count(spark), num_slots // _SLOTS_PER_TASK)
    slots = spark.range(0, num_slots, 1, num_partitions).select(
        _integer_divide(col("id"), shard_blocks).alias("shard"),
        pmod(xxhash64(lit(seed), "id"), max(num_slots, 1)).alias("ticket"),
    )
    quotas = sources.select("origin", col("quota").alias("tickets"))
    counts = _join_ticket_holders(
        slots, quotas, num_slots // max(num_sources, 1)
    ).groupBy("shard", "origin", "tickets")
    first_draw = _exclusive_prefix_sum(
        "count", Window.partitionBy("origin").orderBy("shard")
    )
    within_quota = greatest(lit(0), least(col("count"), col("tickets") - first_draw))
    counts = materialize(
        counts.count().withColumns({"first": first_draw, "kept": within_quota})
    )
    # The counts table is small, so size the partitions for the slots it explodes into.
    accepted = counts.where(col("kept") > 0).repartition(
        num_partitions, "shard", "origin"
    )
    accepted = accepted.select(
        "shard", "origin", _explode_range(col("first"), col("kept")).alias("draw")
    )

    excess = counts.withColumn("spare", col("count") - col("kept")).where(
        col("spare") > 0
    )
    excess = excess.withColumn(
        "first", _exclusive_prefix_sum("spare", Window.orderBy("shard", "origin"))
    )
    excess = excess.select(
        "shard", _explode_range(col("first"), col("spare")).alias("ticket")
    )
    accepted_counts = counts.groupBy("origin").agg(F.sum("kept").alias("drawn"))
    shortfalls = quotas.join(accepted_counts, "origin", "left").fillna(0, ["drawn"])
    shortfalls = shortfalls.withColumn("tickets", col("tickets") - col("drawn"))
    reassigned = _join_ticket_holders(
        excess, shortfalls, int((num_slots / max(num_sources, 1)) ** 0.5)
    ).select("shard", "origin", (col("drawn") + col("own_ticket")).alias("draw"))
    return accepted.unionByName(reassigned)


def _join_ticket_holders(
    slots: DataFrame, quotas: DataFrame, bin_size_hint: int
) -> DataFrame:
    """Match each slot to the source whose range contains its ``ticket``, via a binned range join.

    Each source owns a contiguous range of length ``tickets``.
    """
    bin_size = max(bin_size_hint, 1)
    range_start = col("first_ticket")
    range_size = col("tickets")
    bins = sequence(
        _integer_divide(range_start, bin_size),
        _integer_divide(range_start + range_size - 1, bin_size),
    )
    quotas = (
        quotas.where(range_size > 0)
        .withColumn(
            "first_ticket", _exclusive_prefix_sum("tickets", Window.orderBy("origin"))
        )
        .withColumn("book", explode(bins))
    )
    return (
        slots.withColumn("book", _integer_divide(col("ticket"), bin_size))
        .join(broadcast_if_small(quotas), "book")
        .withColumn("own_ticket", col("ticket") - range_start)
        .where(col("own_ticket").between(0, range_size - 1))
    )


def _assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each draw a shard ``slot``, a source ``block`` and a word count (``filled``)."""
    source_size = col("source_size")
    epoch = _integer_divide(col("draw"), col("epoch_blocks"))
    position = col("draw") % col("epoch_blocks")
    full_blocks = _integer_divide(source_size, block_words)
    key = xxhash64(lit(seed), "origin", epoch)
    permuted_block = let(
        key,
        lambda key: let(full_blocks, lambda count: permute_index(position, count, key)),
    )
    epoch_words = least(source_size, col("wanted") - epoch * source_size)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, "draw"), "origin", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        epoch.alias("epoch"),
        when(position < full_blocks, permuted_block).otherwise(position).alias("block"),
        least(lit(block_words), epoch_words - position * block_words).alias("filled"),
    )


def _key_columns() -> list[Column]:
    source_key = struct(col("source").cast("string").alias("source"))
    return [
        col("doc_id").cast("long"),
        source_key.alias("origin"),
        text_version().alias("version"),
    ]


def _deduplicate_by_key(documents: DataFrame, payload: Column) -> DataFrame:
    """Deduplicate on the key columns; a subsequent join on them needs no additional shuffle."""
    return (
        drop_null_ids(documents)
        .select(*_key_columns(), payload)
        .dropDuplicates(_KEY_COLUMNS)
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _explode_range(start: Column, count: Column) -> Column:
    return explode(sequence(start, start + count - 1))


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, (span["start"] + 1).cast("int"), span["length"].cast("int"))
