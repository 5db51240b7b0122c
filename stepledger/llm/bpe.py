"""BPE encoding and decoding, with chunks shared across documents encoded only once.

Texts are split into content-defined chunks. The first pass counts chunk fingerprints. In the
second, each duplicate chunk is encoded by one of the partitions containing it, and its token IDs
are sent to all of them. The final pass encodes the remaining chunks and repairs chunk boundaries.
Only fingerprints and shared chunks' token IDs are shuffled, at most once per chunk and partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, xxhash64

from stepledger.llm.byte_bpe import (
    ByteBpe,
    codec_of,
    ids_column,
    ids_type,
    read_tokenizer_definition,
)
from stepledger.llm.chunks import chunk_texts, hash_chunks, repair_chunk_boundaries
from stepledger.llm.placement import SideTable, with_partition_id
from stepledger.llm.ragged import Ragged, find_sorted_indices, prefix_sums
from stepledger.llm.text import select_texts
from stepledger.llm.workers import (
    MAX_BATCH_BYTES,
    Batches,
    batch_ranges,
    split_batches,
    release_unused,
    limit_arrow_batch_size,
    ship_library,
)
from stepledger.storage.scratch import materialize

_ENCODE_BATCH_BYTES = 512 << 10


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    chunk_bytes: int = 512,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``reused_bytes`` per row, duplicates included.

    The token IDs match what the ``tokenizers`` library produces for the full text without adding
    special tokens; null or empty text has none. They are an array, or little-endian uint32 bytes
    if ``packed`` is set. ``reused_bytes`` counts the bytes of text in shared chunks, and
    ``chunk_bytes`` is the mean chunk size. ``round_trip`` adds ``decoded``, the IDs decoded to text.
    """
    ship_library(documents.sparkSession)
    limit_arrow_batch_size(documents.sparkSession)
    tasks = _ChunkTasks(read_tokenizer_definition(tokenizer_path), chunk_bytes)
    texts_df = with_partition_id(select_texts(documents))

    chunk_window = Window.partitionBy("fingerprint")
    owner_partition = min_by("partition", xxhash64("fingerprint", "partition")).over(
        chunk_window
    )
    chunk_counts_df = materialize(
        texts_df.mapInArrow(tasks.count, "partition int, fingerprint long, uses long")
        .withColumns(
            {"uses": F.sum("uses").over(chunk_window), "holder": owner_partition}
        )
        .where(col("uses") > 1)
    )
    assignments_df = chunk_counts_df.where(col("partition") == col("holder")).select(
        "partition", "fingerprint"
    )
    encoded_df = texts_df.mapInArrow(
        partial(
            tasks.encode_shared,
            SideTable.write(assignments_df.repartition("partition")),
        ),
        "fingerprint long, ids binary",
    )
    shared_chunks_df = chunk_counts_df.select("partition", "fingerprint").join(
        encoded_df, "fingerprint"
    )
    shared_table = SideTable.write(shared_chunks_df.repartition("partition"))

    schema = f"doc_id long, n_tokens long, ids {ids_type(packed)}, reused_bytes long"
    return texts_df.mapInArrow(
        partial(tasks.assemble, shared_table, packed, round_trip),
        f"{schema}, decoded string" if round_trip else schema,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` array, returning ``doc_id`` and ``text``.

    Special tokens are included. Unknown and null IDs are skipped; a null array is treated as empty.
    """
    ship_library(encoded_df.sparkSession)
    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(
        partial(_decode, read_tokenizer_definition(tokenizer_path)),
        "doc_id long, text string",
    )


def _split_for_encoding(batches: Batches) -> Batches:
    """Split batches to limit memory use on top of the tokenizer, freeing memory after each one."""
    for batch in batches:
        yield from split_batches([batch], _ENCODE_BATCH_BYTES)
        release_unused()


@dataclass(frozen=True)
class _ChunkTasks:
    """The ``mapInArrow`` functions for the three encoding passes."""

    definition: str
    chunk_bytes: int

    def count(self, batches: Batches) -> Batches:
        fingerprints = []
        for batch in _split_for_encoding(batches):
            partition = batch["partition"][0]
            fingerprints.append(
                hash_chunks(chunk_texts(Ragged.of(batch["text"]), self.chunk_bytes))
            )
        if fingerprints:
            distinct, counts = np.unique(
                np.concatenate(fingerprints), return_counts=True
            )
            partitions = pa.repeat(partition, len(distinct))
            yield pa.record_batch(
                {"partition": partitions, "fingerprint": distinct, "uses": counts}
            )

    def encode_shared(self, assignments: SideTable, batches: Batches) -> Batches:
        @cache
        def get_pending_fingerprints(partition: int) -> set[int]:
            rows = assignments.rows_for(partition)
            return (
                set() if rows is None else set(rows["fingerprint"].to_numpy().tolist())
            )

        for batch in _split_for_encoding(batches):
            if not (pending := get_pending_fingerprints(batch["partition"][0].as_py())):
                continue
            chunks = chunk_texts(Ragged.of(batch["text"]), self.chunk_bytes)
            fingerprints = hash_chunks(chunks)
            to_encode = {
                fp: i for i, fp in enumerate(fingerprints.tolist()) if fp in pending
            }
            pending.difference_update(to_encode)
            indices = np.fromiter(to_encode.values(), np.int64)
            ids = codec_of(self.definition).encode(chunks.take(indices))
            yield pa.record_batch(
                {"fingerprint": fingerprints[indices], "ids": ids.binary()}
            )

    def assemble(
        self, shared_table: SideTable, packed: bool, round_trip: bool, batches: Batches
    ) -> Batches:
        codec = codec_of(self.definition)
        get_shared_chunks = cache(
            lambda partition: _SharedChunks(codec, shared_table.rows_for(partition))
        )
        for batch in _split_for_encoding(batches):
            texts = Ragged.of(batch["text"])
            chunks = chunk_texts(texts, self.chunk_bytes)
            chunk_token_ids, is_reused = get_shared_chunks(
                batch["partition"][0].as_py()
            ).encode(chunks)
            ids = repair_chunk_boundaries(
                codec, texts, chunks.offsets, chunk_token_ids.values
            )
            first_chunk_indices = np.searchsorted(chunks.offsets, texts.offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.sizes,
                "ids": ids_column(ids, packed),
                "reused_bytes": Ragged(
                    chunks.sizes * is_reused, first_chunk_indices
                ).sums(),
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if round_trip else {})
            )


class _SharedChunks:
    """Lookup table of token IDs for the shared chunks in one partition."""

    def __init__(self, codec: ByteBpe, rows: pa.Table | None):
        if rows is None:
            rows = pa.schema(
                {"fingerprint": pa.int64(), "ids": pa.binary()}
            ).empty_table()
        rows = rows.sort_by("fingerprint")
        self._codec = codec
        self._fingerprints = rows["fingerprint"].to_numpy()
        self._ids = Ragged.of(rows["ids"], codec.id_type)

    def encode(self, chunks: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each chunk's IDs and a reuse mask. IDs are reused only if they decode to the chunk."""
        indices = find_sorted_indices(self._fingerprints, hash_chunks(chunks))
        is_reused = indices >= 0
        decoded_bytes = self._codec.spell(self._ids.take(indices[is_reused])).binary()
        is_match = pc.equal(decoded_bytes, chunks.binary().filter(is_reused))
        is_reused[is_reused] = is_match.to_numpy(zero_copy_only=False)
        misses = np.flatnonzero(~is_reused)
        ids = self._ids.take(indices[is_reused]).followed_by(
            self._codec.encode(chunks.take(misses))
        )
        return (
            ids.take(np.argsort(np.concatenate([np.flatnonzero(is_reused), misses]))),
            is_reused,
        )


def _decode(definition: str, batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in batch_ranges(sizes, MAX_BATCH_BYTES):
            values = batch["ids"][start:end].flatten().fill_null(-1).to_numpy()
            texts = codec_of(definition).decode(
                Ragged(values, prefix_sums(sizes[start:end]))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "text": texts})
