"""Store a corpus as numbered blocks of compressed text for multi-pass processing."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from stepledger.llm.ragged import Ragged, prefix_sums
from stepledger.llm.text import select_texts
from stepledger.llm.workers import (
    Batches,
    release_memory,
    split_batches,
    limit_arrow_batch_size,
    ship_library,
)
from stepledger.storage.scratch import materialize

BLOCK_BYTES = 6 << 20

_BLOCKS = "kind long, doc_ids array<long>, sizes array<long>, texts binary"
_BLOCKS_PER_FILE = 4
_COMPRESSION_LEVEL = 3
# Blocks are large, unique and already compressed. Parquet's codecs and vectored reads would each
# hold file-sized off-heap buffers, and a single page would contain every block in the file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.hadoop.vectored.io.enabled": "false",
}


@dataclass(frozen=True)
class TextBlock:
    """A decompressed block of documents within a task."""

    number: int
    kind: int
    doc_ids: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, blocks: pa.RecordBatch | pa.Table, row: int = 0) -> TextBlock:
        offsets = prefix_sums(blocks["sizes"][row].values.to_numpy())
        data = pa.decompress(blocks["texts"][row].as_buffer(), offsets[-1], "zstd")
        return cls(
            blocks["block"][row].as_py(),
            blocks["kind"][row].as_py(),
            blocks["doc_ids"][row].values.to_numpy(),
            Ragged(np.frombuffer(data, np.uint8), offsets),
        )


def pack_blocks(documents: DataFrame, kind: Column | int = 0) -> DataFrame:
    """Materialize the documents as one row per ``block``, without a shuffle.

    All documents in a block share a ``kind``, an integer computed from ``doc_id`` and ``text``.
    """
    ship_library(documents.sparkSession)
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_texts(documents).withColumn("kind", lit(kind))
    blocks = texts.mapInArrow(partial(_pack_blocks, BLOCK_BYTES), _BLOCKS)
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return materialize(blocks_with_ids, _BLOCKS_PER_FILE, _PARQUET_OPTIONS)


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    release_memory()
    buffers: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for batch in split_batches(batches):
        for kind in batch["kind"].unique().to_pylist():
            buffers[kind].append(batch.filter(pc.equal(batch["kind"], kind)))
            if sum(buffered.nbytes for buffered in buffers[kind]) >= block_bytes:
                yield _build_block(kind, buffers.pop(kind))
    yield from (_build_block(kind, buffered) for kind, buffered in buffers.items())


def _build_block(kind: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    texts = Ragged.of(table["text"])
    return pa.record_batch(
        {
            "kind": [kind],
            "doc_ids": [table["doc_id"].to_numpy()],
            "sizes": [texts.sizes],
            "texts": [
                pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
                    texts.values, asbytes=True
                )
            ],
        }
    )
