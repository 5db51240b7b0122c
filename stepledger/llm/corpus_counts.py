"""Count hashed n-grams across a corpus and return the global totals to each block.

Each block pre-aggregates its keys and sends one row of partial counts to each *owner*, the reducer
for a hash range. The owner sums them and responds with only the totals, in request order. A key is
therefore shuffled once per block regardless of its frequency, and its response takes about one
byte. There is an owner for each block, so the work per block and per owner does not grow with the
corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stepledger.llm.ragged import Ragged, factorize_in_place, run_bounds, prefix_sums
from stepledger.llm.text_blocks import TextBlock
from stepledger.llm.workers import Batches, release_memory, run_with_memory_cleanup
from stepledger.session import get_shuffle_partitions
from stepledger.storage.scratch import materialize

_REQUESTER_SCHEMA = "table long, block long, kind long"
_REQUEST_SCHEMA = (
    f"{_REQUESTER_SCHEMA}, key_bytes long, owner long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = (
    f"{_REQUESTER_SCHEMA}, owner long, totals binary, distinct_keys long, total long"
)


class PartialCounts(NamedTuple):
    """A block's distinct 64-bit keys in ascending order, with their counts for one count table.

    A key's high bits determine its owner, and only its low ``key_bytes`` bytes are shuffled.
    """

    table: int
    keys: np.ndarray
    counts: np.ndarray
    key_bytes: int = 8


Totals = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class CorpusCounts:
    """Materialized corpus-wide totals for every block's keys."""

    blocks: DataFrame
    answers: DataFrame

    @classmethod
    def exchange(
        cls, blocks: DataFrame, tallies: Callable[[TextBlock], Iterable[PartialCounts]]
    ) -> CorpusCounts:
        owners = max(blocks.count(), get_shuffle_partitions(blocks.sparkSession))
        requests = blocks.mapInArrow(
            partial(_emit_count_requests, tallies, owners), _REQUEST_SCHEMA
        )
        responses = requests.groupBy("table", "owner").applyInArrow(
            _aggregate_counts, _RESPONSE_SCHEMA
        )
        return cls(blocks, materialize(responses))

    def summary(self, table: int) -> tuple[int, int]:
        """Return the number of keys with a nonzero count in a table, and the sum of its counts."""
        responses = self.answers.where(col("table") == table)
        distinct_keys, total = responses.agg(
            F.sum("distinct_keys"), F.sum("total")
        ).first()
        return distinct_keys or 0, total or 0

    def apply(
        self,
        func: Callable[[TextBlock, Totals], pa.Table],
        schema: str,
        kind: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and its keys' totals, optionally filtering by ``kind``.

        Totals are indexed by table and follow the order of the block's keys.
        """
        kind_filter = lit(True) if kind is None else col("kind") == kind
        blocks = self.blocks.where(kind_filter)
        responses = self.answers.where(kind_filter).select(
            "block", "table", "owner", "totals"
        )

        def apply_to_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return run_with_memory_cleanup(
                func, TextBlock.of(block), _totals_by_table(block_responses)
            )

        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


def _emit_count_requests(
    tallies: Callable[[TextBlock], Iterable[PartialCounts]],
    owners: int,
    batches: Batches,
) -> Batches:
    for block in (
        TextBlock.of(batch, row) for batch in batches for row in range(len(batch))
    ):
        release_memory()
        yield from map(partial(_build_request_batch, block, owners), tallies(block))


def _build_request_batch(
    block: TextBlock, owners: int, tally: PartialCounts
) -> pa.RecordBatch:
    table, keys, counts, key_bytes = tally
    owner_ids = (((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)).view(
        np.int64
    )
    bounds = run_bounds(owner_ids)
    owner_ids = owner_ids[bounds[:-1]]
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel()
    constant_columns = dict(
        table=table, block=block.number, kind=block.kind, key_bytes=key_bytes
    )
    return pa.record_batch(
        {
            name: np.full(len(owner_ids), value)
            for name, value in constant_columns.items()
        }
        | {
            "owner": owner_ids,
            "keys": Ragged(low_bytes, bounds * key_bytes).binary(),
            "counts": _encode_varints(counts).joined(bounds).binary(),
        }
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    release_memory()
    packed_keys = Ragged.of(requests["keys"])
    key_bytes = requests["key_bytes"][0].as_py()
    keys = np.pad(
        packed_keys.values.reshape(-1, key_bytes), ((0, 0), (0, 8 - key_bytes))
    )
    key_indices = keys.ravel().view("<i8")
    factorize_in_place(key_indices)
    counts = _decode_varints(Ragged.of(requests["counts"]).values)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    responses = _encode_varints(totals[key_indices]).joined(
        packed_keys.offsets // key_bytes
    )
    # Attach the owner's statistics to its first response only, so sums do not double-count them.
    is_first = np.arange(len(requests)) == 0
    return (
        requests.select(["table", "block", "kind", "owner"])
        .append_column("totals", responses.binary())
        .append_column("distinct_keys", pa.array(is_first * np.count_nonzero(totals)))
        .append_column("total", pa.array(is_first * totals.sum()))
    )


def _totals_by_table(responses: pa.Table) -> Totals:
    responses = responses.sort_by([("table", "ascending"), ("owner", "ascending")])
    tables = responses["table"].to_numpy()
    bounds = run_bounds(tables)
    encoded = Ragged.of(responses["totals"]).joined(bounds)
    table_totals = zip(
        tables[bounds[:-1]].tolist(), map(_decode_varints, encoded), strict=True
    )
    return defaultdict(lambda: np.empty(0, np.int64), table_totals)


def _encode_varints(numbers: np.ndarray) -> Ragged:
    """Encode each number as a little-endian base-128 varint; the high bit marks continuation."""
    byte_lengths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), numbers, "right")
    offsets = prefix_sums(byte_lengths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        encoded[positions] = (numbers & 127) | (has_more << 7)
        numbers = numbers[has_more] >> 7
        positions = positions[has_more] + 1
    return Ragged(encoded, offsets)


def _decode_varints(coded: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(coded < 128)
    numbers = coded[ends].astype(np.int64)
    byte_lengths = np.diff(ends, prepend=-1)
    for offset in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > offset)
        numbers[pending] = (numbers[pending] << 7) | (
            coded[ends[pending] - offset] & 127
        )
    return numbers
