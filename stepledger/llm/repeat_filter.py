"""Identify fingerprints that are unique in a corpus, shuffling only a few bytes per fingerprint.

Each partition reduces its fingerprints to hash buckets (*cells*), sorts them and sends each range,
Golomb-coded, to its reducer (*owner*). The owner responds to each message with a bitmap of the
cells it received more than once. Texts are never shuffled. See Sanders, Schlag and Müller,
"Communication efficient algorithms for fundamental big data problems" (2013).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stepledger.llm import golomb
from stepledger.llm.placement import SideTable, with_partition_id
from stepledger.llm.ragged import (
    Ragged,
    find_sorted_indices,
    ranges,
    run_bounds,
    prefix_sums,
)
from stepledger.llm.workers import Batches, release_memory, batch_ranges, ship_library
from stepledger.session import get_shuffle_partitions

Fingerprints = Callable[[pa.RecordBatch], np.ndarray]

# The false positive rate is about 1 / CELLS_PER_FINGERPRINT.
CELLS_PER_FINGERPRINT = 1024
FINGERPRINTS_AT_ONCE = 1 << 20

_MESSAGE = "partition int, wave int, owner long, count long, width int, code binary"
_ANSWER = "partition int, wave int, owner long, repeated binary"
_MESSAGE_ORDER = [("wave", "ascending"), ("owner", "ascending")]


@dataclass(frozen=True)
class _FingerprintSpace:
    """The reduced fingerprint space, range-partitioned into ``span`` cells per owner."""

    owners: int
    span: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints.view(np.uint64) % np.uint64(self.owners * self.span)).view(
            np.int64
        )


@dataclass(frozen=True)
class RepeatFilter:
    """The result of a fingerprint exchange, used by tasks in a second scan of the same rows."""

    cells: _FingerprintSpace
    messages: SideTable
    answers: SideTable

    @classmethod
    def exchange(
        cls, rows: DataFrame, fingerprints: Fingerprints, expected_count: int
    ) -> RepeatFilter:
        """Build the filter by exchanging the 64-bit fingerprints of all rows.

        ``expected_count`` is the approximate total number of fingerprints.
        """
        spark = rows.sparkSession
        ship_library(spark)
        num_owners = max(
            get_shuffle_partitions(spark), expected_count // FINGERPRINTS_AT_ONCE + 1
        )
        cells = _FingerprintSpace(
            num_owners, (expected_count // num_owners + 1) * CELLS_PER_FINGERPRINT
        )
        messages = SideTable.write(
            with_partition_id(rows).mapInArrow(
                partial(_emit_fingerprints, cells, fingerprints), _MESSAGE
            )
        )
        received = spark.read.schema(_MESSAGE).parquet(messages.folder)
        responses = received.groupBy("owner").applyInArrow(_flag_repeats, _ANSWER)
        return cls(cells, messages, SideTable.write(responses.repartition("partition")))

    def for_partition(self, partition: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized predicate that flags possible duplicate fingerprints.

        It only rules out globally unique cells sent by this partition, so there are no false
        negatives even if the rows have been repartitioned since the exchange.
        """
        unique_cells = self._single_cells(partition)
        return (
            lambda fingerprints: find_sorted_indices(
                unique_cells, self.cells.of(fingerprints)
            )
            < 0
        )

    def _single_cells(self, partition: int) -> np.ndarray:
        messages = self.messages.rows_for(partition)
        if messages is None:
            return np.empty(0, np.int64)
        messages = messages.sort_by(_MESSAGE_ORDER)
        responses = self.answers.rows_for(partition).sort_by(_MESSAGE_ORDER)
        unique_cells = []
        for start, end in batch_ranges(
            messages["count"].to_numpy(), FINGERPRINTS_AT_ONCE // 4
        ):
            sent = _decode_messages(messages[start:end])
            bitmaps = Ragged.of(responses["repeated"][start:end])
            is_duplicate = np.unpackbits(bitmaps.values)[
                _bit_positions(bitmaps.offsets, sent.sizes)
            ]
            owner_offsets = messages["owner"][start:end].to_numpy() * self.cells.span
            unique_cells.append(
                (sent.values + np.repeat(owner_offsets, sent.sizes))[is_duplicate == 0]
            )
        return np.sort(np.concatenate(unique_cells))


def _emit_fingerprints(
    cells: _FingerprintSpace, fingerprints: Fingerprints, batches: Batches
) -> Batches:
    release_memory()
    buffer, wave = [], 0
    for batch in batches:
        partition = batch["partition"][0].as_py()
        buffer.append(cells.of(fingerprints(batch)))
        if sum(map(len, buffer)) >= FINGERPRINTS_AT_ONCE:
            yield _encode_messages(cells, np.concatenate(buffer), partition, wave)
            buffer, wave = [], wave + 1
    if buffer:
        yield _encode_messages(cells, np.concatenate(buffer), partition, wave)


def _encode_messages(
    cells: _FingerprintSpace, held: np.ndarray, partition: int, wave: int
) -> pa.RecordBatch:
    held.sort()
    # Two occurrences prove a duplicate; drop the rest so frequent fingerprints don't cause skew.
    held = np.delete(held, 2 + np.flatnonzero(held[2:] == held[:-2]))
    owners, local_cells = np.divmod(held, cells.span)
    cells_by_owner = Ragged(local_cells, run_bounds(owners))
    width = golomb.optimal_remainder_width(len(held), cells.span * len(cells_by_owner))
    return pa.record_batch(
        {
            "partition": np.full(len(cells_by_owner), partition, np.int32),
            "wave": np.full(len(cells_by_owner), wave, np.int32),
            "owner": owners[cells_by_owner.offsets[:-1]],
            "count": cells_by_owner.sizes,
            "width": np.full(len(cells_by_owner), width, np.int32),
            "code": golomb.encode(cells_by_owner, width).binary(),
        }
    )


def _flag_repeats(messages: pa.Table) -> pa.Table:
    received = _decode_messages(messages)
    _, inverse, counts = np.unique(
        received.values, return_inverse=True, return_counts=True
    )
    offsets = prefix_sums((received.sizes + 7) // 8)
    bits = np.zeros(8 * offsets[-1], np.uint8)
    bits[_bit_positions(offsets, received.sizes)] = counts[inverse] > 1
    bitmaps = Ragged(np.packbits(bits), offsets).binary()
    return messages.select(["partition", "wave", "owner"]).append_column(
        "repeated", bitmaps
    )


def _decode_messages(messages: pa.Table) -> Ragged:
    counts = messages["count"].to_numpy()
    widths = messages["width"].to_numpy()
    return golomb.decode(Ragged.of(messages["code"]), counts, widths)


def _bit_positions(byte_offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return ranges(8 * byte_offsets[:-1], 8 * byte_offsets[:-1] + counts)
