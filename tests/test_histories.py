"""Tests for packing a partition's rows into per-person histories before the shuffle."""

import tracemalloc

import numpy as np
import pyarrow as pa

from stepledger.streaming.histories import StatefulAggregator, latest_days, revised_days


def test_pack_peak_memory_does_not_grow_with_partition_size():
    record_dtype = np.dtype(
        [(name, "<i8") for name in ("id", "day", "arrival", "record_id")]
    )

    def generate_batches(num_rows):
        for start in range(0, num_rows, 10_000):
            indices = np.arange(start, start + 10_000)
            yield pa.record_batch(
                [indices % 500, indices // 500, indices, indices],
                names=record_dtype.names,
            )

    def measure_peak_bytes(num_rows):
        row_count = record_id_sum = 0
        tracemalloc.start()
        for packed_batch in StatefulAggregator(
            record_dtype, latest_days, revised_days
        ).pack(generate_batches(num_rows)):
            for person_id, history in zip(packed_batch["id"], packed_batch["history"]):
                rows = np.frombuffer(history.as_py(), record_dtype)
                assert (rows["id"] == person_id.as_py()).all()
                row_count = row_count + len(rows)
                record_id_sum = record_id_sum + rows["record_id"].sum()
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert (row_count, record_id_sum) == (num_rows, num_rows * (num_rows - 1) // 2)
        return peak_bytes

    assert measure_peak_bytes(1_200_000) < 1.2 * measure_peak_bytes(300_000)
