"""Per-person streaming state, with functions to reduce it and detect changes.

A history is a NumPy record array. Reducing it gives the same result whether rows are processed
together or incrementally, so one function handles both pre-shuffle aggregation and state merges.

This module is shipped to the executors with each job, so it imports nothing from the package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

NO_DAY = -(1 << 62)

# Limits memory use: a task holds several copies of the buffered rows while sorting them.
_ROWS_PER_FLUSH = 1 << 17


@dataclass(frozen=True)
class StatefulAggregator:
    """The partial aggregation and state update stages of a stream with one history per ``id``."""

    fields: np.dtype
    condense: Callable[[np.ndarray], np.ndarray]
    changes: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce each chunk of a partition to one serialized history per ID."""
        buffered_arrays, row_count = [], 0
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            buffered_arrays.append(np.asarray(np.rec.fromarrays(columns, self.fields)))
            row_count += len(batch)
            if row_count >= _ROWS_PER_FLUSH:
                yield self._by_id(buffered_arrays)
                buffered_arrays, row_count = [], 0
        if buffered_arrays:
            yield self._by_id(buffered_arrays)

    def update(
        self, _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge one ID's serialized histories into its state and yield the changed rows.

        A worker buffers state updates until it has enough output rows to send with them. An ID with
        no changes therefore emits one placeholder row with ``is_change`` set to false.
        """
        before = after = np.frombuffer(
            state.get[0] if state.exists else b"", self.fields
        )
        for pdf in pdf_iter:
            incoming_rows = np.frombuffer(b"".join(pdf["history"]), self.fields)
            after = self.condense(np.concatenate([after, incoming_rows]))
        state.update((after.tobytes(),))
        changes = self.changes(before, after)
        if not (is_change := len(changes["id"]) > 0):
            changes = {
                name: np.zeros(1, column.dtype) for name, column in changes.items()
            }
        yield pd.DataFrame(changes | {"is_change": is_change})

    def _by_id(self, held: list[np.ndarray]) -> pa.RecordBatch:
        rows = self.condense(np.concatenate(held))
        group_starts = np.flatnonzero(_is_group_start(rows["id"]))
        offsets = (np.append(group_starts, len(rows)) * rows.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
        histories = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
        return pa.record_batch({"id": rows["id"][group_starts], "history": histories})


def latest_days(rows: np.ndarray) -> np.ndarray:
    """Return the latest row by arrival time for each ``id`` and ``day``, sorted by those keys."""
    rows = rows[
        np.lexsort([rows[name] for name in ("record_id", "arrival", "day", "id")])
    ]
    return rows[np.roll(_is_group_start(rows["id"], rows["day"]), -1)]


def revised_days(
    totals: tuple[str, ...], before: np.ndarray, after: np.ndarray
) -> dict:
    """Return new or updated days and their successors, with the previous recorded day's totals."""
    is_new = ~np.isin(after["record_id"], before["record_id"])
    affected_indices = np.flatnonzero(is_new | np.append(False, is_new[:-1]))
    current_values = {
        name: after[name][affected_indices] for name in ("id", "day", *totals)
    }
    return current_values | {
        f"previous_{name}": np.append(np.nan, after[name])[affected_indices]
        for name in totals
    }


def joined_spans(gap: int, rows: np.ndarray) -> np.ndarray:
    """Merge each ID's intervals at most ``gap`` apart, keeping one row per interval and ``day``."""
    sorted_by_start = rows[np.lexsort([rows["first"], rows["id"]])]
    sorted_ends = rows["last"][np.lexsort([rows["last"], rows["id"]])]
    # With starts and ends sorted independently, any gap lies between one end and the next start.
    is_interval_start = _is_group_start(sorted_by_start["id"]) | (
        sorted_by_start["first"] - np.roll(sorted_ends, 1) > gap
    )
    interval_ids = np.cumsum(is_interval_start) - 1
    sorted_by_start["first"] = sorted_by_start["first"][is_interval_start][interval_ids]
    sorted_by_start["last"] = sorted_ends[np.roll(is_interval_start, -1)][interval_ids]

    sorted_by_day = sorted_by_start[np.lexsort([sorted_by_start["day"], interval_ids])]
    group_starts = np.flatnonzero(_is_group_start(interval_ids, sorted_by_day["day"]))
    merged = sorted_by_day[group_starts]
    merged["records"] = np.add.reduceat(sorted_by_day["records"], group_starts)
    return merged


def changed_sessions(before: np.ndarray, after: np.ndarray) -> dict:
    """Return sessions that were added, updated or removed by a merge, with record and day counts."""

    def summarize_sessions(rows: np.ndarray) -> dict[int, tuple]:
        group_starts = np.flatnonzero(_is_group_start(rows["first"]))
        record_counts = np.add.reduceat(rows["records"], group_starts)
        day_counts = np.add.reduceat(rows["day"] != NO_DAY, group_starts)
        return _index_by_key(
            rows["first"][group_starts],
            rows["last"][group_starts],
            record_counts,
            day_counts,
        )

    return _build_changelog(
        ("first", "last", "records", "days"), summarize_sessions, before, after
    )


def changed_pauses(before: np.ndarray, after: np.ndarray) -> dict:
    """Return changed inactivity gaps, pairing each interval's end with the next interval's start.

    The last interval has no successor, so its end is paired with itself.
    """

    def compute_gaps(rows: np.ndarray) -> dict[int, tuple]:
        return _index_by_key(
            rows["last"], np.append(rows["first"][1:], rows["last"][-1:])
        )

    return _build_changelog(("last", "next"), compute_gaps, before, after)


def _build_changelog(
    names: tuple[str, ...],
    summarize_fn: Callable,
    before: np.ndarray,
    after: np.ndarray,
) -> dict:
    old_by_key = summarize_fn(before)
    new_by_key = summarize_fn(after)
    changes = [
        (key, *row, 0) for key, row in new_by_key.items() if old_by_key.get(key) != row
    ]
    changes += [
        (key, *row, 1) for key, row in old_by_key.items() if key not in new_by_key
    ]
    *columns, delete_flags = np.array(changes, np.int64).reshape(-1, len(names) + 1).T
    ids = np.full(len(delete_flags), after["id"][0])
    return {
        "id": ids,
        **dict(zip(names, columns, strict=True)),
        "is_gone": delete_flags == 1,
    }


def _index_by_key(keys: np.ndarray, *columns: np.ndarray) -> dict[int, tuple]:
    rows = zip(*(column.tolist() for column in columns), strict=True)
    return dict(zip(keys.tolist(), rows, strict=True))


def _is_group_start(*keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start
