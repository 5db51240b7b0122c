"""Content-defined text chunking, and token repair at chunk boundaries."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from stepledger.llm.byte_bpe import ByteBpe, pretoken_boundaries
from stepledger.llm.ragged import Ragged, find_sorted_indices
from stepledger.llm.word_hashes import mix64

# The gear hash at each position depends on this many preceding bytes.
_WINDOW = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_texts(texts: Ragged, mean_bytes: int) -> Ragged:
    """Split texts where a rolling hash is small, so identical passages get the same boundaries."""
    rolling_hash = _GEAR_TABLE.take(texts.values)
    for step in (1, 2, 4, 8, 16):
        rolling_hash[step:] += rolling_hash[:-step] << np.uint32(step)
    cuts = 1 + np.flatnonzero(
        rolling_hash[:-1] <= np.iinfo(np.uint32).max // mean_bytes
    )
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cuts, "right") - 1]
    is_char_boundary = texts.values[cuts] & 0xC0 != 0x80
    cuts = cuts[is_char_boundary & (cuts - text_starts >= _WINDOW)]
    has_min_gap = np.diff(cuts, prepend=-_WINDOW) >= min(_WINDOW, mean_bytes // 4)
    return Ragged(texts.values, np.union1d(cuts[has_min_gap], texts.offsets))


def hash_chunks(chunks: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each chunk."""
    return np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks)).view(
        np.int64
    )


def repair_chunk_boundaries(
    codec: ByteBpe, texts: Ragged, cuts: np.ndarray, token_ids: np.ndarray
) -> Ragged:
    """Return the token ids of each full text, given the ids of its independently encoded chunks.

    A window around each chunk boundary is re-encoded, and widened until both ends exactly match
    the input tokens or reach the end of the text. Windows end only at pretoken boundaries, which
    no token can cross, so the input tokens outside them are already correct.
    """
    bounds = pretoken_boundaries(texts)
    token_starts = codec.byte_offsets(token_ids)
    unaligned_cuts = cuts[find_sorted_indices(bounds, cuts) < 0]
    next_bound = np.searchsorted(bounds, unaligned_cuts)
    next_text = np.searchsorted(texts.offsets, unaligned_cuts)
    text_start = texts.offsets[next_text - 1]
    text_end = texts.offsets[next_text]
    radius = np.ones(len(unaligned_cuts), np.int64)
    while len(unaligned_cuts):
        starts = np.maximum(
            bounds.take(next_bound - 1 - radius, mode="clip"), text_start
        )
        ends = np.minimum(bounds.take(next_bound + radius, mode="clip"), text_end)
        starts, ends, window_indices = _merge_overlaps(starts, ends)
        patches = codec.encode(Ragged.slices(texts.values, starts, ends))
        start_idx = np.searchsorted(token_starts, starts)
        end_idx = np.searchsorted(token_starts, ends)
        first_ids = patches.values[patches.offsets[:-1]]
        last_ids = patches.values[patches.offsets[1:] - 1]
        start_matches = (token_starts[start_idx] == starts) & (
            first_ids == token_ids[start_idx]
        )
        end_matches = (token_starts[end_idx] == ends) & (
            last_ids == token_ids[end_idx - 1]
        )
        converged = (start_matches | np.isin(starts, texts.offsets)) & (
            end_matches | np.isin(ends, texts.offsets)
        )
        if converged.all():
            token_ids = _splice(token_ids, start_idx, end_idx, patches)
            break
        radius[~converged[window_indices]] *= 2
    return Ragged(
        token_ids, np.searchsorted(codec.byte_offsets(token_ids), texts.offsets)
    )


def _merge_overlaps(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping windows, returning their bounds and each input's merged window index."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    is_first = np.append(True, is_disjoint)
    is_last = np.append(is_disjoint, True)
    return starts[is_first], ends[is_last], np.cumsum(is_first) - 1


def _splice(
    token_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, patches: Ragged
) -> np.ndarray:
    """Return the token ids with each ``[start, end)`` range replaced by its patch."""
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(token_ids)]]
    )
    segments = Ragged(token_ids, offsets)
    order = np.arange(len(segments))
    order[1::2] = len(segments) + np.arange(len(patches))
    return segments.followed_by(patches).take(order).values
