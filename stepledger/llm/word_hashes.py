"""Finding and hashing the words of a batch of UTF-8 texts inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from stepledger.llm.ragged import Ragged, ranges, prefix_sums

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: one to one, and each bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, taken eight bytes at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    sizes = ends - starts
    head = eights[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(sizes.astype(np.uint64) * _MULTIPLIER ^ head)
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        left = sizes[longer] - done
        part = eights[starts[longer] + done] & _LOW_BYTE_MASKS.take(left, mode="clip")
        hashes[longer] = mix64(hashes[longer] ^ part)
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def sequence_hashes(*items: np.ndarray) -> np.ndarray:
    """The hash of each sequence, given the hashes of its first, second, ... item."""
    combined = items[0].copy()
    for item in items[1:]:
        combined *= _MULTIPLIER
        combined += item
    return mix64(combined)


def shifted_views(values: np.ndarray, width: int) -> list[np.ndarray]:
    """The first, second, ... item of every window of ``width`` consecutive values."""
    count = max(len(values) - width + 1, 0)
    return [values[shift : shift + count] for shift in range(width)]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` items from each position on."""
    return sequence_hashes(*shifted_views(hashes, width))


def ascii_lower(texts: Ragged) -> Ragged:
    """The texts with A to Z in lower case."""
    upper = (texts.values - np.uint8(ord("A"))) < 26
    return Ragged(texts.values + upper * np.uint8(32), texts.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Words:
        inside = np.pad(~is_space(texts.values), 1)
        before, after = inside[:-1], inside[1:]
        border = before != after
        border[texts.offsets] = True
        starts = np.flatnonzero(border & after)
        ends = np.flatnonzero(border & before)
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> Ragged:
        """For each text, the words at which ``width`` consecutive words of that text begin."""
        firsts = self.offsets[:-1]
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return Ragged(ranges(firsts, firsts + counts), prefix_sums(counts))
