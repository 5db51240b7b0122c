"""Exact Jaccard similarity search within one task, with index-level and answer-level skipping.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
A set is represented by its size and its tokens in a global order, rarest first. Tokens that occur
in only one set of the corpus would sort first, and are omitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from stepledger.llm.ragged import Ragged, ranges, run_bounds, prefix_sums


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity ``part / whole`` and the filter bounds derived from it."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(ratio.numerator, ratio.denominator)

    def least_size(self, size):
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-self.part * size // self.whole)

    def least_overlap(self, size, other_size):
        """Return the minimum number of tokens that sets of these sizes must share."""
        return -(-self.part * (size + other_size) // (self.part + self.whole))

    def largest_size(self, size, overlap):
        """Return the maximum size of a matching set that shares at most ``overlap`` tokens."""
        return overlap * (self.part + self.whole) // self.part - size

    def prefix_length(self, size, n_tokens):
        """Return the length of the prefix that must share a token with every matching set."""
        return np.maximum(n_tokens - self.least_size(np.maximum(size, 1)) + 1, 0)


class SetIndex:
    """An inverted index for set similarity search. Tokens are integers below ``vocab_size``."""

    def __init__(
        self,
        sets: Ragged,
        sizes: np.ndarray,
        vocab_size: int,
        threshold: JaccardThreshold,
    ):
        self._sets = sets
        self._sizes = sizes
        self._threshold = threshold
        self._marks = np.zeros(vocab_size, bool)
        self._base: _CachedProbe | None = None

        # Each posting list has one block per set size, sorted by the token's position in the set.
        lengths = threshold.prefix_length(sizes, sets.sizes)
        prefix_indices = ranges(sets.offsets[:-1], sets.offsets[:-1] + lengths)
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        position = sizes[set_ids] - (sets.offsets[1:][set_ids] - prefix_indices)
        self._stride = int(sizes.max()) + 2
        block_key = sets.values[prefix_indices] * self._stride + sizes[set_ids]
        order = np.lexsort((position, block_key))
        self._entries = Ragged(set_ids[order], run_bounds(block_key[order]))
        self._block_keys = block_key[order][self._entries.offsets[:-1]]
        self._entry_keys = (
            self._entries.row_of_values() * self._stride + position[order]
        )

    def similar(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of the sets whose similarity to the probe meets the threshold.

        A probe that is close to the last one looked up in the index reuses its cached overlaps,
        so similar probes should be queried consecutively.
        """
        if (cached := self._base) is not None:
            added = self._minus(tokens, cached.tokens)
            removed = self._minus(cached.tokens, tokens)
            if 2 * (len(added) + len(removed)) <= len(tokens):
                overlaps = self._derive(added, removed)
                return np.flatnonzero(
                    overlaps >= self._threshold.least_overlap(size, self._sizes)
                )
        candidates = self._candidates(tokens, size)
        overlaps = self._overlaps(tokens, candidates)
        self._base = _CachedProbe(tokens, candidates, overlaps)
        return candidates[
            overlaps >= self._threshold.least_overlap(size, self._sizes[candidates])
        ]

    def _candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Find candidates in the leading entries of size-compatible blocks (index-level skipping).

        Once a token occurs too late in a set to allow the required overlap, the same holds for
        all later entries in the block.
        """
        threshold, stride = self._threshold, self._stride
        prefix = tokens[: threshold.prefix_length(size, len(tokens))] * stride
        max_sizes = threshold.largest_size(size, len(tokens) - np.arange(len(prefix)))
        start = self._block_keys.searchsorted(
            prefix + min(threshold.least_size(size), stride - 1)
        )
        end = self._block_keys.searchsorted(
            prefix + np.minimum(max_sizes, stride - 1), "right"
        )
        blocks = ranges(start, np.maximum(start, end))
        sizes = self._block_keys[blocks] % stride
        max_positions = sizes - threshold.least_overlap(size, sizes)
        stops = self._entry_keys.searchsorted(blocks * stride + max_positions, "right")
        entries = self._entries.values[ranges(self._entries.offsets[blocks], stops)]
        return np.flatnonzero(np.bincount(entries))

    def _derive(self, added: np.ndarray, removed: np.ndarray) -> np.ndarray:
        """Adjust the cached overlaps for added and removed tokens (answer-level skipping)."""
        cached = self._base
        if len(cached.members) < len(self._sets):
            # The new probe may match sets that were pruned for the cached probe.
            all_ids = np.arange(len(self._sets))
            self._base = cached = _CachedProbe(
                cached.tokens, all_ids, self._holders(cached.tokens)
            )
        return cached.overlaps + self._holders(added) - self._holders(removed)

    def _overlaps(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        offsets = self._sets.offsets
        candidate_sets = Ragged.slices(
            self._sets.values, offsets[set_ids], offsets[set_ids + 1]
        )
        return Ragged(
            self._among(candidate_sets.values, tokens), candidate_sets.offsets
        ).sums()

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        postings = self._postings
        set_ids = postings.values[
            ranges(postings.offsets[tokens], postings.offsets[tokens + 1])
        ]
        return np.bincount(set_ids, minlength=len(self._sets))

    def _minus(self, tokens: np.ndarray, others: np.ndarray) -> np.ndarray:
        return tokens[~self._among(tokens, others)]

    def _among(self, tokens: np.ndarray, others: np.ndarray) -> np.ndarray:
        self._marks[others] = True
        mask = self._marks[tokens]
        self._marks[others] = False
        return mask

    @cached_property
    def _postings(self) -> Ragged:
        set_ids = self._sets.row_of_values()[np.argsort(self._sets.values)]
        lengths = np.bincount(self._sets.values, minlength=len(self._marks))
        return Ragged(set_ids, prefix_sums(lengths))


@dataclass(frozen=True)
class _CachedProbe:
    """A previous probe and its overlap counts with a subset of the indexed sets."""

    tokens: np.ndarray
    members: np.ndarray
    overlaps: np.ndarray
