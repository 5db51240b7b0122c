"""Relative Lempel-Ziv parsing of word sequences against reference blocks, within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stepledger.llm.ragged import Ragged
from stepledger.llm.word_hashes import Words, window_hashes


class Factor(NamedTuple):
    """A match of ``length`` words at offsets ``start`` and ``source``, counted across blocks."""

    start: int
    length: int
    source: int


class ReferenceBlocks:
    """Text blocks in ascending ``doc_id`` order, indexed by hashes of ``width``-word windows."""

    def __init__(self, texts: Ragged, doc_ids: np.ndarray, width: int):
        self.words = Words.of(texts)
        self._doc_ids = doc_ids
        self._width = width
        self.block_of_word = np.repeat(
            np.arange(len(texts)), np.diff(self.words.offsets)
        )
        self._starts = self.words.window_starts(width).values
        hashes = window_hashes(self.words.hashes(), width)[self._starts]
        self.seeds, first_indices, self._seed = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        #: Word offset of the first occurrence of each distinct window hash in ``seeds``.
        self.earliest = self._starts[first_indices]

    def factors(self, target_mask: np.ndarray) -> Iterator[Factor]:
        """Parse the blocks in ``target_mask`` against all blocks with a smaller ``doc_id``.

        Parsing is greedy: the index provides a candidate source, and the factor is extended while
        the actual words match. Words that do not start a match of at least one window are literals.
        A repeat may start inside a factor and extend past it, so after each factor the parser
        backtracks to check the windows that cross the boundary.
        """
        sources = self.earliest[self._seed]
        block_ids = self.block_of_word[self._starts]
        has_earlier_source = (
            self._doc_ids[self.block_of_word[sources]] < self._doc_ids[block_ids]
        )
        is_candidate = target_mask[block_ids] & has_earlier_source
        starts = self._starts[is_candidate]
        sources = sources[is_candidate]
        symbols = self._symbols()
        block_end = self.words.offsets[1:][self.block_of_word]
        seed_index = 0
        while seed_index < len(starts):
            start = int(starts[seed_index])
            source = int(sources[seed_index])
            max_length = int(min(block_end[start] - start, block_end[source] - source))
            mismatches = (
                symbols[start : start + max_length]
                != symbols[source : source + max_length]
            )
            length = (
                first_mismatch
                if mismatches[first_mismatch := int(mismatches.argmax())]
                else max_length
            )
            if length < self._width:
                seed_index += 1
                continue
            yield Factor(start, length, source)
            seed_index = starts.searchsorted(start + length - self._width + 1)

    def _symbols(self) -> np.ndarray:
        """Dictionary-encode the words, so ids are equal if and only if the bytes are equal."""
        words = Ragged.slices(self.words.data, self.words.starts, self.words.ends)
        return words.binary().dictionary_encode().indices.to_numpy()
