"""Byte-level BPE tokenization of text batches within a Spark task.

The tokenizer never merges across word boundaries, so texts are split there into *pre-tokens*. The
``tokenizers`` library encodes only the pre-tokens missing from the worker's cache.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import batched, chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stepledger.llm.ragged import Ragged, prefix_sums
from stepledger.llm.word_hashes import is_space, span_hashes
from stepledger.llm.workers import worker_cache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_SLOTS = 1 << 23
_CACHE_UNITS = 1 << 21
_CACHE_BYTES = 24 << 20
_UNITS_PER_CALL = 4_096


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Raises ValueError if splitting text at word boundaries could change the tokenizer's output.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    spans_words = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or spans_words
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{file} is no plain byte-level BPE tokenizer")
    return definition


def ids_type(packed: bool) -> str:
    """Return the Spark type of the column built by ``ids_column``."""
    return "binary" if packed else "array<int>"


def ids_column(ids: Ragged, packed: bool) -> pa.Array:
    """Convert token IDs to an Arrow column of lists or packed little-endian uint32 bytes."""
    ids_int32 = Ragged(ids.values.astype("<i4"), ids.offsets)
    return ids_int32.binary() if packed else ids_int32.lists()


@worker_cache
def codec_of(definition: str) -> ByteBpe:
    """Return this worker's codec, cached across tasks."""
    return ByteBpe(definition)


class ByteBpe:
    """Codec that matches ``tokenizers`` without special token insertion, truncation or padding."""

    def __init__(self, definition: str):
        # Default to single-threaded tokenization, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = _token_bytes(self._tokenizer)
        self.id_type = np.dtype(
            np.uint16 if len(self._tokens) <= 1 << 16 else np.uint32
        )
        self._known = _PretokenCache(self.id_type)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text to token IDs."""
        boundaries = pretoken_boundaries(texts)
        pretokens = Ragged(texts.values, boundaries).binary().dictionary_encode()
        ids = self._known.ids_of(Ragged.of(pretokens.dictionary), self._encode_units)
        return ids.take(pretokens.indices).joined(
            np.searchsorted(boundaries, texts.offsets)
        )

    def spell(self, ids: Ragged) -> Ragged:
        """Decode each row of token IDs to raw bytes."""
        return self._tokens.take(ids.values).joined(ids.offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token IDs to text, including special tokens.

        Unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        in_vocab = (ids.values >= 0) & (ids.values < len(self._tokens))
        if not in_vocab.all():
            ids = Ragged(ids.values[in_vocab], prefix_sums(in_vocab)[ids.offsets])
        decoded_bytes = self.spell(ids).binary()
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [row.decode(errors="replace") for row in decoded_bytes.to_pylist()]
            )

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset in the decoded text, plus the final end offset."""
        return prefix_sums(self._tokens.sizes.take(ids))

    def _encode_units(self, pretokens: Ragged) -> Ragged:
        rows = []
        for texts in batched(
            np.asarray(pretokens.binary().cast(pa.string())), _UNITS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            rows += [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, rows), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(rows), self.id_type), prefix_sums(sizes)
        )


class _PretokenCache:
    """Cache of token IDs by pre-token, backed by fixed-size arrays and cleared when full."""

    def __init__(self, id_type: np.dtype):
        self._entry_at = np.zeros(_CACHE_SLOTS, np.int32)
        self._units, self._ids = (
            Ragged(np.empty(_CACHE_BYTES, dtype), np.zeros(_CACHE_UNITS + 2, np.int32))
            for dtype in (np.uint8, id_type)
        )
        # Entry 0 is the empty pre-token, which unused slots point to.
        self._entries = 1

    def ids_of(self, pretokens: Ragged, encode: Callable[[Ragged], Ragged]) -> Ragged:
        """Return the IDs of distinct pre-tokens, verifying each hash lookup by comparing bytes."""
        slots = (
            span_hashes(pretokens.values, pretokens.offsets[:-1], pretokens.offsets[1:])
            % _CACHE_SLOTS
        )
        entries = self._entry_at[slots]
        is_hit = np.asarray(
            pc.equal(self._stored(self._units, entries).binary(), pretokens.binary())
        )
        misses = np.flatnonzero(~is_hit)
        new_ids = encode(new_pretokens := pretokens.take(misses))
        ids = self._stored(self._ids, entries).followed_by(new_ids)
        self._remember(slots[misses], new_pretokens, new_ids)
        return ids.take(
            np.where(
                is_hit,
                np.arange(len(pretokens)),
                len(pretokens) + np.cumsum(~is_hit) - 1,
            )
        )

    def _remember(self, slots: np.ndarray, pretokens: Ragged, ids: Ragged) -> None:
        required_bytes = int(self._units.offsets[self._entries]) + len(pretokens.values)
        if (
            self._entries + len(pretokens) > _CACHE_UNITS
            or required_bytes > _CACHE_BYTES
        ):
            self._entry_at[:], self._entries = 0, 1
            return
        first_entry, self._entries = self._entries, self._entries + len(pretokens)
        self._entry_at[slots] = np.arange(first_entry, self._entries)
        for store, rows in ((self._units, pretokens), (self._ids, ids)):
            start = store.offsets[first_entry]
            store.values[start : start + len(rows.values)] = rows.values
            store.offsets[first_entry : self._entries + 1] = start + rows.offsets

    @staticmethod
    def _stored(store: Ragged, entries: np.ndarray) -> Ragged:
        return Ragged.slices(
            store.values, store.offsets[entries], store.offsets[entries + 1]
        )


def pretoken_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where the texts can be split without changing any token.

    Splits occur at text boundaries, at whitespace following a non-whitespace character, and at a
    period or comma following an ASCII letter.
    """
    data = texts.values
    is_whitespace = is_space(data)
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    may_end_space = is_whitespace.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] - np.uint8(0xE1)) < 3
    is_letter = ((data | 32) - np.uint8(ord("a"))) < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> Ragged:
    """Return the raw bytes of each token.

    The vocabulary maps printable non-space bytes to themselves and the rest to U+0100 and up.
    """
    code_points = count(256)
    is_printable = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    byte_decoder = {
        byte if is_printable[byte] else next(code_points): byte for byte in range(256)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab()
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_added = token_id in added_tokens
        tokens[token_id] = (
            token.encode()
            if is_added
            else token.translate(byte_decoder).encode("latin-1")
        )
    return Ragged.of(pa.array(tokens, pa.binary()))
