"""Tests that chunked BPE encoding produces the same token IDs as the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm import bpe, byte_bpe
from stepledger.llm.byte_bpe import codec_of, read_tokenizer_definition
from stepledger.llm.chunks import chunk_texts, repair_chunk_boundaries
from stepledger.llm.ragged import Ragged
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
]
FRAGMENTS += [
    "'s",
    "'",
    "'ll",
    "the",
    "ing",
    "a",
    "12",
    ".",
    ",",
    "...",
    "é",
    "漢",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=120).map(
    "".join
)


@pytest.fixture(scope="module")
def codec():
    return codec_of(read_tokenizer_definition())


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=4),
    mean_bytes=st.sampled_from([1, 3, 16]),
)
def test_repaired_chunks_match_full_text_encoding(codec, tokenizer, texts, mean_bytes):
    texts = [f"{'opening words ' * 3}{text}" for text in texts] + texts
    full_texts = Ragged.of(pa.array(texts))
    chunks = chunk_texts(full_texts, mean_bytes)
    ids = repair_chunk_boundaries(
        codec, full_texts, chunks.offsets, codec.encode(chunks).values
    )
    assert [row.tolist() for row in ids] == [
        tokenizer.encode(text).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_cache_collisions_and_overflow_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(byte_bpe, "_CACHE_UNITS", 100)
    monkeypatch.setattr(byte_bpe, "_CACHE_BYTES", 600)
    small_cache_codec = byte_bpe.ByteBpe(read_tokenizer_definition())
    for text in [
        *(generate_text(seed, 7 * seed) for seed in range(30)),
        "x" * 700,
        generate_text(1, 20),
    ]:
        assert (
            small_cache_codec.encode(Ragged.of(pa.array([text])))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_chunk_boundaries_are_stable_when_text_is_shifted():
    passage = generate_text(1, 2_000)
    original_chunks, shifted_chunks = (
        set(chunk_texts(Ragged.of(pa.array([text])), 128).binary().to_pylist())
        for text in (passage, f"{generate_text(2, 33)} {passage}")
    )
    assert len(original_chunks) > 50 and len(original_chunks - shifted_chunks) <= 2


def test_encode_matches_tokenizer_and_round_trips(documents, rows, tokenizer):
    encoded_df = bpe.encode(documents, chunk_bytes=64, round_trip=True)
    expected = [
        (doc_id, tokenizer.encode(text).ids, text)
        for doc_id, text in normalize_rows(rows)
    ]
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "ids", "decoded", "n_tokens"
    ) == sorted((*row, len(row[1])) for row in expected)


def test_only_shared_chunks_are_reused(spark):
    passage = generate_text(1, 3_000)
    rows = [(n, f"{generate_text(10 + n, 50)} {passage}") for n in range(5)] + [
        (9, generate_text(9, 3_000))
    ]
    reused_bytes = dict(
        collect_sorted_tuples(
            bpe.encode(create_documents_df(spark, rows)), "doc_id", "reused_bytes"
        )
    )
    assert reused_bytes.pop(9) == 0
    assert min(reused_bytes.values()) > 0.8 * len(passage.encode())


def test_decode_handles_truncated_unknown_and_null_ids(spark, tokenizer):
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    id_lists = [
        truncated_ids,
        [50_256, 15_496],
        [15_496, 60_000],
        [],
        None,
        [None, 15_496],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    non_null_ids = [
        [token for token in ids or [] if token is not None] for ids in id_lists
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_ids
    ]
    assert collect_sorted_tuples(bpe.decode(encoded_df.coalesce(1))) == list(
        enumerate(expected)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
