"""Test that token files store all token IDs in order and are readable via Spark or a memory map."""

from itertools import accumulate

import numpy as np
import pytest

from stepledger.errors import StorageError
from stepledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)


def test_round_trip(spark, documents, rows, tokenizer, tmp_path):
    write_token_files(documents, str(tmp_path))
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text).ids, 0])
        for doc_id, text in sorted(normalize_rows(rows))
    ]
    start_offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded_docs, start_offsets)
    ]
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(("end_id", "id_type"), [(50_256, "<u2"), (70_000, "<u4")])
def test_part_files_form_contiguous_token_stream(
    spark, tokenizer, tmp_path, end_id, id_type
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200, 0, -1)
    ]
    manifest = write_token_files(
        create_documents_df(spark, rows), str(tmp_path), end_id=end_id, parts=5
    )
    # Simulate an orphaned file from a lost task attempt.
    (tmp_path / "tokens-1-lost.bin").write_bytes(b"\x01\x02\x03")

    token_stream, start_offsets = [], {}
    for part in manifest.orderBy("part").collect():
        assert part.base == len(token_stream)
        offsets = np.memmap(tmp_path / f"{part.name}.idx", "<u8", "r")
        doc_ids = np.memmap(tmp_path / f"{part.name}.doc", "<i8", "r")
        start_offsets |= dict(
            zip(doc_ids.tolist(), (offsets[:-1] + part.base).tolist())
        )
        token_stream += np.memmap(tmp_path / f"{part.name}.bin", id_type, "r").tolist()
    assert manifest.count() == 5
    assert token_stream == [
        token_id
        for _, text in sorted(rows)
        for token_id in [*tokenizer.encode(text).ids, end_id]
    ]
    assert (
        dict(
            collect_sorted_tuples(
                read_token_files(spark, str(tmp_path)), "doc_id", "start"
            )
        )
        == start_offsets
    )


def test_rejects_overwrite_and_truncated_file(spark, tmp_path):
    documents = create_documents_df(spark, [(1, "some words")])
    write_token_files(documents, str(tmp_path))
    with pytest.raises(StorageError):
        write_token_files(documents, str(tmp_path))
    next(tmp_path.glob("*.bin")).write_bytes(b"\x00\x00")
    with pytest.raises(Exception, match="sizes in the manifest"):
        read_token_files(spark, str(tmp_path)).collect()
