"""Test that workers receive size-limited batches and release caches the current task cannot use."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from stepledger.llm import bpe, corpus_counts, repeat_filter, text_blocks
from stepledger.llm.byte_bpe import codec_of, read_tokenizer_definition
from stepledger.llm.workers import MAX_BATCH_BYTES
from tests.llm.corpora import create_documents_df, generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("work", ["packing", "counting", "fingerprinting"])
def test_unrelated_tasks_clear_tokenizer_cache(work):
    text_batch = pa.record_batch(
        {"doc_id": [1], "text": ["a b"], "kind": [0], "partition": [0]}
    )
    block_batch = next(text_blocks._pack_blocks(1, [text_batch])).append_column(
        "block", pa.array([0])
    )
    tasks = {
        "packing": text_blocks._pack_blocks(1, [text_batch]),
        "counting": corpus_counts._emit_count_requests(
            lambda block: [], 1, [block_batch]
        ),
        "fingerprinting": repeat_filter._emit_fingerprints(
            repeat_filter._FingerprintSpace(1, 1_024),
            lambda batch: np.array([7]),
            [text_batch],
        ),
    }
    definition = read_tokenizer_definition()
    assert codec_of(definition) is codec_of(definition)
    list(tasks[work])
    assert codec_of.cache_info().currsize == 0


@pytest.mark.parametrize("operator", [text_blocks.pack_blocks, bpe.encode])
def test_large_partition_is_split_into_bounded_batches(spark, operator):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes], "rows": [len(batch)]})

    session = spark.newSession()
    operator(create_documents_df(session, [(1, "a b")]))
    texts_df = session.range(0, 2_000, 1, 1).select(
        repeat(lit("word "), 1_000).alias("text")
    )
    batch_stats = texts_df.mapInArrow(
        measure_batch_sizes, "size long, rows long"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2_000
    assert max(batch.size for batch in batch_stats) < 1.1 * MAX_BATCH_BYTES


def test_chunking_peak_memory_is_small_multiple_of_batch_size():
    batch = pa.record_batch(
        {"text": [generate_text(1, 400)] * 1_000, "partition": [0] * 1_000}
    )
    tasks = bpe._ChunkTasks(read_tokenizer_definition(), 512)
    (single_row_counts,) = tasks.count([batch[:1]])
    tracemalloc.start()
    try:
        (batch_counts,) = tasks.count([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batch_counts["fingerprint"] == single_row_counts["fingerprint"]
    assert batch_counts["uses"].to_pylist() == [
        1_000 * count for count in single_row_counts["uses"].to_pylist()
    ]
    assert peak_bytes < 5 * batch.nbytes


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "5m")
    text_blocks.pack_blocks(create_documents_df(session, [(1, "a b")]))
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "5m"
