"""Read and write token ids as flat binary files that a training data loader can memory-map.

Each ``doc_id`` range is written as one *part*, made up of three little-endian files:

- ``<name>.bin``: the documents' concatenated token ids, as unsigned 16-bit or 32-bit integers;
- ``<name>.idx``: unsigned 64-bit token offsets of each document and of the end of the part;
- ``<name>.doc``: each document's ``doc_id`` as a signed 64-bit integer.

The Parquet table ``manifest`` lists the parts in order, each with its ``base``: the token count of
all preceding parts. It is written last and references only files from task attempts that Spark
accepted, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stepledger.errors import StorageError
from stepledger.llm.byte_bpe import (
    codec_of,
    ids_column,
    ids_type,
    read_tokenizer_definition,
)
from stepledger.llm.ragged import Ragged
from stepledger.llm.text import select_texts
from stepledger.llm.workers import Batches, batch_ranges, split_batches, ship_library
from stepledger.sources.tree_tasks import open_root
from stepledger.storage.location import Location

_IDS_PER_READ = 1 << 20
_PART_SCHEMA = "name string, id_bytes long, n_documents long, n_tokens long"
_SUFFIXES = ("bin", "idx", "doc")


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    parts: int | None = None,
) -> DataFrame:
    """Write each text's token ids and ``end_id`` by ascending ``doc_id``, and return the manifest.

    Null or empty text produces only ``end_id``. Rows with the same ``doc_id`` are all written,
    sorted by text. Empty input produces an empty manifest. Raises ``StorageError`` if the directory
    already has a manifest. If ``parts`` is not set, Spark sizes the partitions as for any shuffle.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id")
    spark = documents.sparkSession
    root = Location(spark, output_dir)
    manifest = root / "manifest"
    if manifest.exists():
        raise StorageError(f"{root.uri} already holds token files")
    ship_library(spark)
    partition_args = [parts, "doc_id"] if parts else ["doc_id"]
    parts_df = (
        select_texts(documents)
        .repartitionByRange(*partition_args)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(
                _write_part, root.uri, read_tokenizer_definition(tokenizer_path), end_id
            ),
            _PART_SCHEMA,
        )
        .withColumn("part", spark_partition_id())
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    parts_df.withColumn("base", running_total - col("n_tokens")).write.parquet(
        manifest.uri
    )
    return spark.read.parquet(manifest.uri)


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are an array, or little-endian unsigned 32-bit integers if ``packed`` is set. Files are
    memory-mapped where the file system supports it; otherwise range reads are used.
    """
    ship_library(spark)
    root = Location(spark, input_dir)
    parts_df = spark.read.parquet((root / "manifest").uri)
    return parts_df.repartition(max(parts_df.count(), 1)).mapInArrow(
        partial(_read_parts, root.uri, packed),
        f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}",
    )


def _write_part(root: str, definition: str, end_id: int, batches: Batches) -> Batches:
    batch_iter = split_batches(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    codec = codec_of(definition)
    id_type = np.promote_types(codec.id_type, np.min_scalar_type(end_id)).newbyteorder(
        "<"
    )
    filesystem, base = open_root(root)
    filesystem.create_dir(base)
    name = f"tokens-{first_batch['doc_id'][0]}-{uuid.uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, documents_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{base}/{name}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batch_iter):
            ids = codec.encode(Ragged.of(batch["text"]))
            ends = n_tokens + np.cumsum(ids.sizes + 1)
            ids_file.write(
                np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
            )
            offsets_file.write(ends.astype("<u8"))
            documents_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(ids), int(ends[-1])
    part = dict(
        name=name, id_bytes=id_type.itemsize, n_documents=n_documents, n_tokens=n_tokens
    )
    yield pa.RecordBatch.from_pylist([part])


def _read_parts(root: str, packed: bool, batches: Batches) -> Batches:
    filesystem, base = open_root(root)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem = fs.LocalFileSystem(use_mmap=True)
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            files = [
                stack.enter_context(
                    filesystem.open_input_file(f"{base}/{part['name']}.{suffix}")
                )
                for suffix in _SUFFIXES
            ]
            yield from _read_part(part, packed, files)


def _read_part(part: dict, packed: bool, files: list[pa.NativeFile]) -> Batches:
    width = part["id_bytes"]
    n_docs = part["n_documents"]
    if [file.size() for file in files] != [
        width * part["n_tokens"],
        8 * n_docs + 8,
        8 * n_docs,
    ]:
        raise StorageError(
            f"the files of {part['name']} do not have the sizes in the manifest"
        )
    ids_file, offsets_file, documents_file = files
    offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
    doc_ids = np.frombuffer(documents_file.read_buffer(), "<i8")
    for first, last in batch_ranges(np.diff(offsets), _IDS_PER_READ):
        start = int(offsets[first])
        end = int(offsets[last])
        ids_file.seek(width * start)
        values = np.frombuffer(
            ids_file.read_buffer(width * (end - start)), f"<u{width}"
        )
        ids = Ragged(values, offsets[first : last + 1] - start)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:last],
                "start": part["base"] + offsets[first:last],
                "n_tokens": ids.sizes,
                "ids": ids_column(ids, packed),
            }
        )
