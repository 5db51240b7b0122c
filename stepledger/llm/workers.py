"""Python worker utilities for code distribution, batch sizing and memory management."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import stepledger
from stepledger.llm.ragged import run_bounds, prefix_sums
from stepledger.sources.tree_tasks import open_root
from stepledger.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_cache_clearers: list[Callable[[], None]] = []


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the workers, unless it was already loaded from an archive."""
    package_dir = Path(stepledger.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    uri = f"{scratch_folder(spark, 'code', lasting=True)}/{uuid.uuid4().hex}.zip"
    fs, path = open_root(uri)
    with fs.open_output_stream(path) as file:
        file.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    By default, a batch can be an entire partition of texts, with several copies held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)


def worker_cache[T](build: Callable[..., T]) -> Callable[..., T]:
    """Cache a function's most recent result across tasks until ``release_memory`` is called."""
    cached = lru_cache(maxsize=1)(build)
    _cache_clearers.append(cached.cache_clear)
    return cached


def release_memory() -> None:
    """Clear worker caches and release unused memory, since Spark reuses workers across jobs."""
    for clear_cache in _cache_clearers:
        clear_cache()
    release_unused()


def release_unused() -> None:
    """Return freed pages to the OS. NumPy and the tokenizer use the system allocator."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_with_memory_cleanup[T](func: Callable[..., T], *args: object) -> T:
    """Call a memory-intensive function, releasing worker memory before and after."""
    release_memory()
    result = func(*args)
    release_memory()
    return result


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is below ``limit``."""
    return pairwise(run_bounds(prefix_sums(sizes)[:-1] // limit).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches at about ``limit`` bytes of ``text`` to keep per-byte arrays small."""
    for batch in batches:
        for start, end in batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
