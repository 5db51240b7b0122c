"""Exact deduplication using a Golomb-coded fingerprint exchange and byte comparison of candidates.

Texts are compared after collapsing each run of whitespace to a single space; null and empty texts
are equal. Only *candidates*, whose fingerprint was sent more than once, are shuffled. Rows with
the same ``doc_id`` and text are treated as ordinary duplicates, and one of them is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    min_by,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stepledger.llm.placement import with_partition_id
from stepledger.llm.repeat_filter import RepeatFilter
from stepledger.llm.text import (
    drop_null_ids,
    collapse_whitespace,
    select_texts,
    text_or_empty,
)
from stepledger.storage.scratch import materialize


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The row with the smallest ``doc_id`` in each duplicate group is kept. The digest is computed
    from the whitespace-normalized text.
    """
    row_count = documents.count()
    flagged = materialize(
        _flag_duplicate_candidates(
            select_texts(documents), col("doc_id"), row_count
        ).select(
            "doc_id",
            sha2("plain", 256).alias("text_sha256"),
            when(col("suspect"), col("plain")).alias("plain"),
        )
    )
    unique_rows = flagged.where(col("plain").isNull()).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    # This many salts limits both ids per subgroup and subgroups per group to about sqrt(row_count).
    salt = pmod(xxhash64("doc_id"), isqrt(row_count) + 1)
    salted_groups = (
        flagged.where(col("plain").isNotNull())
        .groupBy("text_sha256", "plain", salt)
        .agg(sort_array(collect_list("doc_id")).alias("members"))
    )
    group_window = Window.partitionBy("text_sha256", "plain")
    groups = salted_groups.select(
        "members",
        "text_sha256",
        F.min(col("members")[0]).over(group_window).alias("keep_id"),
        F.sum(size("members")).over(group_window).alias("group_size"),
    )
    candidates = groups.select(
        "*", posexplode("members").alias("place", "doc_id")
    ).withColumn("kept", (col("doc_id") == col("keep_id")) & (col("place") == 0))
    return unique_rows.unionByName(candidates.select(unique_rows.columns))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all their columns."""
    flagged = _flag_duplicate_candidates(
        drop_null_ids(documents), struct("*").alias("row"), documents.count()
    )
    flagged = materialize(flagged.select("row", "suspect"))
    unique_rows = flagged.where(~col("suspect")).select("row.*")
    candidates = flagged.where("suspect").select("row.*")
    deduplicated = candidates.groupBy(collapse_whitespace(text_or_empty())).agg(
        min_by(struct("*"), "doc_id").alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _flag_duplicate_candidates(
    documents: DataFrame, passthrough_col: Column, row_count: int
) -> DataFrame:
    """Return ``passthrough_col``, normalized text (``plain``) and a candidate flag (``suspect``)."""
    normalized = documents.select(
        passthrough_col, collapse_whitespace(text_or_empty()).alias("plain")
    )
    normalized = normalized.withColumn("fingerprint", xxhash64("plain"))
    repeat_filter = RepeatFilter.exchange(
        normalized.select("fingerprint"), _fingerprints, row_count
    )

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_predicate = cache(repeat_filter.for_partition)
        for fingerprints, partition_ids in batches:
            yield pa.array(
                get_predicate(partition_ids[0].as_py())(fingerprints.to_numpy())
            )

    return with_partition_id(normalized).withColumn(
        "suspect", is_candidate("fingerprint", "partition")
    )


def _fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()
