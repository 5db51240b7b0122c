"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output and the dataset directory. All but the
last preserve the document schema. Null text is treated as empty and therefore fails the quality
rules, rows with a null ``doc_id`` are dropped, duplicate rows are removed by exact deduplication,
and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from stepledger.llm import bpe
from stepledger.llm.exact_dedup import drop_exact_duplicates
from stepledger.llm.jaccard_join import drop_near_duplicates
from stepledger.llm.queries import fit_quality_rules, read_documents, training_mix
from stepledger.storage.scratch import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or unlike those the dataset labels as good."""
    return fit_quality_rules(docs, sf_dir).filter(docs)


def keep_first_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def keep_first_of_similar(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it, truncated to the sampled words."""
    mixed = training_mix(docs).documents(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as token ``ids``, with a SHA-256 digest of the decoded text."""
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return bpe.encode(docs, round_trip=True).select("doc_id", "n_tokens", "ids", digest)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_first_of_equal),
    ("jaccard_join", keep_first_of_similar),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents.

    Each stage's result is materialized as Parquet in shared scratch space, and its intermediate
    tables are cleaned up before the next stage starts.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
