"""Queries that run the corpus operators on a dataset directory of ``documents`` and ``labels``.

Each query applies one operator to all documents and summarizes large outputs as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    trim,
)

from stepledger.llm import bpe
from stepledger.llm.exact_dedup import find_duplicate_groups
from stepledger.llm.jaccard_join import jaccard_components
from stepledger.llm.language_model import LanguageModel
from stepledger.llm.mixing import Mix, plan_mix, round_robin_weights
from stepledger.llm.quality import LikelihoodRatio, QualityRules
from stepledger.llm.secret_scan import BASE_RULES, scan_secrets
from stepledger.llm.substring_dedup import remove_repeated_passages
from stepledger.llm.text import collapse_whitespace
from stepledger.llm.token_files import read_token_files, write_token_files
from stepledger.storage.scratch import scratch_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fit_quality_rules(documents: DataFrame, data_dir: str) -> QualityRules:
    """Fit quality rules, using documents labeled ``quality == 1`` as the trusted set."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return QualityRules(
        LikelihoodRatio.fit(documents, labels.where(col("quality") == 1))
    )


def training_mix(documents: DataFrame) -> Mix:
    """Plan a mix with round-robin weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return plan_mix(documents, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read_documents(spark, data_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return training_mix(read_documents(spark, data_dir)).taken_words()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir, end_id=0)
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard similarity on 4-word shingles."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on an 80% split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return LanguageModel.fit(read_documents(spark, data_dir), held_out).scores()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, likelihood ratio score and filter decision."""
    documents = read_documents(spark, data_dir)
    return fit_quality_rules(documents, data_dir).judge(documents)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in an earlier document."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
