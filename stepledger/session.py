"""SparkSession setup for the CLI and session utilities for jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def build_session(app_name: str = "stepledger") -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_core_count(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).where(lit(False))


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the config of ``spark``, applying ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
