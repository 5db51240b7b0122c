"""Export the warehouse partitioned by date, and reconcile the export with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stepledger.errors import ControlTotalsDiffer
from stepledger.functions.numbers import finite_or_null
from stepledger.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from stepledger.storage.outputs import replacing
from stepledger.storage.scratch import materialize
from stepledger.storage.warehouse import LoadTarget, cast_to_warehouse_schema


def export_warehouse(
    spark: SparkSession, source: str | LoadTarget, output_path: str
) -> DataFrame:
    """Export a catalog table by name, or a warehouse stored in a directory or database."""
    return export_rows(
        spark.table(source) if isinstance(source, str) else source.read(), output_path
    )


def export_rows(df: DataFrame, output_path: str) -> DataFrame:
    """Write warehouse rows to ``output_path`` as Parquet, partitioned by date.

    The export replaces the previous one only if its control totals match the source's. Returns
    the control totals.
    """
    spark = df.sparkSession
    df = cast_to_warehouse_schema(df)
    with replacing(spark, output_path) as staging_dir:
        df.hint("rebalance", "date_for").write.parquet(
            staging_dir, partitionBy="date_for"
        )
        totals = materialize(
            compute_control_totals(
                spark.read.schema(WAREHOUSE_SCHEMA).parquet(staging_dir)
            )
        )
        reconcile_control_totals(compute_control_totals(df), totals)
    return totals.drop("checksum")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-date counts, sums and a checksum over all warehouse columns."""
    return df.groupBy("date_for").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("people"),
        F.sum("total_steps").alias("steps_sum"),
        F.sum(finite_or_null("total_distance")).alias("distance_sum"),
        F.sum("calories").alias("calories_sum"),
        F.sum(F.hash(*WAREHOUSE_COLUMNS).cast("decimal(18,0)")).alias("checksum"),
    )


def reconcile_control_totals(expected: DataFrame, actual: DataFrame) -> None:
    """Raise if the two sets of control totals differ on any date.

    Floating-point sums depend on addition order, so distances are verified by the checksum instead.
    """
    combined = expected.unionByName(actual).drop("distance_sum")
    mismatch = (
        combined.groupBy(*combined.columns).count().where(col("count") != 2).first()
    )
    if mismatch is not None:
        raise ControlTotalsDiffer(
            f"the copy differs from its source on {mismatch.date_for}"
        )
