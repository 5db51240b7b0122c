"""Warehouse maintenance jobs: archive replay, backfill, upsert and repair.

Each job updates the warehouse in a single commit and is safe to retry after a failure.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lag, lit, struct, when

from stepledger.errors import RejectedInput
from stepledger.functions.columns import all_of
from stepledger.operators.days import ARRIVAL_ORDER, DAY_KEY, person_window
from stepledger.operators.deltas import (
    daily_deltas,
    compute_person_day_deltas,
    fill_null_measures,
    project_measures,
)
from stepledger.operators.records import (
    filter_valid_dates,
    drop_null_rows,
    split_by_key_validity,
    filter_since,
    with_finite_distance,
)
from stepledger.operators.skew import repeat_rows
from stepledger.schemas import DIFFS, START_DATE, TOTALS, WAREHOUSE_COLUMNS
from stepledger.sources.archives import validate_archives
from stepledger.sources.csv_files import read_csv_files
from stepledger.storage.outputs import publish_parquet
from stepledger.storage.scratch import materialize
from stepledger.storage.warehouse import LoadTarget, Warehouse


class ReplayResult(NamedTuple):
    """The rows appended by a replay and the archive files it rejected."""

    appended: DataFrame
    rejected_files: DataFrame


def replay_archives(
    spark: SparkSession, archive_dir: str, target: LoadTarget, quarantine_dir: str
) -> ReplayResult:
    """Recover interrupted loads by appending missing archived rows (``EXCEPT ALL`` semantics).

    A file with any malformed line is skipped entirely and listed under ``quarantine_dir``.
    """
    target.create()
    archived, rejected = validate_archives(read_csv_files(spark, archive_dir))
    rejected = publish_parquet(rejected, quarantine_dir)
    expected = archived.select(*WAREHOUSE_COLUMNS, lit(1).alias("short"))
    actual = target.read_months_of(archived).withColumn("short", lit(-1))
    net_counts = (
        expected.union(actual)
        .groupBy(*WAREHOUSE_COLUMNS)
        .agg(F.sum("short").alias("short"))
    )
    return ReplayResult(target.append(repeat_rows(net_counts, "short")), rejected)


def backfill(
    records: DataFrame,
    target: Warehouse,
    first: date,
    last: date,
    start_date: date = START_DATE,
) -> None:
    """Recompute and overwrite the target's rows dated from ``first`` to ``last``, inclusive.

    Deltas use each person's last record before the range as their baseline.
    """
    if first > last:
        raise RejectedInput(f"the range starts on {first}, after its end on {last}")
    target.create()
    history = filter_since(filter_valid_dates(records), start_date)
    day = col("date_for")
    rows = daily_deltas(
        history.where(day.between(first, last)), history.where(day < first)
    )
    target.replace_dates(rows, first, last)


def upsert_records(
    records: DataFrame,
    target: Warehouse,
    quarantine_dir: str,
    start_date: date = START_DATE,
) -> DataFrame:
    """Upsert new, late and corrected records into the target, leaving one row per person-day.

    The latest incoming record replaces the stored row. The first upsert deduplicates the whole
    table and recomputes all deltas. Until another job writes to it, later upserts recompute deltas
    only for each upserted day and that person's next recorded day, and rewrite only changed months.
    Returns the merged table with each row's ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    target.create()
    stored = target.read()
    accepted, rejected = split_by_key_validity(records, require_id=True)
    publish_parquet(rejected, f"{quarantine_dir}/records")
    incoming = with_finite_distance(filter_since(accepted, start_date)).select(
        col("id").cast("string"),
        "date_for",
        *ARRIVAL_ORDER,
        *TOTALS,
        lit(True).alias("is_new"),
    )
    if not target.is_tidy():
        _quarantine_null_keys(stored, f"{quarantine_dir}/stored")
        return target.replace_with_tidy(_merge_person_days(incoming, stored), "action")

    matched = stored.join(incoming.select("id").distinct(), "id", "left_semi")
    is_upserted = col("action") != "kept"
    is_affected = is_upserted | lag(is_upserted).over(person_window())
    affected = _merge_person_days(incoming, matched).withColumn(
        "is_affected", is_affected
    )
    affected = materialize(affected.where("is_affected").drop("is_affected"))
    existing = target.read_months_of(affected)
    target.replace_days(
        materialize(affected.join(existing, list(WAREHOUSE_COLUMNS), "left_anti"))
    )
    unaffected = stored.join(affected, list(DAY_KEY), "left_anti").withColumn(
        "action", lit("kept")
    )
    return unaffected.unionByName(affected)


def _merge_person_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    existing = fill_null_measures(project_measures(drop_null_rows(stored, *DAY_KEY)))
    candidates = incoming.unionByName(
        existing.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    person_days = candidates.groupBy(*DAY_KEY).agg(
        F.max(struct("is_new", *ARRIVAL_ORDER, *TOTALS)).alias("winner"),
        bool_and("is_new").alias("is_first"),
    )
    action = (
        when(col("is_first"), "inserted")
        .when(col("winner.is_new"), "updated")
        .otherwise("kept")
    )
    latest_records = person_days.select(*DAY_KEY, "winner.*", action.alias("action"))
    return fill_null_measures(compute_person_day_deltas(latest_records, "action"))


def repair_target(target: Warehouse, quarantine_dir: str) -> DataFrame:
    """Deduplicate by person-day, keeping the row with the highest totals, and recompute all deltas.

    Returns the modified rows, with ``stored_rows`` giving the number of rows each one replaces.
    """
    stored = target.read()
    _quarantine_null_keys(stored, quarantine_dir)
    value_columns = (*TOTALS, *DIFFS)
    valid_rows = drop_null_rows(stored, *DAY_KEY).withColumn(
        "before", struct(*value_columns)
    )
    deduplicated = (
        fill_null_measures(with_finite_distance(valid_rows))
        .groupBy(*DAY_KEY)
        .agg(
            F.max(struct(*TOTALS, "before")).alias("best"),
            count("*").alias("stored_rows"),
        )
        .select(*DAY_KEY, "best.*", "stored_rows")
    )
    is_unchanged = (col("stored_rows") == 1) & all_of(
        col("before")[name].eqNullSafe(col(name)) for name in value_columns
    )
    repaired = compute_person_day_deltas(
        deduplicated, "stored_rows", "before"
    ).withColumn("was_right", is_unchanged)
    repaired = target.replace_with_tidy(repaired, "stored_rows", "was_right")
    return repaired.where(~col("was_right")).drop("was_right")


def _quarantine_null_keys(stored: DataFrame, quarantine_dir: str) -> None:
    """Quarantine null-key rows before removal. A rerun that finds none keeps the earlier output."""
    null_key_rows = stored.where(col("id").isNull() | col("date_for").isNull())
    if not null_key_rows.isEmpty():
        publish_parquet(null_key_rows, quarantine_dir)
