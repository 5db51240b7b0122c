"""Task that loads the transform task's results into the archive and the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from stepledger.errors import RejectedInput
from stepledger.plans.load import LoadResult, LoadRun
from stepledger.sources.archives import validate_archives
from stepledger.sources.csv_files import read_csv_chunks, list_csv_files
from stepledger.sources.tree import LISTING_SCHEMA, FileTree
from stepledger.sources.tree_tasks import OWN_PREFIX
from stepledger.storage.archive import RunArchive
from stepledger.storage.location import Location
from stepledger.storage.warehouse import LoadTarget


def load_results(
    spark: SparkSession, results_dir: str, target: LoadTarget, archive_dir: str
) -> LoadResult:
    """Archive and append the rows of result CSV files, excluding those on the watermark date.

    That date is already loaded and was only extracted as the baseline for the next day's deltas.
    The task fails without writing if there are no result files or a value does not match the
    schema. Loaded files stay in place but are marked as processed, so retries are idempotent.
    """
    tree = list_csv_files(spark, results_dir)
    if tree.is_empty:
        raise FileNotFoundError(f"there are no results under {tree.root}")
    manifest = _LoadManifest(Location(spark, tree.root))
    pending = manifest.not_retired(tree)
    rows, invalid_files = validate_archives(read_csv_chunks(pending).drop("start"))
    if invalid_file := invalid_files.first():
        raise RejectedInput(
            f"{invalid_file.bad_lines} lines of {invalid_file.file_path} do not fit the target"
        )

    run = LoadRun.begin(target, RunArchive(spark, archive_dir))
    if committed_claims := manifest.claims() & set(run.archive.stamps()):
        for stamp in committed_claims:
            manifest.retire(stamp)
        return load_results(spark, results_dir, target, archive_dir)
    if pending.is_empty:
        return run.nothing_new()

    if run.watermark:
        rows = rows.where(~col("date_for").eqNullSafe(run.watermark))
    if rows.isEmpty():
        claim_id = uuid.uuid4().hex
        result = run.nothing_new()
        manifest.claim(pending, claim_id)
    else:
        claim_id = run.stamp
        result = run.commit(rows, lambda: manifest.claim(pending, run.stamp))
    manifest.retire(claim_id)
    return result


class _LoadManifest:
    """Manifest of in-progress (claimed) and processed (retired) files, stored with the results.

    A run claims its files just before it commits. If it fails just after the commit, the next run
    finds the claim's run stamp in the archive and marks those files as processed.
    """

    def __init__(self, results_dir: Location):
        self._claimed = results_dir / f"{OWN_PREFIX}claimed"
        self._retired = results_dir / f"{OWN_PREFIX}retired"

    def not_retired(self, tree: FileTree) -> FileTree:
        if not (
            listing_uris := [
                (self._retired / name).uri for name in self._retired.names()
            ]
        ):
            return tree
        return tree.without(
            self._retired.spark.read.schema(LISTING_SCHEMA).parquet(*listing_uris)
        )

    def claims(self) -> set[str]:
        return set(self._claimed.names())

    def claim(self, files: FileTree, claim_id: str) -> None:
        files.listing.write.parquet((self._claimed / claim_id).uri)

    def retire(self, claim_id: str) -> None:
        (self._claimed / claim_id).move_to(self._retired / claim_id)
