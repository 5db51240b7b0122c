"""Access a dataset: a directory with a Parquet snapshot of the feeds, raw files and warehouse.

Datasets are read-only. Jobs that operate on files or write to the warehouse get an isolated
copy in scratch space.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stepledger.operators.watermarks import get_high_watermark
from stepledger.schemas import DELIVERY_SCHEMA, LINE_SCHEMA, WAREHOUSE_SCHEMA
from stepledger.session import get_core_count
from stepledger.sources.feeds import read_parquet_stream
from stepledger.sources.tree import write_tree
from stepledger.storage.catalog import CatalogWarehouse
from stepledger.storage.location import Location
from stepledger.storage.scratch import scratch_folder
from stepledger.storage.warehouse import Warehouse

TABLE_SCHEMAS = {
    "activity_records": DELIVERY_SCHEMA,
    "activity_lines": LINE_SCHEMA,
    "landing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "handoff_files": "file_path string, file_text string",
    "run_archives": "file_path string, run_stamp string, file_text string",
    "warehouse_days": WAREHOUSE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in ``TABLE_SCHEMAS``, each stored as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def records(self) -> DataFrame:
        """Read the typed records, one row per delivery."""
        return self.table("activity_records")

    def stored_days(self) -> DataFrame:
        """Read the warehouse snapshot."""
        return self.table("warehouse_days")

    def lines(self) -> DataFrame:
        """Read the raw JSON records, one row per line."""
        return self._spread(self.table("activity_lines"), "line_id")

    def files(self, name: str) -> DataFrame:
        """Read a table that has one row per file."""
        return self._spread(self.table(name), "file_path")

    def feed(self, name: str) -> DataFrame:
        """Read a table's Parquet files as a stream."""
        return read_parquet_stream(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def unpack(self, name: str) -> str:
        """Extract a table of files to a scratch directory and return its path."""
        files_df = self.files(name)
        root = self.folder(name)
        if "file_text" in files_df.columns:
            files_df = files_df.withColumn(
                "file_bytes", col("file_text").cast("binary")
            )
        write_tree(files_df, root)
        return root

    def handoff(self) -> str:
        """Extract the handoff to a directory; an empty table yields a handoff with no records."""
        root = self.unpack("handoff_files")
        if not Location(self.spark, root).names():
            Location(self.spark, f"{root}/empty.csv").write_new_text("")
        return root

    def warehouse_copy(self) -> Warehouse:
        """Create an isolated warehouse seeded from the snapshot."""
        warehouse = Warehouse(
            self.spark, self.folder("warehouse"), self._path("warehouse_days")
        )
        warehouse.create()
        return warehouse

    def catalog_copy(self) -> CatalogWarehouse:
        """Create an isolated catalog table seeded from the snapshot."""
        table_name = f"activity_days_{uuid.uuid4().hex}"
        warehouse = CatalogWarehouse(self.spark, table_name, self.folder("catalog"))
        warehouse.create()
        warehouse.append(self.stored_days())
        return warehouse

    def new_warehouse(self) -> Warehouse:
        """Return an isolated warehouse that has not been created yet."""
        return Warehouse(self.spark, self.folder("warehouse"))

    def watermark(self) -> date:
        """Return the high watermark from which an incremental warehouse load resumes."""
        return get_high_watermark(self.stored_days()).first().watermark

    def folder(self, label: str) -> str:
        """Return a new scratch directory for job output."""
        return scratch_folder(self.spark, label)

    def _spread(self, raw_df: DataFrame, partition_key: str) -> DataFrame:
        """Repartition to parallelize expensive parsing when there are fewer files than cores."""
        num_cores = get_core_count(self.spark)
        return (
            raw_df
            if len(raw_df.inputFiles()) >= num_cores
            else raw_df.repartition(num_cores, partition_key)
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
