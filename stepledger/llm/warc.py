"""Read and write WARC web archives, one file per task.

Records are read without their payloads. Each has a ``location`` instead, so joins shuffle only a
few bytes per page, and ``with_payloads`` then loads the payloads for the rows that need them.
"""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Mapping
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from stepledger.llm.warc_files import gzip_member, read_payload, iter_records
from stepledger.llm.workers import MAX_BATCH_BYTES, Batches, batch_ranges, ship_library
from stepledger.sources.tree_tasks import open_root
from stepledger.storage.location import Location

_RECORDS_PER_BATCH = 2_048
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "skip": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(
            ("record_id", "type", "url", "date", "profile", "truncated"), pa.string()
        ),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "fault": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``path``, returning one row per record.

    The columns are ``record_id``, ``warc_type``, ``url``, ``date``, ``profile``, ``truncated``, the
    HTTP ``status`` and ``headers`` (a list of ``name`` and ``value``), the payload's ``location``
    and ``fault``. Missing fields are null. Corrupt data produces a row with ``fault`` set, and
    reading resumes at the next record.
    """
    ship_library(spark)
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    raw_df = files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return raw_df.select(
        "record_id",
        lower("type").alias("warc_type"),
        btrim("url", lit("<>")).alias("url"),
        col("date").try_cast("timestamp").alias("date"),
        "profile",
        "truncated",
        "status",
        "headers",
        struct("file", "offset", "skip", "length").alias("location"),
        "fault",
    )


def with_payloads(df: DataFrame) -> DataFrame:
    """Add or replace ``payload`` with the bytes at each row's ``location`` (null if missing)."""
    ship_library(df.sparkSession)
    df = df.drop("payload")
    schema = StructType([*df.schema, StructField("payload", BinaryType())])
    return df.sortWithinPartitions("location").mapInArrow(_fetch, schema)


def format_header_block(first_line: Column, fields: Mapping[str, Column]) -> Column:
    """Build a binary header block: the first line, one line per non-null field and a blank line."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", first_line, *lines, lit("\r\n")).cast("binary")


def write_warc(
    df: DataFrame, fields: Mapping[str, Column], content: Column, folder: str
) -> None:
    """Write each row as a WARC record with the given fields and content, one file per partition.

    Each file is written atomically, and a retried task overwrites its own output.
    """
    ship_library(df.sparkSession)
    content = coalesce(content, lit(b""))
    header = format_header_block(
        lit("WARC/1.1"), {**fields, "Content-Length": length(content).cast("string")}
    )
    records_df = df.select(concat(header, content, lit(b"\r\n\r\n")).alias("record"))
    write_partition = partial(
        _write_file, Location(df.sparkSession, folder).uri, uuid.uuid4().hex
    )
    records_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _open(uri: str) -> io.BufferedReader:
    fs, path = open_root(uri)
    return io.BufferedReader(fs.open_input_file(path), 1 << 16)


def _read_files(batches: Batches) -> Batches:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with _open(uri) as file:
            for records in batched(iter_records(file), _RECORDS_PER_BATCH):
                columns = [[uri] * len(records), *zip(*records, strict=True)]
                yield pa.record_batch(columns, schema=_RECORDS_SCHEMA)


def _fetch(batches: Batches) -> Batches:
    for batch in batches:
        locations = [loc or {} for loc in batch["location"].to_pylist()]
        for start, end in batch_ranges(
            [loc.get("length") or 0 for loc in locations], MAX_BATCH_BYTES
        ):
            payloads = []
            for uri, file_locations in groupby(locations[start:end], _payload_file):
                if uri is None:
                    payloads += [None for _ in file_locations]
                    continue
                with _open(uri) as file:
                    payloads += [
                        read_payload(file, loc["offset"], loc["skip"], loc["length"])
                        for loc in file_locations
                    ]
            yield batch[start:end].append_column(
                "payload", pa.array(payloads, pa.binary())
            )


def _payload_file(location: dict) -> str | None:
    return None if location.get("length") is None else location["file"]


def _write_file(folder: str, job: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    fs, output_dir = open_root(folder)
    fs.create_dir(output_dir)
    temp_path = posixpath.join(output_dir, f".{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                file.write(gzip_member(record.as_buffer()))
    filename = f"{job}-{TaskContext.get().partitionId():06}.warc.gz"
    fs.move(temp_path, posixpath.join(output_dir, filename))
    yield pa.record_batch({"file": [filename]})
