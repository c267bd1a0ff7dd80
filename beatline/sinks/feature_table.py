"""Rows in and out of a file-backed feature table, and its upkeep.

The table's folder holds each appended batch in a folder of its own, which
appears in one rename, and rows merged from earlier batches. Upkeep writes the
merged rows to a new folder and then points the catalog there in one step, so a
failure before it leaves the table as it was. Batches appended in the meantime
are taken along, and a list of the merged batches makes sure that repeating one
still adds nothing. The old folder stays for the owner to remove. Sessions that
share a table need a catalog that outlives them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.schemas import FEATURE_TABLE_SCHEMA, LOG_COORDINATES, LOG_SCHEMA
from beatline.sinks.files import SharedFiles
from beatline.sinks.store import read_or_empty

# What the table's own files hold: its columns, and the batch and message each row came from.
FILE_SCHEMA = T.StructType([T.StructField("pipeline", T.StringType()), T.StructField("batch_id", T.LongType())]
                           + [LOG_SCHEMA[c] for c in LOG_COORDINATES] + FEATURE_TABLE_SCHEMA.fields)
MERGED_LIST = "_merged_batches.json"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a file-backed table's data."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r["data_type"] for r in details if r["col_name"] == "Location")


def _first_location(location: str) -> str:
    """The folder in which a table began, whatever upkeep it has had."""
    return re.sub(r"\+[0-9a-f]{12}$", "", location)


def _switching(files: SharedFiles, location: str):
    """The claim under which batches join a table and its folder changes, held for moments."""
    return files.claim(f"{_first_location(location)}+claims", wait_seconds=900)


def _appended(files: SharedFiles, location: str) -> set[tuple[str, int]]:
    """The batches that have a folder of their own."""
    return {(pipeline, int(batch)) for pipeline in files.names(f"{location}/batches")
            for batch in files.names(f"{location}/batches/{pipeline}")}


def _merged(files: SharedFiles, location: str) -> dict[str, list[list[int]]]:
    """Per pipeline, the numbers of its merged batches as ranges (first, last)."""
    path = f"{location}/{MERGED_LIST}"
    return json.loads(files.read(path)) if files.exists(path) else {}


def with_batches(merged: dict[str, list[list[int]]], batches: set[tuple[str, int]]) -> dict[str, list[list[int]]]:
    """``merged`` with more batches; neighbouring numbers join into one range."""
    out = dict(merged)
    for pipeline, own in groupby(sorted(batches), key=lambda b: b[0]):
        ranges: list[list[int]] = []
        for first, last in sorted([*merged.get(pipeline, []), *[[b, b] for _, b in own]]):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(last, ranges[-1][1])
            else:
                ranges.append([first, last])
        out[pipeline] = ranges
    return out


def _holds(files: SharedFiles, location: str, pipeline: str, batch_id: int) -> bool:
    if files.exists(f"{location}/batches/{pipeline}/{batch_id}"):
        return True
    return any(first <= batch_id <= last for first, last in _merged(files, location).get(pipeline, []))


def append_features(spark: SparkSession, rows: DataFrame, table: str, pipeline: str, batch_id: int) -> bool:
    """Put a batch's feature rows (timestamp, label, feature_0..53) into the table, in one step.

    A failed append leaves the table as it was. A batch that the table has
    already is not computed again, and the answer is False. The log coordinates
    (topic, partition, offset) are stored beside the table's columns, null
    where ``rows`` has none.
    """
    location = table_location(spark, table)
    files = SharedFiles(spark, location)
    if _holds(files, location, pipeline, batch_id):
        return False
    rows = rows.drop("pipeline", "batch_id").select(F.lit(pipeline).alias("pipeline"), F.lit(batch_id).alias("batch_id"), "*")
    stored = [f"cast({f.name if f.name in rows.columns else 'null'} as {f.dataType.simpleString()}) as {f.name}"
              for f in FILE_SCHEMA]
    staging = f"{_first_location(location)}+staging/{uuid.uuid4().hex}"
    try:
        rows.selectExpr(*stored).write.parquet(staging)
        with _switching(files, location) as held:
            if not held:
                raise TimeoutError(f"{table} is being changed by another run")
            location = table_location(spark, table)
            added = (not _holds(files, location, pipeline, batch_id)
                     and files.rename(staging, f"{location}/batches/{pipeline}/{batch_id}"))
    finally:
        files.remove_own(staging)
    spark.catalog.refreshTable(table)
    return added


def batch_rows(spark: SparkSession, table: str, pipeline: str, batch_id: int | None = None) -> DataFrame:
    """The table's rows that a pipeline (or one batch of it) appended, with their batch and log coordinates."""
    location = table_location(spark, table)
    own = f"{location}/batches/{pipeline}/{batch_id}"
    if batch_id is not None and SharedFiles(spark, location).exists(own):
        return read_or_empty(spark, own, FILE_SCHEMA)
    rows = read_or_empty(spark, location, FILE_SCHEMA).where(F.col("pipeline") == pipeline)
    return rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)


def appended_features(spark: SparkSession, table: str, pipeline: str, batch_id: int | None = None) -> DataFrame:
    """As ``batch_rows``, with log coordinates and the table's columns only."""
    return batch_rows(spark, table, pipeline, batch_id).select(*LOG_COORDINATES, *FEATURE_TABLE_SCHEMA.names)


def replace_content(spark: SparkSession, table: str, write: Callable[[DataFrame, str], None]) -> str:
    """Put what ``write(rows, folder)`` makes of the table's rows in their place; returns that folder.

    Batches appended while it works stay in the table as they are.
    """
    old = table_location(spark, table)
    files = SharedFiles(spark, old)
    new = f"{_first_location(old)}+{uuid.uuid4().hex[:12]}"
    taken, merged = _appended(files, old), _merged(files, old)
    parts = [f"{old}/merged"] * files.exists(f"{old}/merged") + [f"{old}/batches/{p}/{b}" for p, b in sorted(taken)]
    rows = spark.createDataFrame([], FILE_SCHEMA)
    if parts:
        rows = spark.read.schema(FILE_SCHEMA).parquet(*parts)
    write(rows, f"{new}/merged")
    files.write_new(f"{new}/{MERGED_LIST}", json.dumps(with_batches(merged, taken)))
    with _switching(files, old) as held:
        if not held or table_location(spark, table) != old:
            raise RuntimeError(f"{table} was changed by another run")
        for pipeline, batch_id in sorted(_appended(files, old) - taken):
            files.copy(f"{old}/batches/{pipeline}/{batch_id}", f"{new}/batches/{pipeline}/{batch_id}")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return f"{new}/merged"


def dedupe_table(spark: SparkSession, table: str) -> DataFrame:
    """Keep one copy of each group of rows that are equal in all the table's columns, null matching null.

    Returns the groups with their number of copies.
    """
    def write(rows: DataFrame, folder: str) -> None:
        origin = F.min(F.struct(*[c for c in FILE_SCHEMA.names if c not in FEATURE_TABLE_SCHEMA.names]))
        groups = rows.groupBy(*FEATURE_TABLE_SCHEMA.names).agg(F.count(F.lit(1)).alias("copies"), origin.alias("_origin"))
        groups.select("_origin.*", *FEATURE_TABLE_SCHEMA.names, "copies").write.parquet(folder)

    return spark.read.parquet(replace_content(spark, table, write)).select(*FEATURE_TABLE_SCHEMA.names, "copies")


def most_files(sizes: list[int], target_bytes: int) -> int:
    """How many data files a table of these file sizes may have: one per target size begun, and one more."""
    return -(-sum(sizes) // target_bytes) + 1


def compact_table(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> bool:
    """Merge the table's files into files of about ``target_bytes``; rows stay as they are.

    Does nothing, and returns False, while the table has few enough files.
    Files are read side by side and written again without a shuffle. All of the
    table is written anew, so very large tables are better kept by a catalog
    that merges files itself (``compact_iceberg``).
    """
    location = table_location(spark, table)
    files = SharedFiles(spark, location)
    sizes = files.sizes(location)
    if len(sizes) <= most_files(sizes, target_bytes):
        return False

    def write(rows: DataFrame, folder: str) -> None:
        # Merged files are smaller than the sum of their parts, so a first attempt can leave too many.
        expected, attempt = sum(sizes), folder
        while True:
            rows.coalesce(max(1, expected // target_bytes)).write.parquet(attempt)
            written = files.sizes(attempt)
            if len(written) <= most_files(written, target_bytes):
                break
            expected = min(sum(written), expected - target_bytes)
            files.remove_own(attempt)

    replace_content(spark, table, write)
    return True


def compact_iceberg(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> None:
    """Merge the small files of an Iceberg table with its catalog's own procedure."""
    catalog, name = table.split(".", 1)
    spark.sql(f"CALL {catalog}.system.rewrite_data_files(table => '{name}', "
              f"options => map('target-file-size-bytes', '{target_bytes}'))")
