"""Sinks: raw archive, reject output, creation of the feature table, and the file-backed log.

Every pipeline sink holds one sub-folder per (pipeline, batch_id), which appears
in one step when all its rows are written. So a failed batch adds nothing, and
neither does a repeated one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators.joins import sized_broadcast
from beatline.schemas import FEATURE_TABLE_SCHEMA, LOG_SCHEMA, MESSAGE_SCHEMA
from beatline.sinks.files import write_once

def batch_path(root: str, pipeline: str, batch_id) -> str:
    return f"{root.rstrip('/')}/pipeline={pipeline}/batch_id={batch_id}"


def write_raw(parsed: DataFrame, root: str, pipeline: str, batch_id) -> str:
    """Archive parsed fields as JSON lines; null fields are left out, an all-null row is {}."""
    path = batch_path(root, pipeline, batch_id)
    write_once(parsed.sparkSession, path, parsed.select("timestamp", "label", "ecg_signal").write.json)
    return path


def append_raw(parsed: DataFrame, root: str, tag: str) -> str:
    """Append parsed fields as JSON lines in a new sub-folder of the archive; existing files stay."""
    path = f"{root.rstrip('/')}/append={tag}"
    parsed.select("timestamp", "label", "ecg_signal").write.mode("errorifexists").json(path)
    return path


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines read back: the line text and the fields parsed from it."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    msg = F.from_json(F.col("line"), MESSAGE_SCHEMA)
    return lines.select("line", msg["timestamp"].alias("timestamp"), msg["label"].alias("label"),
                        msg["ecg_signal"].alias("ecg_signal"))


def write_rejects(rejects: DataFrame, root: str, pipeline: str, batch_id) -> str:
    """Rejected messages with coordinates, reason and original bytes."""
    path = batch_path(root, pipeline, batch_id)
    write_once(rejects.sparkSession, path,
               rejects.select("topic", "partition", "offset", "reason", "value").write.parquet)
    return path


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def feature_table_ddl(name: str, fmt: str = "parquet", location: str | None = None) -> str:
    cols = ",\n  ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in FEATURE_TABLE_SCHEMA.fields)
    where = f"\nLOCATION '{location}'" if location else ""
    nested = "\nOPTIONS (recursiveFileLookup 'true')" if fmt == "parquet" else ""
    return f"CREATE TABLE IF NOT EXISTS {name} (\n  {cols}\n) USING {fmt}{nested}{where}"


def ensure_feature_table(spark: SparkSession, name: str, fmt: str = "parquet",
                         location: str | None = None, namespace_location: str | None = None) -> None:
    """Create the namespace and the 56-column, unpartitioned feature table when absent.

    An existing table keeps its columns and rows.
    """
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0], namespace_location)
    spark.sql(feature_table_ddl(name, fmt, location))


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns: position (0-based), column_name, data_type."""
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def publish_to_log(messages: DataFrame, log_path: str, topic: str, current: DataFrame) -> DataFrame:
    """Append unkeyed messages to a file-backed log, continuing each partition's offsets.

    ``current`` is the log as it is. As a producer sends whole batches to one
    partition, each slice of the input (one task's messages) goes to one of the
    topic's existing partitions. Messages are numbered inside their slice, and
    slices follow one another from the partition's old end, so there are no
    gaps and no task sorts a partition. The numbered slices are checkpointed
    first, which fixes the offsets. Returns the appended rows with the other
    columns of ``messages``, which the log does not hold.
    """
    spark = messages.sparkSession
    ends = (current.where(F.col("topic") == topic).groupBy("partition")
            .agg((F.max("offset") + 1).alias("_end")).collect())
    ends = sorted((r["partition"], r["_end"]) for r in ends) or [(0, 0)]
    slots = spark.createDataFrame([(i, p, end) for i, (p, end) in enumerate(ends)],
                                  "_slot int, partition int, _end long")
    in_slice = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    others = [c for c in messages.columns if c not in LOG_SCHEMA.names]
    rows = (messages.select("value", *others, F.spark_partition_id().alias("_slice"), in_slice.alias("_row"))
            .checkpoint(eager=True))
    # One row per task from here on.
    counts = (rows.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_slot", F.pmod("_slice", F.lit(len(ends)))).join(F.broadcast(slots), "_slot"))
    earlier = Window.partitionBy("partition").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_slice", "partition",
                           (F.col("_end") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_start"))
    placed = rows.join(sized_broadcast(starts), "_slice").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_start") + F.col("_row")).alias("offset"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("timestamp"), F.lit(0).alias("timestampType"), *others)
    placed.select(*LOG_SCHEMA.names).write.mode("append").parquet(log_path)
    return placed


def write_files(files: DataFrame, root: str) -> None:
    """Write each row (path, content) as a file below ``root``, a shared folder; tasks write side by side.

    A path's scheme is left out: file:/data/a.hea becomes <root>/data/a.hea. A repeated task writes the same files again.
    """
    target = root if "://" in root else root.removeprefix("file:")

    def write(rows: Iterator[Row]) -> None:
        shared, base = fs.FileSystem.from_uri(target)
        for row in rows:
            path = f"{base}/{re.sub('^[a-z0-9]+:/*', '', row['path']).lstrip('/')}"
            shared.create_dir(path.rsplit("/", 1)[0])
            with shared.open_output_stream(path) as out:
                out.write(row["content"])

    files.select("path", "content").foreachPartition(write)


def write_log_kafka(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Publish unkeyed messages (a ``value`` column) to a Kafka topic with Spark's Kafka sink."""
    writer = (messages.select("value").write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_features_iceberg(spark: SparkSession, rows: DataFrame, table: str, pipeline: str, batch_id) -> None:
    """Append feature rows to an Iceberg table in one snapshot tagged with the batch.

    The tag is committed together with the rows, so a batch whose tag is
    already there is left out.
    """
    tag = f"{pipeline}:{batch_id}"
    tagged = spark.table(f"{table}.snapshots").where(F.col("summary")["beatline.batch"] == tag)
    if tagged.limit(1).count() == 0:
        (rows.select(*FEATURE_TABLE_SCHEMA.names).writeTo(table)
         .option("snapshot-property.beatline.batch", tag).append())
