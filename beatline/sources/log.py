"""The message log as a batch or streaming source.

Two backings share one column layout (key, value, topic, partition, offset,
timestamp, timestampType): a Kafka topic, read with Spark's Kafka source, and a
file-backed copy of it, a folder of Parquet files with the same columns.
``FileLog`` and ``KafkaLog`` give an ingest the same two reads: all rows past
the saved positions, and the rows of fixed offset ranges.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.offsets import in_ranges, partition_bounds, past_positions
from beatline.schemas import LOG_SCHEMA

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed log as a batch DataFrame."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def stream_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed log as a stream, from the earliest files; new files arrive as new rows.

    ``path`` names a folder of Parquet files or, as a pattern, also a single file.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Per-partition offsets in the Kafka source's JSON form."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_log_kafka(spark: SparkSession, servers: str, topic: str,
                   start: dict[int, int] | None = None, end: dict[int, int] | None = None,
                   options: dict | None = None) -> DataFrame:
    """A Kafka topic between per-partition offsets as a batch (start inclusive, end exclusive).

    With ``start``, only its partitions are read; an offset of -2 stands for the earliest.
    """
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
    if start:
        reader = (reader.option("assign", json.dumps({topic: sorted(start)}))
                  .option("startingOffsets", kafka_offsets_json(topic, start)))
    else:
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
    reader = reader.option("endingOffsets", kafka_offsets_json(topic, end) if end else "latest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_log_kafka(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream from the earliest offsets; progress lives in the query's checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def fixed_bounds(log: DataFrame, topic: str) -> DataFrame:
    """Per-partition (start_offset, end_offset) of ``topic``, computed once and checkpointed.

    The checkpoint cuts the lineage, so later actions see the same ends even
    when rows are appended to the log in the meantime.
    """
    return partition_bounds(log.where(F.col("topic") == topic)).checkpoint(eager=True)


def ranges_of(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """Offset ranges (partition, start_offset, end_offset) as a mapping: one entry per partition of a topic."""
    return {r.partition: (r.start_offset, r.end_offset)
            for r in ranges.select("partition", "start_offset", "end_offset").collect()}


def range_scan(log: DataFrame, topic: str, ranges: DataFrame) -> DataFrame:
    """Rows of ``topic`` with start_offset <= offset < end_offset of their partition's range.

    ``ranges`` is (partition, start_offset, end_offset), one row per partition;
    partitions without a range give no rows. Topic and offsets are pushed into
    the Parquet scan.
    """
    return FileLog(log).between(topic, ranges_of(ranges))


@dataclass
class FileLog:
    """A file-backed log read by position or by range."""

    rows: DataFrame

    def after(self, topic: str, positions: dict[int, int]) -> DataFrame:
        """Rows at or past each partition's position; partitions without one from their start."""
        return self.rows.where((F.col("topic") == topic) & past_positions(positions))

    def between(self, topic: str, ranges: dict[int, tuple[int, int]]) -> DataFrame:
        """Rows of the given offset range of each partition."""
        return self.rows.where((F.col("topic") == topic) & in_ranges(ranges))


@dataclass
class KafkaLog:
    """A Kafka topic read by position or by range.

    The broker is asked for the topic's partitions at every read, so new ones
    are read from their first message.
    """

    spark: SparkSession
    servers: str
    options: dict = field(default_factory=dict)

    def partitions(self, topic: str) -> list[int]:
        """The topic's present partitions."""
        kafka = self.spark._jvm.org.apache.kafka
        settings = {k.removeprefix("kafka."): v for k, v in self.options.items() if k.startswith("kafka.")}
        settings["bootstrap.servers"] = self.servers
        raw = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(settings, raw, raw)
        try:
            return sorted(p.partition() for p in consumer.partitionsFor(topic))
        finally:
            consumer.close()

    def after(self, topic: str, positions: dict[int, int]) -> DataFrame:
        start = {p: positions.get(p, -2) for p in self.partitions(topic)}
        return read_log_kafka(self.spark, self.servers, topic, start, options=self.options)

    def between(self, topic: str, ranges: dict[int, tuple[int, int]]) -> DataFrame:
        return read_log_kafka(self.spark, self.servers, topic, {p: r[0] for p, r in ranges.items()},
                              {p: r[1] for p, r in ranges.items()}, self.options)


def scan_ranges(bounds: DataFrame, starts: dict[int, int] | None = None,
                ends: dict[int, int] | None = None) -> DataFrame:
    """Ranges from fixed bounds, with optional per-partition start and end overrides."""
    def override(mapping, default):
        if not mapping:
            return default
        keys = [F.lit(int(k)) for k in mapping]
        vals = [F.lit(int(v)).cast("long") for v in mapping.values()]
        lookup = F.map_from_arrays(F.array(*keys), F.array(*vals))
        return F.coalesce(F.element_at(lookup, F.col("partition")), default)
    return bounds.select(
        "partition",
        override(starts, F.col("start_offset")).alias("start_offset"),
        override(ends, F.col("end_offset")).alias("end_offset"),
    )
