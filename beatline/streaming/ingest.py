"""Structured Streaming jobs over the message log.

Progress lives in each query's checkpoint folder. ``foreachBatch`` sinks write
one folder per micro-batch id and overwrite only it, so a micro-batch replayed
after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatline.functions import messages
from beatline.plans.ingest import Workspace, write_batch
from beatline.schemas import MESSAGE_SCHEMA, TOPIC
from beatline.sinks.store import read_or_empty


def start(writer, trigger: str | None):
    """Start a stream writer once-available (None) or every ``trigger`` (e.g. '1 minute')."""
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def combined_batch_writer(spark: SparkSession, ws: Workspace, pipeline: str, topic: str):
    """The per-micro-batch work of the combined ingest: archive, rejects, feature table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch.where(F.col("topic") == topic), ws, pipeline, batch_id, ("raw", "features"))
    return write


def run_combined_stream(spark: SparkSession, log_stream: DataFrame, ws: Workspace, pipeline: str = "stream",
                        topic: str = TOPIC, trigger: str | None = None):
    """Run the combined ingest as a stream; returns the started query."""
    ws.ensure_table(spark)
    writer = (log_stream.writeStream
              .option("checkpointLocation", f"{ws.root}/checkpoints/{pipeline}")
              .foreachBatch(combined_batch_writer(spark, ws, pipeline, topic)))
    return start(writer, trigger)


def run_raw_archive_stream(log_stream: DataFrame, archive: str, checkpoint: str, topic: str = TOPIC,
                           trigger: str | None = None):
    """Archive parsed fields with coordinates through the exactly-once JSON file sink."""
    parsed = messages.parse_messages(log_stream.where(F.col("topic") == topic))
    writer = (parsed.writeStream.format("json").option("path", archive)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The streamed archive read back through the file sink's commit log."""
    schema = "topic string, partition int, offset bigint, " + MESSAGE_SCHEMA.simpleString()[7:-1].replace(":", " ")
    return spark.read.schema(schema).json(archive)


def minute_traffic(log_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rows, null payloads and payload bytes per topic and one-minute window of broker time."""
    src = log_stream.withWatermark("timestamp", watermark) if watermark else log_stream
    return (src.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("value").isNull().cast("long")).alias("null_payloads"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"))
            .select("topic", F.col("w.start").alias("window_start"), "messages", "null_payloads", "payload_bytes"))


def minute_rejects(log_stream: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Messages that cannot yield features, per reason and one-minute window of broker time."""
    rejects = messages.with_reject_reason(log_stream.where(F.col("topic") == topic)).where(F.col("reason").isNotNull())
    return (rejects.groupBy(F.window("timestamp", "1 minute").alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects"))
            .select(F.col("w.start").alias("window_start"), "reason", "rejects"))


def run_counts(counts: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Keep windowed counts in the checkpoint's state; each micro-batch writes its updated windows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/{batch_id}")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, trigger)


def read_counts(spark: SparkSession, out: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Final counts, with the columns of ``schema``: for every key, the row of the latest micro-batch that updated it.

    A log without messages has no micro-batches, so there may be no files.
    """
    rows = read_or_empty(spark, out, StructType([*schema.fields, StructField("batch_id", LongType())]))
    values = [c for c in schema.names if c not in keys]
    latest = F.max_by(F.struct(*values), "batch_id")
    return rows.groupBy(*keys).agg(latest.alias("_l")).select(*keys, "_l.*")
