"""Streaming jobs over the file-backed copy of the signal topic, run until all rows are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.plans.ingest import new_workspace
from beatline.schemas import TOPIC
from beatline.sinks.feature_table import appended_features
from beatline.sources.log import stream_log_files
from beatline.streaming import ingest as streaming


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    # A table is a file or a folder of files. Spark streams from a single file only by a pattern.
    return stream_log_files(spark, f"{folder.rstrip('/')}/{{signal_log}}.parquet")


def ingest_stream(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """The combined ingest as a stream from the earliest offsets; the rows it put in the feature table."""
    ws = new_workspace(spark, "ingest-stream")
    query = streaming.run_combined_stream(spark, _log_stream(spark, folder), ws, "stream", topic)
    query.awaitTermination()
    return appended_features(spark, ws.table, "stream")


def raw_archive_stream(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Every message of the topic archived as parsed fields by a checkpointed stream."""
    ws = new_workspace(spark, "raw-archive-stream")
    query = streaming.run_raw_archive_stream(_log_stream(spark, folder), ws.archive,
                                             f"{ws.root}/checkpoints/raw", topic)
    query.awaitTermination()
    return streaming.read_archive(spark, ws.archive)


def _counted(spark: SparkSession, counts: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    ws = new_workspace(spark, kind)
    query = streaming.run_counts(counts, f"{ws.root}/counts", f"{ws.root}/checkpoints/counts")
    query.awaitTermination()
    return streaming.read_counts(spark, f"{ws.root}/counts", counts.schema, keys)


def messages_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Log traffic per topic and one-minute window of broker time, counted by a stream."""
    counts = streaming.minute_traffic(_log_stream(spark, folder))
    return _counted(spark, counts, "messages-per-minute", ["topic", "window_start"])


def stream_rejects_by_reason(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Messages the streaming ingest rejects, per reason and minute, to watch producer health."""
    counts = streaming.minute_rejects(_log_stream(spark, folder), topic)
    return _counted(spark, counts, "stream-rejects", ["window_start", "reason"])
