"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def signal_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log, one row per (topic, partition, offset)."""
    return read_table(spark, folder, "signal_log")


def ecg_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings in long form: record_id, lead, sample_idx, value."""
    return read_table(spark, folder, "ecg_samples")


def ecg_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Beat and rhythm marks: record_id, ann_idx, sample_idx, symbol, ..."""
    return read_table(spark, folder, "ecg_annotations")


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Record headers, one row per record."""
    return read_table(spark, folder, "recordings")


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """A record directory as a binary-file listing: path, modificationTime, length, content."""
    return read_table(spark, folder, "record_files")


def log_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """History of saved consumer positions."""
    return read_table(spark, folder, "log_cursors")


def feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows earlier runs appended to the feature table."""
    return read_table(spark, folder, "feature_history")
