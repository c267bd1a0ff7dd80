"""Profiles of the message log: quality, labels, resends, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.messages import finite, is_valid_signal, parse_iso_local


def signal_quality(parsed: DataFrame) -> DataFrame:
    """Per parsed message with a signal: length, missing and non-finite counts, range, flatness."""
    x = F.col("ecg_signal")
    fin = F.filter(x, finite)
    n = F.size(x)
    lo, hi = F.array_min(fin), F.array_max(fin)
    return parsed.where(x.isNotNull()).select(
        "topic", "partition", "offset",
        n.alias("n_values"),
        F.size(F.filter(x, lambda v: v.isNull())).alias("n_null"),
        F.size(F.filter(x, lambda v: F.isnan(v))).alias("n_nan"),
        F.size(F.filter(x, lambda v: F.abs(v) == F.lit(float("inf")))).alias("n_inf"),
        lo.alias("min_value"),
        hi.alias("max_value"),
        F.coalesce((n > 0) & (F.size(fin) == n) & (lo == hi), F.lit(False)).alias("flat"),
    )


def label_distribution(parsed: DataFrame) -> DataFrame:
    """Messages per exact label text (null its own group), valid signals, share of all rows."""
    total = parsed.count()
    counts = parsed.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(is_valid_signal(F.col("ecg_signal")).cast("long")).alias("valid_signals"),
    )
    return counts.withColumn("share", F.col("messages") / F.lit(float(max(total, 1))))


def replay_duplicates(log: DataFrame) -> DataFrame:
    """Groups of byte-identical payloads written more than once.

    Rows are grouped by the SHA-256 digest and length of the payload, so the
    shuffle moves 40 bytes per row instead of the payload; partial aggregation
    folds a heavily resent payload before the shuffle.
    """
    keyed = log.where(F.col("value").isNotNull()).select(
        F.sha2(F.col("value"), 256).alias("_digest"),
        F.length("value").alias("_len"),
        "partition", "offset", "timestamp",
    )
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    groups = keyed.groupBy("_digest", "_len").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies", "first_seen", "last_seen",
    )


def repeated_signals(parsed: DataFrame) -> DataFrame:
    """Labelled valid signals sent more than once, whatever their timestamps.

    Signals are grouped by label and a digest of their exact values (negative
    zero counted as zero), so arrays are not shuffled as keys.
    """
    x = F.col("ecg_signal")
    canon = F.array_join(F.transform(x, lambda v: (v + F.lit(0.0)).cast("string")), ",")
    keyed = parsed.where(is_valid_signal(x) & F.col("label").isNotNull()).select(
        "label", F.size(x).alias("n_values"), F.sha2(canon, 256).alias("_digest"),
        "timestamp", "partition", "offset",
    )
    groups = keyed.groupBy("label", "n_values", "_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("timestamp").alias("distinct_timestamps"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "label", "n_values", "copies", "distinct_timestamps",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def late_messages(parsed_with_broker_time: DataFrame, zone: str = "+01:00",
                  lateness_seconds: float = 60.0) -> DataFrame:
    """Messages whose producer time (wall clock at ``zone``) trails broker time by more than the lateness."""
    payload = parse_iso_local(F.col("timestamp"), zone)
    delay = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("payload_time"))) / 1e6
    return (parsed_with_broker_time
            .withColumn("payload_time", payload)
            .where(F.col("payload_time").isNotNull())
            .withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > lateness_seconds)
            .select("topic", "partition", "offset", "payload_time", "broker_time", "delay_seconds"))
