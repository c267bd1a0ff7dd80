"""Per-message jobs over the signal topic: parsing, profiles and the feature maths.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The work is per row and narrow: one scan of the log with the topic
filter pushed into Parquet, built-in expressions, and for the filter and the
wavelets one Arrow-batched Python step. Nothing here shuffles except the
profiles that group rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import arrays, dsp, features, messages
from beatline.functions.stats import array_stats_array, with_array_stats
from beatline.operators import messages as msg_ops
from beatline.schemas import FEATURE_COLUMNS, N_FEATURES, TOPIC
from beatline.sources.tables import signal_log

COORDS = ["topic", "partition", "offset"]


def topic_log(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    return signal_log(spark, folder).where(F.col("topic") == topic)


def parsed_topic(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    return messages.parse_messages(topic_log(spark, folder, topic))


def valid_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages of the topic whose signal can be filtered."""
    return (messages.parse_with_reason(topic_log(spark, folder), COORDS)
            .where(F.col("reason").isNull()).drop("reason"))


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every log payload as UTF-8 text, beside its coordinates."""
    return signal_log(spark, folder).select(*COORDS, messages.decode_payload(F.col("value")).alias("text"))


def message_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of the topic parsed permissively with the fixed schema."""
    return parsed_topic(spark, folder)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot yield features, with the first failing reason and their bytes."""
    return (messages.with_reject_reason(topic_log(spark, folder))
            .where(F.col("reason").isNotNull())
            .select(*COORDS, "reason", "value"))


def iso_timestamp(spark: SparkSession, folder: str, zone: str = "+01:00") -> DataFrame:
    """Broker times written the way the producer stamps messages, at wall-clock zone ``zone``."""
    return signal_log(spark, folder).select(
        *COORDS, messages.iso_timestamp(F.col("timestamp"), zone).alias("stamp"))


def signal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, missing and non-finite values, range and flatness of each parsed signal."""
    return msg_ops.signal_quality(parsed_topic(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and valid signals per exact label."""
    return msg_ops.label_distribution(parsed_topic(spark, folder))


def replay_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads written to the topic more than once, byte for byte."""
    return msg_ops.replay_duplicates(topic_log(spark, folder))


def repeated_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled signals the producer sent again with new timestamps."""
    return msg_ops.repeated_signals(parsed_topic(spark, folder))


def late_messages(spark: SparkSession, folder: str, zone: str = "+01:00",
                  lateness_seconds: float = 60.0) -> DataFrame:
    """Messages whose producer time is much older than the broker time."""
    log = topic_log(spark, folder).withColumnRenamed("timestamp", "broker_time")
    parsed = messages.parse_messages(log, keep=COORDS + ["broker_time"])
    return msg_ops.late_messages(parsed, zone, lateness_seconds)


def pad_edge(spark: SparkSession, folder: str, length: int = 200) -> DataFrame:
    """Each non-empty signal padded on the right with its last value."""
    x = F.col("ecg_signal")
    return (parsed_topic(spark, folder).where(x.isNotNull() & (F.size(x) > 0))
            .select(*COORDS, arrays.pad_edge(x, length).alias("padded")))


def pad_zero(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Each signal padded on the right with zeros."""
    x = F.col("ecg_signal")
    return (parsed_topic(spark, folder).where(x.isNotNull())
            .select(*COORDS, arrays.pad_zero(x, length).alias("padded")))


def teager_array(spark: SparkSession, folder: str) -> DataFrame:
    """Teager-Kaiser energy of each signal at its interior points."""
    x = F.col("ecg_signal")
    return parsed_topic(spark, folder).where(x.isNotNull()).select(*COORDS, arrays.teager(x).alias("teager"))


def signal_stats_array(spark: SparkSession, folder: str) -> DataFrame:
    """The nine statistics of each raw valid signal."""
    stats = with_array_stats(valid_signals(spark, folder), "ecg_signal")
    return stats.select(*COORDS, *dsp.STAT_NAMES)


def bandpass(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid signal after the zero-phase band-pass filter."""
    return valid_signals(spark, folder).select(
        *COORDS, features.bandpass(F.col("ecg_signal")).alias("filtered"))


def wavelet_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-level Daubechies-4 coefficients of each filtered signal, one row per band."""
    names = F.array(*[F.lit(n) for n in dsp.BAND_NAMES])
    coeffs = bandpass(spark, folder).select(
        *COORDS, features.wavelet_decompose(F.col("filtered")).alias("bands"))
    # A plain posexplode would first compute all decompositions once more, to leave out empty ones; there are none.
    exploded = coeffs.select(*COORDS, F.posexplode_outer("bands").alias("position", "coefficients"))
    return exploded.select(*COORDS, F.col("position").cast("int").alias("position"),
                           F.element_at(names, F.col("position") + 1).alias("band"), "coefficients")


def _decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return bandpass(spark, folder).select(
        *COORDS, "filtered", features.wavelet_decompose(F.col("filtered")).alias("bands"))


def detail_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The detail bands used as features, cD6 down to cD2, of each decomposition."""
    dec = _decomposition(spark, folder)
    return dec.select(*COORDS, *[F.get(F.col("bands"), pos).alias(dsp.BAND_NAMES[pos])
                                 for pos in dsp.FEATURE_BANDS])


def wavelet_features(spark: SparkSession, folder: str) -> DataFrame:
    """Nine statistics of each of the five detail bands: 45 values per message."""
    df = detail_bands(spark, folder)
    names = [dsp.BAND_NAMES[pos] for pos in dsp.FEATURE_BANDS]
    for name in names:
        df = array_stats_array(df, name, f"_s_{name}")
    return df.select(*COORDS, F.concat(*[F.col(f"_s_{n}") for n in names]).alias("wavelet_features"))


def teager_features(spark: SparkSession, folder: str) -> DataFrame:
    """Nine statistics of the Teager energy of each filtered signal zero-padded to 100 values."""
    stats = bandpass(spark, folder).select(*COORDS, features.teager_stats(F.col("filtered")).alias("_stats"))
    return stats.select(*COORDS, *[F.get("_stats", i).alias(name) for i, name in enumerate(dsp.STAT_NAMES)])


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The 54 features of each valid signal, computed in one fused Python step."""
    return valid_signals(spark, folder).select(
        *COORDS, features.extract_features(F.col("ecg_signal")).alias("features"))


def widen(df: DataFrame, array_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Spread a feature array into feature_0 .. feature_53; missing elements give null."""
    keep = keep if keep is not None else ["timestamp", "label"]
    return df.select(*keep, *[F.get(F.col(array_col), i).alias(FEATURE_COLUMNS[i])
                              for i in range(N_FEATURES)])


def feature_rows(parsed_valid: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed valid messages to (keep..., feature_0..feature_53)."""
    with_f = parsed_valid.withColumn("features", features.extract_features(F.col("ecg_signal")))
    return widen(with_f, "features", keep)


def feature_widen(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-table rows: timestamp, label and the 54 features as columns."""
    return feature_rows(valid_signals(spark, folder), ["timestamp", "label"])


# DuckDB SQL over the tables (registered as views by name) stating what a job
# returns; the tests compare the job with it.

REPLAY_DUPLICATES_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM signal_log WHERE topic = 'ecg-signals' AND value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""
