"""Jobs over recordings held as sample and annotation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import features, messages
from beatline.operators import recordings as rec
from beatline.operators import rhythm
from beatline.operators import segments as seg
from beatline.plans.ingest import new_workspace
from beatline.plans.signals import widen
from beatline.sources.tables import ecg_annotations, ecg_samples, recordings


def beat_segments(spark: SparkSession, folder: str, lead: int = 0, before: int = 100,
                  after: int = 100, length: int = 200) -> DataFrame:
    """A window of one lead around every annotation, labelled and edge-padded."""
    return seg.beat_segments(ecg_samples(spark, folder), ecg_annotations(spark, folder),
                             lead, before, after, length)


def segment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations that yield no segment, with the reason."""
    return seg.segment_rejects(ecg_samples(spark, folder), ecg_annotations(spark, folder))


def segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled segments per record and label."""
    return seg.segment_count(beat_segments(spark, folder))


def samples_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Lead-0 segments of the sample tables in message shape."""
    return seg.segments_as_messages(beat_segments(spark, folder))


def record_feature_rows(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features keyed by record and annotation, invalid segments with a reason)."""
    sig = F.col("ecg_signal")
    ok = messages.is_valid_signal(sig)
    valid = segments.where(ok)
    rows = widen(valid.withColumn("features", features.extract_features(sig)), "features",
                 ["record_id", "ann_idx", "label"])
    reason = (F.when(F.size(sig) < 28, F.lit("short_signal")).otherwise(F.lit("bad_value")))
    invalid = segments.where(~ok).select("record_id", "ann_idx", "sample_idx",
                                         F.col("label").alias("symbol"), reason.alias("reason"))
    return rows, invalid


def record_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 54 features of every annotated beat segment, keyed by record and annotation.

    Annotations left out (no samples in the window, or an invalid segment) are
    written with their reason to a reject folder of the run.
    """
    samples, annotations = ecg_samples(spark, folder), ecg_annotations(spark, folder)
    segments = seg.segments_as_messages(seg.beat_segments(samples, annotations)).checkpoint()
    rows, invalid = record_feature_rows(segments)
    ws = new_workspace(spark, "record-features")
    no_segment = seg.without_segment(samples, annotations, segments)
    no_segment.unionByName(invalid).write.mode("overwrite").parquet(f"{ws.rejects}/record_features")
    return rows


def rhythm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Rhythm episodes of each recording, such as atrial fibrillation, with beats and heart rate."""
    return rhythm.rhythm_episodes(ecg_annotations(spark, folder))


def heart_rate_variability(spark: SparkSession, folder: str) -> DataFrame:
    """How the time between normal beats varies, per recording and five minutes."""
    return rhythm.heart_rate_variability(ecg_annotations(spark, folder))


def holter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording hour by hour: beats, heart rate, longest interval, ectopic beats, couplets and runs."""
    return rhythm.hourly_report(ecg_annotations(spark, folder))


def lead_select(spark: SparkSession, folder: str, lead: int = 0) -> DataFrame:
    """One lead of every recording as a one-channel sample table."""
    return rec.lead_select(ecg_samples(spark, folder), lead)


def teager_window(spark: SparkSession, folder: str, lead: int = 0) -> DataFrame:
    """Teager-Kaiser energy at every sample of a lead from its neighbouring positions."""
    return rec.teager_window(ecg_samples(spark, folder), lead)


def signal_stats_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Nine statistics per record and lead of the sample table."""
    return rec.signal_stats_grouped(ecg_samples(spark, folder))


def signal_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median per record and lead within 0.01 % of the rank."""
    return rec.signal_median_approx(ecg_samples(spark, folder))


def record_bandpass(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-phase band-pass along whole recordings, run by run of usable samples."""
    return rec.record_bandpass(ecg_samples(spark, folder))


def record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage, gaps, repeats, missing values and range per record and lead."""
    return rec.record_summary(ecg_samples(spark, folder), recordings(spark, folder))


def annotation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Marks per record and symbol with their span and notes."""
    return rec.annotation_summary(ecg_annotations(spark, folder))


# DuckDB SQL over the tables (registered as views by name) stating what each
# job returns; the tests compare the jobs with it.

LEAD_SELECT_SQL = """
SELECT DISTINCT ON (record_id, sample_idx) record_id, sample_idx, value
FROM ecg_samples WHERE lead = 0
"""

SEGMENT_COUNT_SQL = """
SELECT record_id, label, count(*) AS segments FROM (
  SELECT DISTINCT a.record_id, a.ann_idx, a.symbol AS label FROM ecg_annotations a
  WHERE EXISTS (SELECT 1 FROM ecg_samples s WHERE s.record_id = a.record_id AND s.lead = 0
                AND s.sample_idx BETWEEN a.sample_idx - 100 AND a.sample_idx + 99))
GROUP BY record_id, label
"""

SEGMENT_REJECTS_SQL = """
SELECT DISTINCT a.record_id, a.ann_idx, a.sample_idx, a.symbol,
  CASE WHEN EXISTS (SELECT 1 FROM ecg_samples s WHERE s.record_id = a.record_id AND s.lead = 0)
       THEN 'no_samples_in_window' ELSE 'unknown_record' END AS reason
FROM ecg_annotations a
WHERE NOT EXISTS (SELECT 1 FROM ecg_samples s WHERE s.record_id = a.record_id AND s.lead = 0
                  AND s.sample_idx BETWEEN a.sample_idx - 100 AND a.sample_idx + 99)
"""

ANNOTATION_SUMMARY_SQL = """
SELECT record_id, symbol, count(*) AS marks, min(sample_idx) AS first_sample,
       max(sample_idx) AS last_sample, count(aux_note) AS with_note
FROM (SELECT DISTINCT ON (record_id, ann_idx) * FROM ecg_annotations)
GROUP BY record_id, symbol
"""

RECORD_SUMMARY_SQL = """
WITH pos AS (
  SELECT record_id, lead, sample_idx, count(*) AS c, any_value(value) AS value
  FROM ecg_samples GROUP BY record_id, lead, sample_idx)
SELECT p.record_id, p.lead, r.sig_name[p.lead + 1] AS lead_name, count(*) AS n_positions,
       sum(c) - count(*) AS repeated_rows, min(sample_idx) AS first_sample, max(sample_idx) AS last_sample,
       max(sample_idx) - min(sample_idx) + 1 - count(*) AS missing_positions,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value, count(*) / 360.0 AS duration_s
FROM pos p LEFT JOIN recordings r ON r.record_id = p.record_id
GROUP BY p.record_id, p.lead, r.sig_name
"""

TEAGER_WINDOW_SQL = """
WITH s AS (SELECT DISTINCT ON (record_id, sample_idx) record_id, sample_idx, value
           FROM ecg_samples WHERE lead = 0)
SELECT s.record_id, s.sample_idx, s.value * s.value - p.value * n.value AS teager
FROM s LEFT JOIN s p ON p.record_id = s.record_id AND p.sample_idx = s.sample_idx - 1
       LEFT JOIN s n ON n.record_id = s.record_id AND n.sample_idx = s.sample_idx + 1
"""

SIGNAL_STATS_GROUPED_SQL = """
WITH d AS (SELECT DISTINCT ON (record_id, lead, sample_idx) record_id, lead, value FROM ecg_samples),
v AS (SELECT record_id, lead, CASE WHEN isnan(value) THEN NULL ELSE value END AS x FROM d),
m AS (SELECT record_id, lead, count(x) AS n, avg(x) AS mean, max(x) AS mx, min(x) AS mn,
             median(x) AS median, sum(x * x) AS energy, sum(abs(x)) AS s
      FROM v GROUP BY record_id, lead),
c AS (SELECT v.record_id, v.lead, avg(pow(x - m.mean, 2)) AS m2, avg(pow(x - m.mean, 3)) AS m3,
             avg(pow(x - m.mean, 4)) AS m4,
             sum(CASE WHEN x <> 0 THEN abs(x) / m.s * ln(abs(x) / m.s) ELSE 0 END) AS plogp
      FROM v JOIN m ON m.record_id = v.record_id AND m.lead = v.lead GROUP BY v.record_id, v.lead)
SELECT m.record_id, m.lead, n, mean, sqrt(m2) AS std, mx AS max, mn AS min, median, energy,
       CASE WHEN s > 0 THEN -plogp END AS entropy,
       CASE WHEN mx <> mn THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN mx <> mn THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c ON c.record_id = m.record_id AND c.lead = m.lead
"""

HOLTER_REPORT_SQL = """
WITH b AS (
  SELECT *, sample_idx - lag(sample_idx) OVER w AS gap, row_number() OVER w AS nr,
         sample_idx - ((sample_idx % 1296000) + 1296000) % 1296000 AS hour_start, symbol IN ('V', 'E') AS v
  FROM (SELECT DISTINCT ON (record_id, ann_idx) * FROM ecg_annotations)
  WHERE symbol IN ('N', 'L', 'R', 'A', 'a', 'J', 'S', 'V', 'F', 'e', 'j', 'E', '/', 'f', 'Q')
  WINDOW w AS (PARTITION BY record_id ORDER BY sample_idx, ann_idx)),
r AS (
  SELECT record_id, first(hour_start ORDER BY nr) AS hour_start, count(*) AS n
  FROM (SELECT *, nr - row_number() OVER (PARTITION BY record_id ORDER BY nr) AS run FROM b WHERE v)
  GROUP BY record_id, run),
h AS (
  SELECT record_id, hour_start, count(*) FILTER (WHERE n = 2) AS couplets, count(*) FILTER (WHERE n > 2) AS runs,
         max(n) AS longest_run FROM r GROUP BY record_id, hour_start)
SELECT b.record_id, b.hour_start, count(*) AS beats,
       CASE WHEN avg(gap) > 0 THEN 21600 / avg(gap) END AS mean_bpm, max(gap) / 360.0 AS longest_interval_s,
       count(*) FILTER (WHERE v) AS ventricular,
       count(*) FILTER (WHERE symbol IN ('A', 'a', 'J', 'S')) AS supraventricular,
       coalesce(any_value(couplets), 0) AS couplets, coalesce(any_value(runs), 0) AS runs,
       coalesce(any_value(longest_run), 0) AS longest_run
FROM b LEFT JOIN h ON h.record_id = b.record_id AND h.hour_start = b.hour_start
GROUP BY b.record_id, b.hour_start
"""
