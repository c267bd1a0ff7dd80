"""Jobs over the log's offsets and the pipelines' saved cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import offsets as off
from beatline.schemas import TOPIC
from beatline.session import new_run_dir
from beatline.sinks.store import PipelineState
from beatline.sources import log as logsrc
from beatline.sources.tables import log_cursors, signal_log

LOG_OUT = ["topic", "partition", "offset", "key", "value", "timestamp"]


def log_range_scan(spark: SparkSession, folder: str, topic: str = TOPIC,
                   starts: dict[int, int] | None = None, ends: dict[int, int] | None = None) -> DataFrame:
    """One topic between per-partition start offsets (default earliest) and ends (default the end, fixed now)."""
    log = signal_log(spark, folder)
    bounds = logsrc.fixed_bounds(log, topic)
    return logsrc.range_scan(log, topic, logsrc.scan_ranges(bounds, starts, ends)).select(*LOG_OUT)


def current_cursors(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Each pipeline's position per partition, partitions never saved starting at their smallest offset."""
    log = signal_log(spark, folder)
    bounds = off.partition_bounds(log.where(F.col("topic") == topic))
    return off.current_cursors(log_cursors(spark, folder), bounds, topic)


def resume_unread(spark: SparkSession, folder: str, pipeline: str = "combined", topic: str = TOPIC) -> DataFrame:
    """Log rows the pipeline has not read yet, up to each partition's end fixed at the start."""
    log = signal_log(spark, folder)
    ends = logsrc.fixed_bounds(log, topic)
    return off.unread(log, log_cursors(spark, folder), pipeline, topic, ends).select(*LOG_OUT)


def next_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of the log, one past the largest offset."""
    return off.next_offsets(signal_log(spark, folder))


def advance_offsets(spark: SparkSession, folder: str, pipeline: str = "combined", topic: str = TOPIC) -> DataFrame:
    """The pipeline's cursor after reading its unread rows, saved as one new save."""
    log = signal_log(spark, folder)
    cursors = log_cursors(spark, folder)
    ends = logsrc.fixed_bounds(log, topic)
    batch = off.unread(log, cursors, pipeline, topic, ends)
    merged = off.advance(cursors, batch, pipeline, topic).checkpoint(eager=True)
    state = PipelineState(spark, f"{new_run_dir(spark, 'advance-offsets')}/state", history=cursors)
    positions = {r.partition: r.next_offset for r in merged.collect()}  # one row per partition of the topic
    state.save_cursor(positions, pipeline, topic, 0)
    return merged


def consumer_lag(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """How far each pipeline's cursor trails the end of each partition."""
    return off.consumer_lag(signal_log(spark, folder), log_cursors(spark, folder), topic)


def offsets_for_time(spark: SparkSession, folder: str, topic: str = TOPIC,
                     at: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Per partition, the first offset at or after broker time ``at``."""
    return off.offsets_for_time(signal_log(spark, folder), topic, at)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return off.offset_gaps(signal_log(spark, folder))


# DuckDB SQL over the tables (registered as views by name) stating what each
# job returns; the tests compare the jobs with it.

LOG_RANGE_SCAN_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp"
FROM signal_log WHERE topic = 'ecg-signals'
"""

NEXT_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset
FROM signal_log GROUP BY topic, "partition"
"""

OFFSETS_FOR_TIME_SQL = """
SELECT topic, "partition",
       coalesce(min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' THEN "offset" END),
                max("offset") + 1) AS "offset"
FROM signal_log WHERE topic = 'ecg-signals' GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM signal_log)
WHERE "offset" - prev > 1
"""

RESUME_UNREAD_SQL = """
WITH cur AS (
  SELECT "partition", arg_max(next_offset, saved_at) AS nx FROM log_cursors
  WHERE pipeline = 'combined' AND topic = 'ecg-signals' GROUP BY "partition")
SELECT s.topic, s."partition", s."offset", s.key, s.value, s."timestamp"
FROM signal_log s LEFT JOIN cur ON cur."partition" = s."partition"
WHERE s.topic = 'ecg-signals' AND (cur.nx IS NULL OR s."offset" >= cur.nx)
"""

CURRENT_CURSORS_SQL = """
WITH latest AS (
  SELECT pipeline, topic, "partition", arg_max(next_offset, saved_at) AS next_offset, max(saved_at) AS saved_at
  FROM log_cursors WHERE topic = 'ecg-signals' GROUP BY pipeline, topic, "partition"),
parts AS (
  SELECT topic, "partition", min("offset") AS start_offset FROM signal_log
  WHERE topic = 'ecg-signals' GROUP BY topic, "partition"),
pairs AS (
  SELECT p.pipeline, parts.topic, parts."partition", parts.start_offset
  FROM (SELECT DISTINCT pipeline FROM log_cursors) p CROSS JOIN parts)
SELECT coalesce(pairs.pipeline, latest.pipeline) AS pipeline, 'ecg-signals' AS topic,
       coalesce(pairs."partition", latest."partition") AS "partition",
       coalesce(latest.next_offset, pairs.start_offset) AS next_offset, latest.saved_at
FROM pairs FULL OUTER JOIN latest
  ON pairs.pipeline = latest.pipeline AND pairs."partition" = latest."partition"
"""

CONSUMER_LAG_SQL = """
WITH parts AS (
  SELECT "partition", min("offset") AS lo, max("offset") + 1 AS end_offset FROM signal_log
  WHERE topic = 'ecg-signals' GROUP BY "partition"),
latest AS (
  SELECT pipeline, "partition", arg_max(next_offset, saved_at) AS nx FROM log_cursors
  WHERE topic = 'ecg-signals' GROUP BY pipeline, "partition"),
pos AS (
  SELECT p.pipeline, parts."partition", coalesce(l.nx, parts.lo) AS next_offset, parts.end_offset
  FROM (SELECT DISTINCT pipeline FROM log_cursors) p CROSS JOIN parts
  LEFT JOIN latest l ON l.pipeline = p.pipeline AND l."partition" = parts."partition")
SELECT pos.pipeline, 'ecg-signals' AS topic, pos."partition", pos.next_offset, pos.end_offset,
       count(s."offset") AS unread_rows, min(s."timestamp") AS oldest_unread
FROM pos LEFT JOIN signal_log s
  ON s.topic = 'ecg-signals' AND s."partition" = pos."partition" AND s."offset" >= pos.next_offset
GROUP BY pos.pipeline, pos."partition", pos.next_offset, pos.end_offset
"""
