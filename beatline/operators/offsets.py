"""Log offsets and consumer cursors.

A cursor save writes at most one row per partition, all with one saved_at; a
partition's position is its row in the latest save that includes it. All the
operators here aggregate per (pipeline, topic, partition), whose row count is
bounded by the topic's partition count, so the cursor side of a join is small
and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.joins import sized_broadcast


def any_of(conditions: list[Column]) -> Column:
    """The conditions joined by OR as a balanced tree, so that thousands of partitions give a shallow expression."""
    if not conditions:
        return F.lit(False)
    while len(conditions) > 1:
        pairs = zip(conditions[::2], conditions[1::2])
        rest = conditions[-1:] if len(conditions) % 2 else []
        conditions = [a | b for a, b in pairs] + rest
    return conditions[0]


def in_ranges(ranges: dict[int, tuple[int, int]]) -> Column:
    """Whether a log row lies in its partition's range (start inclusive, end exclusive).

    The bounds are literals, which a Parquet scan uses to skip row groups.
    """
    return any_of([(F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end)
                   for p, (start, end) in sorted(ranges.items())])


def past_positions(positions: dict[int, int]) -> Column:
    """Whether a log row lies at or after its partition's position; partitions without one count whole."""
    if not positions:
        return F.lit(True)
    behind = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in sorted(positions.items())]
    return any_of(behind + [~F.col("partition").isin(sorted(positions))])


def positions_of(cursors: DataFrame, pipeline: str, topic: str) -> dict[int, int]:
    """A pipeline's position per partition of the topic: at most one entry per partition."""
    own = cursors.where((F.col("pipeline") == pipeline) & (F.col("topic") == topic))
    return {r.partition: r.next_offset for r in latest_cursors(own).collect()}


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """Per (pipeline, topic, partition), next_offset and saved_at of its latest save."""
    latest = F.max_by(F.struct("next_offset", "saved_at"), "saved_at")
    return (cursors.groupBy("pipeline", "topic", "partition").agg(latest.alias("_l"))
            .select("pipeline", "topic", "partition",
                    F.col("_l.next_offset").alias("next_offset"), F.col("_l.saved_at").alias("saved_at")))


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset and end (largest offset plus one)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))


def next_offsets(batch: DataFrame) -> DataFrame:
    """Per topic partition present in a batch, one past its largest offset."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def pipeline_partitions(cursors: DataFrame, bounds: DataFrame, topic: str) -> DataFrame:
    """Every pipeline of the cursor history paired with every partition of ``topic``.

    An equi-join on topic; the pipeline list (one row per pipeline) is
    broadcast after a size check.
    """
    pipes = cursors.select("pipeline").distinct().withColumn("topic", F.lit(topic))
    return sized_broadcast(pipes).join(bounds.where(F.col("topic") == topic), "topic")


def current_cursors(cursors: DataFrame, bounds: DataFrame, topic: str) -> DataFrame:
    """Each pipeline's position per partition of the topic, from the save history.

    Partitions come from the log and from the pipeline's own saves for the
    topic; a partition never saved starts at its smallest offset with null
    saved_at. A saved position is kept even when it lies past the end.
    """
    latest = latest_cursors(cursors.where(F.col("topic") == topic))
    pairs = pipeline_partitions(cursors, bounds, topic).select("pipeline", "topic", "partition", "start_offset")
    joined = pairs.join(latest, ["pipeline", "topic", "partition"], "full_outer")
    return joined.select(
        "pipeline", "topic", "partition",
        F.coalesce(F.col("next_offset"), F.col("start_offset")).alias("next_offset"),
        "saved_at",
    )


def unread(log: DataFrame, cursors: DataFrame, pipeline: str, topic: str,
           ends: DataFrame | None = None) -> DataFrame:
    """Rows of ``topic`` at or after the pipeline's cursor, and before ``ends`` when given.

    ``ends`` (topic, partition, end_offset) fixes where each partition stops, so
    rows appended after the ends were taken are not returned.
    """
    rows = log.where((F.col("topic") == topic) & past_positions(positions_of(cursors, pipeline, topic)))
    if ends is not None:
        stops = ends.where(F.col("topic") == topic).select("partition", "end_offset").collect()
        rows = rows.where(any_of([(F.col("partition") == r.partition) & (F.col("offset") < r.end_offset)
                                  for r in stops]))
    return rows


def advance(cursors: DataFrame, batch: DataFrame, pipeline: str, topic: str) -> DataFrame:
    """New cursor: the greater of the old position and the batch's largest offset plus one.

    Partitions the batch did not touch keep their old position; an empty batch
    changes nothing.
    """
    own = cursors.where((F.col("pipeline") == pipeline) & (F.col("topic") == topic))
    old = latest_cursors(own).select("partition", F.col("next_offset").alias("_old"))
    new = next_offsets(batch.where(F.col("topic") == topic)).select("partition", F.col("next_offset").alias("_new"))
    merged = old.join(new, "partition", "full_outer")
    return merged.select(
        F.lit(pipeline).alias("pipeline"), F.lit(topic).alias("topic"), "partition",
        F.greatest(F.col("_old"), F.col("_new")).alias("next_offset"),
    )


def consumer_lag(log: DataFrame, cursors: DataFrame, topic: str) -> DataFrame:
    """Per pipeline and partition of the topic: cursor, end, unread rows, oldest unread broker time."""
    topic_log = log.where(F.col("topic") == topic)
    bounds = partition_bounds(topic_log)
    latest = latest_cursors(cursors.where(F.col("topic") == topic)).select(
        "pipeline", "partition", F.col("next_offset").alias("_saved"))
    pos = (pipeline_partitions(cursors, bounds, topic).join(latest, ["pipeline", "partition"], "left")
           .select("pipeline", "topic", "partition", "end_offset",
                   F.coalesce(F.col("_saved"), F.col("start_offset")).alias("next_offset")))
    small = sized_broadcast(pos.select("pipeline", "partition", "next_offset"))
    behind = (topic_log.select("partition", "offset", "timestamp").join(small, "partition")
              .where(F.col("offset") >= F.col("next_offset"))
              .groupBy("pipeline", "partition").agg(F.count(F.lit(1)).alias("unread_rows"),
                                                    F.min("timestamp").alias("oldest_unread")))
    return pos.join(behind, ["pipeline", "partition"], "left").select(
        "pipeline", "topic", "partition", "next_offset", "end_offset",
        F.coalesce(F.col("unread_rows"), F.lit(0)).cast("long").alias("unread_rows"), "oldest_unread")


def offsets_for_time(log: DataFrame, topic: str, at) -> DataFrame:
    """Per partition, the first offset with broker time at or after ``at``, else the end."""
    ts = F.lit(at).cast("timestamp") if isinstance(at, str) else F.lit(at)
    return (log.where(F.col("topic") == topic).groupBy("topic", "partition")
            .agg(F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))).alias("_first"),
                 (F.max("offset") + 1).alias("_end"))
            .select("topic", "partition", F.coalesce("_first", "_end").alias("offset")))


def schedule_bounds(log: DataFrame, topic: str, interval_seconds: int) -> DataFrame:
    """Where scheduled runs have to stop: (partition, run, first_offset, end_offset) of the messages new to each run.

    Run n happens n intervals after 1970 (UTC). A message is new to the first
    run after its broker time; (partition, run) pairs without new messages have no row.
    """
    run = F.floor(F.unix_micros("timestamp") / F.lit(interval_seconds * 1_000_000)) + 1
    return (log.where(F.col("topic") == topic).groupBy("partition", run.alias("run"))
            .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")))


def offset_gaps(log: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition.

    Offsets are cut into fixed buckets: gaps inside a bucket come from a
    window over that bucket only, gaps across buckets from the (much smaller)
    per-bucket minimum and maximum, so no task sorts a whole partition.
    """
    x = log.select("topic", "partition", "offset").withColumn("_b", F.floor(F.col("offset") / bucket))
    w = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    inner = (x.withColumn("_prev", F.lag("offset").over(w))
             .where(F.col("offset") - F.col("_prev") > 1)
             .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    spans = x.groupBy("topic", "partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    w2 = Window.partitionBy("topic", "partition").orderBy("_b")
    across = (spans.withColumn("_prev_hi", F.lag("_hi").over(w2))
              .where(F.col("_lo") - F.col("_prev_hi") > 1)
              .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"),
                      (F.col("_lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
