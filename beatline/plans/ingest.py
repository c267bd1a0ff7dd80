"""Incremental ingest of the signal topic: raw archive, feature table, rejects, cursor.

A run is one batch. It reads the pipeline's cursor, fixes each partition's
offset range once, records that plan, writes every sink for the batch, and
only then saves the cursor. A batch's rows appear in each sink in one step and
at most once, so repeating a batch adds nothing. When a run finds a planned
batch whose cursor was never saved, it finishes that batch first, with the same
ranges. While one run of a pipeline works, others leave the messages to it; if
it is killed, the next run takes over after a minute.

A ``Workspace`` names the archive, table and state that runs share. Scheduled
runs pass the same one each time; without one, a job makes a fresh workspace.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import features, messages
from beatline.operators.joins import sized_broadcast
from beatline.operators.offsets import partition_bounds, schedule_bounds
from beatline.plans.signals import widen
from beatline.schemas import FEATURE_TABLE_SCHEMA, LOG_SCHEMA, MESSAGE_SCHEMA, TOPIC
from beatline.session import new_run_dir
from beatline.sinks import feature_table, outputs
from beatline.sinks.files import SharedFiles
from beatline.sinks.store import PipelineState
from beatline.sources import log as logsrc
from beatline.sources.tables import log_cursors, signal_log

COORDS = ["topic", "partition", "offset"]


@dataclass
class Workspace:
    """Folders and feature table of one deployment of the pipelines.

    ``table_format`` is ``parquet`` for a table of files under ``root``, or
    ``iceberg`` for a table that an Iceberg catalog keeps.
    """

    root: str
    table: str
    table_format: str = "parquet"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def archive(self) -> str:
        return f"{self.root}/raw_archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def table_location(self) -> str:
        return f"{self.root}/feature_table"

    @property
    def namespace_location(self) -> str:
        return f"{self.root}/namespace"

    def ensure_table(self, spark: SparkSession) -> None:
        if self.table_format == "parquet":
            outputs.ensure_feature_table(spark, self.table, location=self.table_location,
                                         namespace_location=self.namespace_location)
        else:
            outputs.ensure_feature_table(spark, self.table, self.table_format)

    def append(self, spark: SparkSession, rows: DataFrame, pipeline: str, batch_id: int) -> None:
        """Put one batch's feature rows into the table, once however often it is repeated."""
        if self.table_format == "parquet":
            feature_table.append_features(spark, rows, self.table, pipeline, batch_id)
        else:
            outputs.append_features_iceberg(spark, rows, self.table, pipeline, batch_id)


def new_workspace(spark: SparkSession, kind: str) -> Workspace:
    """A fresh workspace under the checkpoint root, with its own namespace and table."""
    root = new_run_dir(spark, kind)
    tag = root.rsplit("-", 1)[-1]
    return Workspace(root=root, table=f"ecg_{tag}.ecg_features")


def plan_ranges(log: logsrc.FileLog | logsrc.KafkaLog, state: PipelineState, pipeline: str, topic: str,
                max_per_partition: int | None = None,
                bounds: dict[int, tuple[int, int]] | None = None) -> dict[int, tuple[int, int]]:
    """Unread offset range per partition: from the cursor (or the earliest offset) to the end.

    Only rows past the cursor are read to find the ends. ``bounds``, where
    given, says where each partition starts and where the run has to stop. With
    ``max_per_partition`` the range stops that many offsets after its start.
    Partitions with nothing unread are left out.
    """
    cursors = state.positions(pipeline, topic)
    if bounds is None:
        bounds = {r["partition"]: (r["start_offset"], r["end_offset"])
                  for r in partition_bounds(log.after(topic, cursors)).collect()}
    ranges = {}
    for partition, (first, end) in bounds.items():
        start = cursors.get(partition, first)
        end = min(end, start + max_per_partition) if max_per_partition else end
        if start < end:
            ranges[partition] = (start, end)
    return ranges


def feature_batch_rows(parsed: DataFrame) -> DataFrame:
    """Feature rows with coordinates for the parsed rows that hold a valid signal."""
    valid = parsed.where(messages.is_valid_signal(F.col("ecg_signal")))
    with_f = valid.withColumn("features", features.extract_features(F.col("ecg_signal")))
    return widen(with_f, "features", COORDS + ["timestamp", "label"])


def write_batch(spark: SparkSession, batch: DataFrame, ws: Workspace, pipeline: str, batch_id: int,
                sinks: tuple[str, ...]) -> None:
    """Write every sink of one batch, leaving out those that hold it already."""
    parsed = messages.parse_with_reason(batch, COORDS + ["value"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if "raw" in sinks:
            outputs.write_raw(parsed, ws.archive, pipeline, batch_id)
        outputs.write_rejects(parsed.where(F.col("reason").isNotNull()), ws.rejects, pipeline, batch_id)
        if "features" in sinks:
            ws.ensure_table(spark)
            ws.append(spark, feature_batch_rows(parsed.drop("reason", "value")), pipeline, batch_id)
    finally:
        parsed.unpersist()


def run_ingest(spark: SparkSession, log: DataFrame | logsrc.FileLog | logsrc.KafkaLog, ws: Workspace,
               state: PipelineState, pipeline: str, sinks: tuple[str, ...] = ("raw", "features"),
               topic: str = TOPIC, max_per_partition: int | None = None, before_cursor_save=None,
               bounds: dict[int, tuple[int, int]] | None = None) -> int | None:
    """One run of a pipeline; returns the batch id written.

    None means that nothing was unread, or that another run of the pipeline is
    at work. ``before_cursor_save(batch_id)`` is called after the sinks and
    before the cursor is saved. ``bounds`` (first offset, end) per partition
    limits what the run reads; by default it reads to the end.
    """
    if isinstance(log, DataFrame):
        log = logsrc.FileLog(log)
    if "features" in sinks:
        ws.ensure_table(spark)
    with state.claim(pipeline) as claimed:
        if not claimed:
            return None
        batch_id = state.last_planned(pipeline)
        committed = state.last_committed(pipeline)
        if batch_id is None or (committed is not None and committed >= batch_id):
            batch_id = 0 if batch_id is None else batch_id + 1
            ranges = plan_ranges(log, state, pipeline, topic, max_per_partition, bounds)
            if not ranges:
                return None
            state.write_plan(ranges, pipeline, batch_id)
        ranges = state.plan(pipeline, batch_id)
        write_batch(spark, log.between(topic, ranges).select(*LOG_SCHEMA.names), ws, pipeline, batch_id, sinks)
        if before_cursor_save is not None:
            before_cursor_save(batch_id)
        reached = state.positions(pipeline, topic)
        for partition, (_, end) in ranges.items():
            reached[partition] = max(end, reached.get(partition, end))
        state.save_cursor(reached, pipeline, topic, batch_id)
        return batch_id


def run_schedule(spark: SparkSession, log: DataFrame, ws: Workspace, state: PipelineState, pipeline: str,
                 interval: dt.timedelta, topic: str = TOPIC) -> list[tuple[int, dt.datetime]]:
    """The runs that a schedule would have made over the log so far; returns (batch id, run time) of each batch.

    Runs happen every ``interval``, counted from 1970 (UTC). Each reads from the
    saved cursor to the first message that the log received at the run's time
    or later. One reading of the log's times finds where all runs stop; runs
    without new messages are passed over.
    """
    seconds = int(interval.total_seconds())
    news = schedule_bounds(log, topic, seconds).collect()  # one row per partition and run
    first, stop = {}, {}
    for r in news:
        first[r.partition] = min(r.first_offset, first.get(r.partition, r.first_offset))
        stop[r.partition] = max(r.end_offset, stop.get(r.partition, r.end_offset))
    bounds_of = {}
    for run in sorted({r.run for r in news}, reverse=True):
        bounds_of[run] = {p: (first[p], end) for p, end in stop.items()}
        for r in news:
            if r.run == run:
                stop[r.partition] = min(r.first_offset, stop[r.partition])
    done = []
    for run, bounds in reversed(bounds_of.items()):
        at = dt.datetime.fromtimestamp(run * seconds, dt.timezone.utc)
        while (batch_id := run_ingest(spark, log, ws, state, pipeline, topic=topic, bounds=bounds)) is not None:
            done.append((batch_id, at))
    return done


def ingested_by_run(spark: SparkSession, ws: Workspace, pipeline: str, runs: DataFrame) -> DataFrame:
    """What the sinks hold of each run's batches, per partition.

    ``runs`` is (run column, batch_id). Each message has given either a feature
    row or a reject, and an archived line.
    """
    run = next(c for c in runs.columns if c != "batch_id")
    held = [feature_table.batch_rows(spark, ws.table, pipeline).select(
        "batch_id", "partition", "offset", F.lit(1).alias("valid"))]
    folder = f"{ws.rejects}/pipeline={pipeline}"
    if SharedFiles(spark, ws.root).exists(folder):
        held.append(spark.read.parquet(folder).select("batch_id", "partition", "offset", F.lit(0).alias("valid")))
    rows = held[0] if len(held) == 1 else held[0].unionByName(held[1])
    return (rows.join(sized_broadcast(runs), "batch_id").groupBy(run, "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("messages"), F.sum("valid").alias("features"),
                 F.sum(1 - F.col("valid")).alias("rejects")))


def run_until_caught_up(spark: SparkSession, log: DataFrame, ws: Workspace, state: PipelineState,
                        pipeline: str, sinks: tuple[str, ...], max_per_partition: int,
                        topic: str = TOPIC) -> list[int]:
    """Repeat capped runs until one finds nothing unread; returns the batch ids written."""
    done = []
    while True:
        batch_id = run_ingest(spark, log, ws, state, pipeline, sinks, topic, max_per_partition)
        if batch_id is None:
            return done
        done.append(batch_id)


def _setup(spark: SparkSession, folder: str, kind: str,
           ws: Workspace | None) -> tuple[DataFrame, Workspace, PipelineState]:
    ws = ws or new_workspace(spark, kind)
    state = PipelineState(spark, ws.state, history=log_cursors(spark, folder))
    return signal_log(spark, folder), ws, state


def _new_features(spark: SparkSession, ws: Workspace, pipeline: str, batch_id: int | None) -> DataFrame:
    """What one run added to the table; nothing when it found nothing unread."""
    if batch_id is None:
        return spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
    return feature_table.appended_features(spark, ws.table, pipeline, batch_id).select(*FEATURE_TABLE_SCHEMA.names)


def ingest_raw(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Archive every unread message of the topic as parsed fields and advance the 'raw' cursor."""
    log, ws, state = _setup(spark, folder, "ingest-raw", ws)
    batch_id = run_ingest(spark, log, ws, state, "raw", sinks=("raw",))
    if batch_id is None:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return outputs.read_raw(spark, outputs.batch_path(ws.archive, "raw", batch_id)).select(*MESSAGE_SCHEMA.names)


def ingest_features(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Append a 54-feature row per unread valid message to the table and advance the 'features' cursor."""
    log, ws, state = _setup(spark, folder, "ingest-features", ws)
    return _new_features(spark, ws, "features", run_ingest(spark, log, ws, state, "features", sinks=("features",)))


def ingest_combined(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Scheduled job: archive unread messages, then append their features, under one 'combined' cursor."""
    log, ws, state = _setup(spark, folder, "ingest-combined", ws)
    return _new_features(spark, ws, "combined", run_ingest(spark, log, ws, state, "combined"))


def ingest_catch_up(spark: SparkSession, folder: str, max_per_partition: int = 1000,
                    ws: Workspace | None = None) -> DataFrame:
    """Capped 'features' runs until nothing is unread; the table's rows from this pipeline, with coordinates."""
    log, ws, state = _setup(spark, folder, "ingest-catch-up", ws)
    run_until_caught_up(spark, log, ws, state, "features", ("features",), max_per_partition)
    return feature_table.appended_features(spark, ws.table, "features")


def ingest_scheduled(spark: SparkSession, folder: str, interval: dt.timedelta = dt.timedelta(days=1),
                     ws: Workspace | None = None) -> DataFrame:
    """The combined ingest run on a schedule over one archive, table and cursor; what each run read and wrote."""
    ws = ws or new_workspace(spark, "ingest-scheduled")
    ws.ensure_table(spark)
    state = PipelineState(spark, ws.state)
    done = run_schedule(spark, signal_log(spark, folder), ws, state, "combined", interval)
    return ingested_by_run(spark, ws, "combined", spark.createDataFrame(
        [(at, batch_id) for batch_id, at in done], "run_at timestamp, batch_id long"))


def backfill_features(spark: SparkSession, folder: str, topic: str = TOPIC,
                      starts: dict[int, int] | None = None, ends: dict[int, int] | None = None) -> DataFrame:
    """Feature rows for an explicit offset range of the topic; no cursor is read or written."""
    log = signal_log(spark, folder)
    bounds = logsrc.fixed_bounds(log, topic)
    rows = logsrc.range_scan(log, topic, logsrc.scan_ranges(bounds, starts, ends))
    return feature_batch_rows(messages.parse_messages(rows))


def raw_archive(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Append the topic's parsed messages to a raw archive folder; the new lines read back."""
    import uuid

    ws = new_workspace(spark, "raw-archive")
    parsed = messages.parse_messages(signal_log(spark, folder).where(F.col("topic") == topic))
    path = outputs.append_raw(parsed, ws.archive, uuid.uuid4().hex)
    return outputs.read_raw(spark, path)
