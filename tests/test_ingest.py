"""Batch ingest runs: cursor advance, empty reruns, interrupted runs, capped catch-up, streams."""

import datetime as dt
import time
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from beatline.operators.offsets import any_of
from beatline.plans import ingest, streams
from beatline.plans.ingest import new_workspace
from beatline.sinks import feature_table
from beatline.sources.log import FileLog, KafkaLog
from beatline.sources.tables import log_cursors, signal_log


class Stop(Exception):
    pass


def stop(batch_id):
    raise Stop(batch_id)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_stream_equals_backfill(spark, folder):
    streamed = {(r.partition, r.offset) for r in streams.ingest_stream(spark, folder).collect()}
    batch = {(r.partition, r.offset) for r in ingest.backfill_features(spark, folder).collect()}
    assert streamed == batch


def test_scheduled_runs_share_a_workspace(spark, folder, tmp_path):
    log, cursors = signal_log(spark, folder), log_cursors(spark, folder)
    tables = str(tmp_path)
    cursors.limit(0).write.parquet(f"{tables}/log_cursors.parquet")
    early = F.col("offset") % 1000 < 20
    log.where(early).write.parquet(f"{tables}/signal_log.parquet")
    ws = new_workspace(spark, "t-scheduled")
    cut = {r.partition: r.m for r in log.where(early).groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    first = ingest.ingest_combined(spark, tables, ws).count()
    assert ingest.ingest_combined(spark, tables, ws).count() == 0
    late = [(F.col("partition") == p) & (F.col("offset") > m) for p, m in cut.items()]
    log.where(any_of(late)).write.mode("append").parquet(f"{tables}/signal_log.parquet")
    second = ingest.ingest_combined(spark, tables, ws).count()
    assert spark.table(ws.table).count() == first + second
    whole = ingest.backfill_features(spark, tables).select("partition", "offset")
    rows = feature_table.appended_features(spark, ws.table, "combined").select("partition", "offset")
    assert sorted(whole.collect()) == sorted(rows.collect())


def test_runs_with_nothing_unread_return_typed_empty_tables(spark, folder, tmp_path):
    signal_log(spark, folder).limit(0).write.parquet(f"{tmp_path}/signal_log.parquet")
    log_cursors(spark, folder).limit(0).write.parquet(f"{tmp_path}/log_cursors.parquet")
    for job in [ingest.ingest_raw, ingest.ingest_features, ingest.ingest_combined, ingest.ingest_catch_up]:
        got, full = job(spark, str(tmp_path)), job(spark, folder)
        assert got.count() == 0
        assert got.dtypes == full.dtypes


def test_offset_ranges_reach_the_scan(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    log = FileLog(signal_log(spark, folder))
    plan = log.between("ecg-signals", {0: (5, 9)})._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(offset,5)" in pushed and "LessThan(offset,9)" in pushed


def test_kafka_reads_start_and_stop_at_the_given_offsets():
    reader = MagicMock()
    reader.format.return_value = reader.option.return_value = reader
    spark = MagicMock(read=reader)
    consumer = spark._jvm.org.apache.kafka.clients.consumer.KafkaConsumer.return_value
    consumer.partitionsFor.return_value = [MagicMock(**{"partition.return_value": p}) for p in (1, 0)]
    log = KafkaLog(spark, "broker:9092")
    log.after("t", {1: 7})
    log.between("t", {0: (3, 8)})
    options = [call.args for call in reader.option.call_args_list]
    assert options == [
        ("kafka.bootstrap.servers", "broker:9092"), ("assign", '{"t": [0, 1]}'),
        ("startingOffsets", '{"t": {"0": -2, "1": 7}}'), ("endingOffsets", "latest"),
        ("kafka.bootstrap.servers", "broker:9092"), ("assign", '{"t": [0]}'),
        ("startingOffsets", '{"t": {"0": 3}}'), ("endingOffsets", '{"t": {"0": 8}}')]
