"""Streams over a message log that is a folder of several files, with made-up messages."""

import datetime as dt
import json

import pytest

from beatline.functions import messages
from beatline.plans import streams
from beatline.schemas import LOG_SCHEMA, TOPIC

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    good = json.dumps({"timestamp": "2026-03-02T12:00:00", "ecg_signal": [0.5] * 30, "label": "N"}).encode()
    values = [good, None, b"no JSON", good, b'{"label": "N"}', None]
    rows = [(None, v, TOPIC, 0, i, NOON + dt.timedelta(seconds=25 * i), 0) for i, v in enumerate(values)]
    root = tmp_path_factory.mktemp("log")
    spark.createDataFrame(rows, LOG_SCHEMA).repartition(3).write.parquet(f"{root}/signal_log.parquet")
    return str(root)


def minute(row):
    return row.window_start.astimezone(dt.timezone.utc).minute


def test_traffic_of_all_files_is_counted(spark, folder):
    rows = {minute(r): (r.messages, r.null_payloads) for r in streams.messages_per_minute(spark, folder).collect()}
    assert rows == {0: (3, 1), 1: (2, 0), 2: (1, 1)}


def test_streamed_ingest_reads_all_files(spark, folder):
    assert streams.ingest_stream(spark, folder).count() == 2
    assert streams.raw_archive_stream(spark, folder).count() == 6


def test_rejects_of_all_files_are_counted(spark, folder):
    rows = {(minute(r), r.reason): r.rejects for r in streams.stream_rejects_by_reason(spark, folder).collect()}
    assert rows == {(0, "null_payload"): 1, (0, "unparseable"): 1, (1, "no_signal"): 1, (2, "null_payload"): 1}


def test_log_without_messages_has_no_counts(spark, tmp_path):
    (tmp_path / "signal_log.parquet").mkdir()
    assert streams.stream_rejects_by_reason(spark, str(tmp_path)).collect() == []
    assert streams.messages_per_minute(spark, str(tmp_path)).collect() == []


def test_reject_reasons_parse_each_message_once(spark, folder, capsys):
    log = spark.read.parquet(f"{folder}/signal_log.parquet")
    messages.with_reject_reason(log).where("reason is not null").select("timestamp", "reason").explain()
    assert capsys.readouterr().out.count("from_json") == 1
