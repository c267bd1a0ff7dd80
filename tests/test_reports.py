"""Reports over the message log, the raw archive and the feature table, with answers worked out by hand."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from beatline.plans import ingest, signals, streams
from beatline.schemas import FEATURE_COLUMNS

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
WAVE = [float(i % 7) for i in range(30)]


def message(time, signal, label):
    return json.dumps({"timestamp": time, "ecg_signal": signal, "label": label}).encode()


# Messages made up for the tests, some of them damaged: partition, offset, seconds after the start, payload.
LOG = [
    (0, 0, 0, message("2026-03-02T11:00:00", WAVE, "N")),
    (0, 1, 59, message("2026-03-02T10:59:00.5", WAVE, "N")),
    (0, 2, 60, message("2026-03-02T11:00:30", [2.0] * 30, "V")),
    (1, 0, 61, None),
    (1, 1, 61, b"{"),
    (1, 2, 62, b'{"ecg_signal": [1, null, NaN, -Infinity, 3], "label": " N"}'),
    (1, 3, 62, b'{"ecg_signal": []}'),
    (1, 4, 63, b'{"label": "Q"}'),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [("ecg-signals", *row) for row in LOG] + [("other", 0, 0, 5, b"abc")]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
                        ("timestampType", pa.int32())])
    pq.write_table(pa.Table.from_pylist([
        {"topic": topic, "partition": p, "offset": o, "timestamp": START + dt.timedelta(seconds=s), "value": value,
         "timestampType": 0} for topic, p, o, s, value in rows], schema), path / "signal_log.parquet")
    return str(path)


def found(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_signal_quality(spark, folder):
    rows = found(signals.signal_quality(spark, folder).drop("topic"), "*")
    assert rows == {(0, 0, 30, 0, 0, 0, 0.0, 6.0, False), (0, 1, 30, 0, 0, 0, 0.0, 6.0, False),
                    (0, 2, 30, 0, 0, 0, 2.0, 2.0, True), (1, 2, 5, 1, 1, 1, 1.0, 3.0, False),
                    (1, 3, 0, 0, 0, 0, None, None, False)}


def test_label_distribution(spark, folder):
    rows = found(signals.label_distribution(spark, folder), "label", "messages", "valid_signals", "share")
    assert rows == {("N", 2, 2, 0.25), ("V", 1, 1, 0.125), (" N", 1, 0, 0.125), ("Q", 1, 0, 0.125), (None, 3, 0, 0.375)}


def test_repeated_signals(spark, folder):
    assert found(signals.repeated_signals(spark, folder), "*") == {("N", 30, 2, 2, 0, 0)}


def test_late_messages(spark, folder):
    rows = found(signals.late_messages(spark, folder), "partition", "offset", "delay_seconds")
    assert rows == {(0, 1, 118.5)}


def test_messages_per_minute(spark, folder):
    rows = streams.messages_per_minute(spark, folder).selectExpr(
        "topic", "minute(window_start)", "messages", "null_payloads", "payload_bytes")
    size = [sum(len(row[3] or b"") for row in part) for part in (LOG[:2], LOG[2:])]
    assert found(rows, "*") == {("ecg-signals", 0, 2, 0, size[0]), ("ecg-signals", 1, 6, 1, size[1]),
                                ("other", 0, 1, 0, 3)}


def test_rejects_per_reason_and_minute(spark, folder):
    rows = streams.stream_rejects_by_reason(spark, folder).selectExpr("minute(window_start)", "reason", "rejects")
    assert found(rows, "*") == {(1, "null_payload", 1), (1, "unparseable", 1), (1, "short_signal", 2),
                                (1, "no_signal", 1)}


def test_raw_archive_lines(spark, folder):
    rows = ingest.raw_archive(spark, folder).collect()
    assert len(rows) == len(LOG)
    lines = [row.line for row in rows]
    assert lines.count("{}") == 2 and '{"label":"Q"}' in lines
    first = next(json.loads(line) for line in lines if "11:00:00" in line)
    assert list(first.items()) == [("timestamp", "2026-03-02T11:00:00"), ("label", "N"), ("ecg_signal", WAVE)]
    odd = next(row for row in rows if row.label == " N").ecg_signal
    assert odd[:2] == [1.0, None] and odd[2] != odd[2] and odd[3:] == [float("-inf"), 3.0]


def test_streamed_archive_holds_every_message_once(spark, folder):
    rows = streams.raw_archive_stream(spark, folder)
    assert sorted(rows.select("partition", "offset", "label").collect()) == [
        (0, 0, "N"), (0, 1, "N"), (0, 2, "V"), (1, 0, None), (1, 1, None), (1, 2, " N"), (1, 3, None), (1, 4, "Q")]


def features(time, label, first):
    return time, label, first, *[1.0] * (len(FEATURE_COLUMNS) - 1)
