"""Parsing, rejects, encoding and time stamps of messages, on rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from beatline.functions import messages
from beatline.functions.stats import with_array_stats

# Payloads made up for the test, covering the dirty shapes a log can carry.
PAYLOADS = [
    b'{"timestamp":"t","ecg_signal":[1,2.5],"label":"N","x":1}',
    b'{"label":"N"}',
    b'{"label":5,"ecg_signal":[1,null,NaN]}',
    b'{"timestamp":"t","ecg_signal":["a"],"label":"V"}',
    b"not json",
    b"",
    None,
    b'\xef\xbb\xbf{"label":"N"}',
    b'{"label":"N"',
]


def test_parse_examples(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "offset long, value binary")
    rows = {r.offset: r for r in messages.parse_messages(df, keep=["offset"]).collect()}
    assert (rows[0].timestamp, rows[0].label, rows[0].ecg_signal) == ("t", "N", [1.0, 2.5])
    assert (rows[1].timestamp, rows[1].label, rows[1].ecg_signal) == (None, "N", None)
    assert rows[2].label == "5" and rows[2].ecg_signal[:2] == [1.0, None]
    assert (rows[3].timestamp, rows[3].label, rows[3].ecg_signal) == ("t", "V", None)
    for k in (4, 5, 6, 7, 8):
        assert (rows[k].timestamp, rows[k].label, rows[k].ecg_signal) == (None, None, None)


def test_reject_reasons(spark):
    extra = [b'{"ecg_signal":[1,2,3]}', json.dumps({"ecg_signal": [0.5] * 40}).encode(),
             json.dumps({"ecg_signal": [0.5] * 39 + [None]}).encode()]
    rows = [(i, p) for i, p in enumerate(PAYLOADS + extra)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r.reason for r in messages.with_reject_reason(df).collect()}
    assert got[6] == "null_payload"
    assert got[4] == got[5] == got[7] == got[8] == "unparseable"
    assert got[1] == got[3] == "no_signal"
    assert got[0] == got[9] == "short_signal"
    assert got[10] is None
    assert got[11] == "bad_value"


def test_encode_round_trip(spark):
    sig = [1.5, float("nan"), None, -0.005, 1e-7]
    df = spark.createDataFrame([("2026-03-02T10:00:00.250000", sig, "N")],
                               "timestamp string, ecg_signal array<double>, label string")
    text = df.select(messages.encode_message(F.col("timestamp"), F.col("ecg_signal"), F.col("label"))
                     .cast("string").alias("v")).first().v
    assert list(json.loads(text).keys()) == ["timestamp", "ecg_signal", "label"]
    back = json.loads(text)
    assert back["ecg_signal"][0] == 1.5 and back["ecg_signal"][2] is None and back["ecg_signal"][4] == 1e-7
    assert "NaN" in text and '"NaN"' not in text


def test_iso_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 3, 15, 49, 883375, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2026, 3, 2, 3, 15, 49, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = [r.s for r in df.select(messages.iso_timestamp(F.col("ts"), "+01:00").alias("s")).collect()]
    assert got == ["2026-03-02T04:15:49.883375", "2026-03-02T04:15:49"]


def test_array_stats_known_answer(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 10.0],), ([2.0, 2.0],), ([0.0, 0.0, 0.0],)], "x array<double>")
    rows = with_array_stats(df, "x").collect()
    r = rows[0]
    assert abs(r.std - 3.535534) < 1e-6 and r.median == 2.5 and r.energy == 114
    assert abs(r.entropy - 1.040840) < 1e-6 and abs(r.skewness - 1.018234) < 1e-6
    assert abs(r.kurtosis + 0.7696) < 1e-4
    assert rows[1].skewness is None and rows[1].kurtosis is None and rows[1].entropy is not None
    assert rows[2].entropy is None


@pytest.mark.parametrize("payload, expected", [
    ('{"timestamp": "2026-03-02T00:00:00", "label": "N", "ecg_signal": [1.0]}', ("2026-03-02T00:00:00", "N", [1.0])),
    ('{"label": "N"} x', None),
    ('{"label": "N"}{"label": "V"}', None),
    ('{"label": "N"}, {"label": "V"}', None),
    ("{'label': 'N'}", None),
    ("", None),
    ("1", None),
    ('{"timestamp": 5, "label": {"a": 1}}', ("5", '{"a":1}', None)),
    ('{"timestamp": [1], "label": true}', ("[1]", "true", None)),
    ('{"timestamp":true,"label":{"a":"V"}}', ("true", '{"a":"V"}', None)),
    ('{"timestamp":"t","ecg_signal":["a"],"label":"V"}', ("t", "V", None)),
    ('{"label": null, "ecg_signal": "1"}', (None, None, None)),
    ('{"timestamp": 1e5, "label": -2.50}', ("1e5", "-2.50", None)),
    ('{"label": 1.50}', (None, "1.50", None)),
    ('{"label": "1.50", "timestamp": "soon"}', ("soon", "1.50", None)),
    ('{"label": "N", "ecg_signal": [NaN, null]}', (None, "N", "odd")),
])
def test_one_json_object_is_parsed_permissively(spark, payload, expected):
    """Payloads are made up to be malformed in one way each."""
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    row = df.select(messages.parse_message(messages.decode_payload(F.col("value"))).alias("m")).first()["m"]
    if expected is None:
        assert row is None
        assert messages.with_reject_reason(df).first()["reason"] == "unparseable"
    elif expected[2] == "odd":
        assert row["label"] == "N" and len(row["ecg_signal"]) == 2 and row["ecg_signal"][1] is None
    else:
        assert tuple(row) == expected
