"""Feature drift and message time stamps, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from beatline.functions.messages import parse_iso_local


def test_time_stamps_with_fractions_of_any_length(spark):
    texts = ["2026-03-01T10:00:00", "2026-03-01T10:00:00.5", "2026-03-01T10:00:00.123456789", "2026-03-01T10:00:00."]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_iso_local(F.col("t"), "UTC").cast("timestamp_ntz").alias("at"))
    assert [r["at"] and r["at"].microsecond for r in times.collect()] == [0, 500_000, 123_456, None]
