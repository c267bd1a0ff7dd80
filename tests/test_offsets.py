"""Cursor merging and offset operators on logs built here."""

import datetime as dt

from pyspark.sql import functions as F

from beatline.operators import offsets as off

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log_df(spark, rows):
    return spark.createDataFrame([("ecg-signals", p, o, T0 + dt.timedelta(seconds=o)) for p, o in rows],
                                 "topic string, partition int, offset long, timestamp timestamp")


def cursors_df(spark, rows):
    return spark.createDataFrame(
        [("combined", "ecg-signals", p, o, T0 + dt.timedelta(days=d)) for p, o, d in rows],
        "pipeline string, topic string, partition int, next_offset long, saved_at timestamp")


def advanced(spark, saved, batch):
    return {r.partition: r.next_offset
            for r in off.advance(cursors_df(spark, saved), log_df(spark, batch), "combined", "ecg-signals").collect()}


def test_advance_cases(spark):
    assert advanced(spark, [], [(0, o) for o in range(12)]) == {0: 12}
    assert advanced(spark, [(0, 12, 0)], []) == {0: 12}
    assert advanced(spark, [(0, 12, 0), (1, 5, 0)], [(1, 5), (1, 6), (1, 7)]) == {0: 12, 1: 8}


def test_latest_save_wins(spark):
    cur = cursors_df(spark, [(0, 5, 0), (0, 9, 2), (0, 7, 1), (1, 3, 0)])
    got = {r.partition: r.next_offset for r in off.latest_cursors(cur).collect()}
    assert got == {0: 9, 1: 3}


def test_unread_respects_cursor_and_end(spark):
    log = log_df(spark, [(0, o) for o in range(10)] + [(1, o) for o in range(4)])
    cur = cursors_df(spark, [(0, 6, 0), (1, 50, 0)])
    ends = spark.createDataFrame([("ecg-signals", 0, 8), ("ecg-signals", 1, 4)],
                                 "topic string, partition int, end_offset long")
    got = sorted((r.partition, r.offset) for r in off.unread(log, cur, "combined", "ecg-signals", ends).collect())
    assert got == [(0, 6), (0, 7)]


def test_offset_gaps_brute_force(spark):
    present = [o for o in range(0, 60) if o not in (3, 4, 15, 16, 17, 31, 32, 33, 34, 35, 36, 47)]
    got = sorted((r.gap_start, r.gap_end, r.missing)
                 for r in off.offset_gaps(log_df(spark, [(0, o) for o in present]), bucket=8).collect())
    assert got == [(3, 4, 2), (15, 17, 3), (31, 36, 6), (47, 47, 1)]


def test_offsets_for_time(spark):
    log = log_df(spark, [(0, o) for o in range(10)])
    got = off.offsets_for_time(log, "ecg-signals", T0 + dt.timedelta(seconds=4)).first()
    late = off.offsets_for_time(log, "ecg-signals", T0 + dt.timedelta(days=1)).first()
    assert got.offset == 4 and late.offset == 10
