"""The hourly report where runs, intervals and beats cross the start of an hour; the marks are made up."""

from beatline.operators.rhythm import HOUR, hourly_report


def test_runs_across_hours_belong_to_their_first_beat(spark):
    marks = [(HOUR - 720, "N"), (HOUR - 360, "V"), (HOUR + 10, "V"), (2 * HOUR + 5, "E"), (3 * HOUR, "V"),
             (3 * HOUR + 360, "+"), (3 * HOUR + 720, "N"), (3 * HOUR + 800, "V"), (3 * HOUR + 900, "V"),
             (3 * HOUR + 900, "A")]
    rows = [("r", i, at, symbol) for i, (at, symbol) in enumerate(marks)] * 2 + [("s", 0, 7, "V"), ("t", 0, 7, "+")]
    table = spark.createDataFrame(rows, "record_id string, ann_idx int, sample_idx long, symbol string")
    found = {(r.record_id, r.hour_start // HOUR): r for r in hourly_report(table).collect()}
    assert {k: (r.beats, r.ventricular, r.supraventricular, r.couplets, r.runs, r.longest_run)
            for k, r in found.items()} == {
        ("r", 0): (2, 1, 0, 0, 1, 4), ("r", 1): (1, 1, 0, 0, 0, 0), ("r", 2): (1, 1, 0, 0, 0, 0),
        ("r", 3): (5, 3, 1, 1, 0, 2), ("s", 0): (1, 1, 0, 0, 0, 1)}
    assert found["r", 0].mean_bpm == 60 and found["r", 1].longest_interval_s == 370 / 360
    assert found["s", 0].mean_bpm is None and found["s", 0].longest_interval_s is None
    assert hourly_report(table.where("false")).count() == 0
