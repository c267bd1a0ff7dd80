"""Segmentation and per-position operators on sample tables built here, against brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from beatline.functions.stats import exact_median
from beatline.operators import recordings as rec
from beatline.operators import rhythm
from beatline.operators.joins import spread_by


def samples_df(spark, rows):
    return spark.createDataFrame(rows, "record_id string, lead int, sample_idx long, value double")


def ann_df(spark, rows):
    return spark.createDataFrame(rows, "record_id string, ann_idx int, sample_idx long, symbol string")


def test_teager_window_brute_force(spark):
    rng = np.random.default_rng(3)
    pos = sorted(set(rng.integers(0, 400, 300).tolist()))
    rows = [("r", 0, int(p), float(rng.normal())) for p in pos]
    rows += rows[:20] + [("r", 1, 3, 1.0)]
    got = {r.sample_idx: r.teager for r in rec.teager_window(samples_df(spark, rows), bucket=16).collect()}
    v = {p: val for _, lead, p, val in rows if lead == 0}
    assert set(got) == set(v)
    for p, t in got.items():
        if p - 1 in v and p + 1 in v:
            assert abs(t - (v[p] ** 2 - v[p - 1] * v[p + 1])) < 1e-12
        else:
            assert t is None


def test_record_bandpass_chunks_match_whole_run(spark):
    from beatline.functions import dsp
    rng = np.random.default_rng(5)
    n = 90000
    x = np.cumsum(rng.normal(size=n)) * 0.01 + np.sin(np.arange(n) / 20.0)
    x[30000:30010] = np.nan
    rows = [("r", 0, i, float(v)) for i, v in enumerate(x)] + [("r", 0, 88990, float(x[88990]))]
    rows += [("s", 0, i, 1.0) for i in range(20)]
    got = {(r.record_id, r.sample_idx): r.filtered
           for r in rec.record_bandpass(samples_df(spark, rows), chunk=40000, warmup=1 << 14).collect()}
    want = np.concatenate([dsp.filtfilt_rows(x[None, :30000])[0], np.full(10, np.nan),
                           dsp.filtfilt_rows(x[None, 30010:])[0]])
    scale = np.nanmax(np.abs(x))
    for i in range(n):
        g = got[("r", i)]
        if np.isnan(want[i]):
            assert g is None
        elif i < 30000:
            # the whole run lies in one chunk's context: the exact computation
            assert g == want[i]
        else:
            # a run spanning chunks: same result up to rounding of the ill-conditioned recursion
            assert abs(g - want[i]) <= 1e-7 * scale
    assert all(got[("s", i)] is None for i in range(20))


def test_grouped_stats_and_median(spark):
    rows = [("r", 0, i, float(v)) for i, v in enumerate([1, 2, 3, 10])] + [("r", 0, 9, None), ("r", 0, 3, 10.0)]
    rows += [("e", 0, 0, float("nan"))]
    got = {r.record_id: r for r in rec.signal_stats_grouped(samples_df(spark, rows)).collect()}
    r = got["r"]
    assert r.n == 4 and r.median == 2.5 and abs(r.std - 3.535534) < 1e-6 and abs(r.kurtosis + 0.7696) < 1e-4
    assert got["e"].n == 0 and got["e"].mean is None
    approx = {a.record_id: a for a in rec.signal_median_approx(samples_df(spark, rows)).collect()}
    assert approx["r"].approx_median in (2.0, 3.0) and "e" not in approx


def test_run_up_to_a_whole_chunk_is_exact_wherever_it_lies(spark):
    from beatline.functions import dsp
    rng = np.random.default_rng(7)
    x = np.cumsum(rng.normal(size=400_000)) * 0.01
    first = 1_000_003
    smp = spark.createDataFrame(pd.DataFrame({"record_id": "r", "lead": 0, "sample_idx": np.arange(x.size) + first,
                                              "value": x}))
    got = rec.record_bandpass(smp).toPandas().sort_values("sample_idx")
    np.testing.assert_array_equal(got["filtered"].to_numpy(), dsp.filtfilt_rows(x[None, :])[0])


def test_median_of_continuous_values(spark):
    rng = np.random.default_rng(8)
    sizes = {"a": 60_000, "b": 60_001, "c": 1, "d": 2}
    values = pd.concat([pd.DataFrame({"k": k, "v": rng.normal(size=n)}) for k, n in sizes.items()])
    got = {r.k: r["median"] for r in exact_median(spark.createDataFrame(values), ["k"], "v").collect()}
    assert got == values.groupby("k")["v"].median().to_dict()


# Marks made up for the test: (record, ann_idx, position, symbol, note).
MARKS = [("r", 0, 0, "+", "(N\x00"), ("r", 1, 360, "N", None), ("r", 2, 720, "N", None), ("r", 3, 1116, "N", None),
         ("r", 3, 1116, "N", None), ("r", 4, 1200, "+", "(N"), ("r", 5, 1440, "V", None), ("r", 6, 1800, "+", "(AFIB"),
         ("r", 7, 1800, "+", "(VT"), ("r", 8, 107_990, "N", None), ("r", 9, 108_350, "N", None),
         ("r", 10, 108_746, "N", None), ("r", 11, 108_746, "+", "(N"), ("s", 0, 5, "N", None)]


def marks_df(spark):
    return spark.createDataFrame(MARKS, "record_id string, ann_idx int, sample_idx long, symbol string, aux_note string")


def test_rhythm_episodes(spark):
    got = sorted(tuple(r) for r in rhythm.rhythm_episodes(marks_df(spark)).collect())
    assert got == [("r", 0, 1800, "(N", 5.0, 4, 48.0),
                   ("r", 1800, 108_746, "(VT", 106_946 / 360, 2, 60 * 2 / (106_946 / 360)),
                   ("r", 108_746, 108_746, "(N", 0.0, 1, None)]


def test_heart_rate_variability(spark):
    got = {r.window_start: r for r in rhythm.heart_rate_variability(marks_df(spark)).collect()}
    assert set(got) == {0, 108_000}
    for row in got.values():
        assert row.intervals == 2
        np.testing.assert_allclose([row.mean_ms, row.sdnn_ms, row.rmssd_ms], [1050.0, 50.0, 100.0])


def test_tasks_grow_in_number_with_the_rows(spark):
    rows = spark.range(100).withColumn("k", F.col("id") % 50)
    assert [spread_by(rows, ["k"], n).rdd.getNumPartitions() for n in (0, 100, 50_000_000)] == [1, 1, 101]


def test_runs_are_found_with_one_shuffle_of_the_samples(spark, capsys):
    samples = samples_df(spark, [("r", 0, i, 1.0) for i in range(3)])
    rec.with_run_start(samples).explain()
    assert "hashpartitioning(record_id" in (plan := capsys.readouterr().out)
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "sample_idx" in line]
