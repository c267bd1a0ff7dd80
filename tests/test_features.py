"""The fused 54-feature UDF against its parts, invalid input, and the shape of its plan."""

import numpy as np
from pyspark.sql import functions as F

from beatline.functions import dsp, features
from beatline.plans import signals


def test_fused_equals_composition(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    fused = {(r.partition, r.offset): r.features for r in signals.feature_vector(spark, folder).collect()}
    wav = {(r.partition, r.offset): r.wavelet_features for r in signals.wavelet_features(spark, folder).collect()}
    tea = {(r.partition, r.offset): [r[n] for n in dsp.STAT_NAMES]
           for r in signals.teager_features(spark, folder).collect()}
    assert fused and set(fused) == set(wav) == set(tea)
    for k, vec in fused.items():
        parts = list(wav[k]) + tea[k]
        for a, b in zip(vec, parts):
            if a is None or b is None:
                assert a is None and b is None
            else:
                assert abs(a - b) <= max(1e-9, 1e-6 * abs(a))


def test_invalid_signals_give_null_not_errors(spark):
    rows = [([1.0] * 10,), (None,), ([0.1] * 27 + [float("nan")],), ([float(i % 7) for i in range(40)],)]
    df = spark.createDataFrame(rows, "x array<double>")
    got = [r.f for r in df.select(features.extract_features(F.col("x")).alias("f")).collect()]
    assert got[0] is None and got[1] is None and got[2] is None
    assert len(got[3]) == 54


def test_flat_signal_has_null_shape_statistics(spark):
    df = spark.createDataFrame([([0.0] * 64,)], "x array<double>")
    got = df.select(features.extract_features(F.col("x")).alias("f")).first().f
    assert got[6] is None and got[7] is None and got[8] is None


def test_feature_plan_is_one_python_step_without_shuffle(spark, data_dir):
    df = signals.feature_widen(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,ecg-signals)]" in plan


def test_segmentation_plan_has_no_nested_loop_join(spark, data_dir):
    from beatline.plans import recordings
    plan = recordings.beat_segments(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
