"""Costly steps of the signal jobs are computed once per signal."""
from beatline.plans import signals


def test_signals_are_decomposed_once(spark, data_dir, capsys):
    signals.wavelet_decompose(spark, f"{data_dir}/sf0.001").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
