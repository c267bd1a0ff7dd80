"""Pandas UDFs for the filter, the wavelet cascade and the fused 54-feature vector.

Each UDF receives an Arrow batch of signals, groups the rows by signal length,
stacks each group into a matrix and runs the NumPy kernels once per group, so
the Python work per batch is a handful of vectorised passes, not one call per
row. Rows that are not valid signals give null and never raise, because Spark
may evaluate a UDF before a filter that would have removed them.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions import dsp


def _valid_groups(series: pd.Series, min_len: int) -> dict[int, list[int]]:
    """Row positions of valid signals, grouped by length."""
    groups: dict[int, list[int]] = defaultdict(list)
    for pos, sig in enumerate(series):
        if sig is None:
            continue
        arr = np.asarray(sig, dtype=np.float64)
        if arr.ndim != 1 or arr.shape[0] < min_len or not np.isfinite(arr).all():
            continue
        groups[arr.shape[0]].append(pos)
    return groups


# Signals that a kernel takes at once: its intermediate matrices are many times their size.
BLOCK = 1_000


def _apply_by_length(series: pd.Series, kernel, min_len: int, to_value) -> pd.Series:
    out = [None] * len(series)
    for same in _valid_groups(series, min_len).values():
        for positions in (same[i:i + BLOCK] for i in range(0, len(same), BLOCK)):
            res = kernel(np.vstack([np.asarray(series.iloc[p], dtype=np.float64) for p in positions]))
            for row, pos in enumerate(positions):
                out[pos] = to_value(res, row)
    return pd.Series(out, dtype=object)


def _nullable(values) -> list:
    return [None if (v is None or math.isnan(v)) else float(v) for v in values]


def bandpass_batch(series: pd.Series) -> pd.Series:
    return _apply_by_length(series, dsp.filtfilt_rows, dsp.MIN_SIGNAL_LEN,
                            lambda res, row: res[row])


def wavedec_batch(series: pd.Series) -> pd.Series:
    return _apply_by_length(series, dsp.wavedec_rows, 1,
                            lambda res, row: [band[row] for band in res])


def features_batch(series: pd.Series) -> pd.Series:
    return _apply_by_length(series, dsp.features_rows, dsp.MIN_SIGNAL_LEN,
                            lambda res, row: _nullable(res[row]))


def _stats_of_teager(mat: np.ndarray) -> np.ndarray:
    return dsp.stats_rows(dsp.teager_rows(dsp.pad_zero_rows(mat)))


def teager_stats_batch(series: pd.Series) -> pd.Series:
    return _apply_by_length(series, _stats_of_teager, 3, lambda res, row: _nullable(res[row]))


_DOUBLES = T.ArrayType(T.DoubleType())

bandpass_udf = F.pandas_udf(bandpass_batch, _DOUBLES)
wavedec_udf = F.pandas_udf(wavedec_batch, T.ArrayType(_DOUBLES))
features_udf = F.pandas_udf(features_batch, _DOUBLES)
teager_stats_udf = F.pandas_udf(teager_stats_batch, _DOUBLES)


def bandpass(signal: Column) -> Column:
    """Zero-phase 0.5-45 Hz band-pass of a valid signal; null otherwise."""
    return bandpass_udf(signal)


def wavelet_decompose(signal: Column) -> Column:
    """Seven-level Daubechies-4 decomposition: [cA7, cD7, ..., cD1]."""
    return wavedec_udf(signal)


def teager_stats(filtered: Column) -> Column:
    """Nine statistics of a filtered signal's Teager energy, zero-padded to 100 values first."""
    return teager_stats_udf(filtered)


def extract_features(signal: Column) -> Column:
    """The 54 features of a valid signal in the stored order; null for an invalid one."""
    return features_udf(signal)


def detail_bands(coeffs: Column) -> Column:
    """cD6, cD5, cD4, cD3, cD2: positions 2 to 6 of a decomposition."""
    return F.slice(coeffs, dsp.FEATURE_BANDS[0] + 1, len(dsp.FEATURE_BANDS))
