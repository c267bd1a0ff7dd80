"""Operators over recordings in long form (record_id, lead, sample_idx, value).

Long recordings are the skew risk here: one record can hold a large share of
all samples. Nothing below partitions by record alone. Per-position work is
cut into fixed-size position buckets (with the few neighbouring samples a
bucket needs copied in), and per-record summaries use partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import dsp
from beatline.functions.stats import grouped_stats
from beatline.operators.joins import sized_broadcast, spread_by

KEYS = ["record_id", "lead"]


def distinct_positions(samples: DataFrame) -> DataFrame:
    """One row per (record_id, lead, sample_idx); repeated rows are copies, so any is kept."""
    return samples.dropDuplicates(["record_id", "lead", "sample_idx"])


def lead_select(samples: DataFrame, lead: int = 0) -> DataFrame:
    """One lead as a one-channel table: record_id, sample_idx, value (null and NaN kept)."""
    one = samples.where(F.col("lead") == lead).select("record_id", "sample_idx", "value")
    return one.dropDuplicates(["record_id", "sample_idx"])


def teager_window(samples: DataFrame, lead: int = 0, bucket: int = 1 << 16) -> DataFrame:
    """Teager-Kaiser energy v(p)^2 - v(p-1)*v(p+1) at every sample of one lead.

    Neighbours are found by position, not by row order: a range frame of
    exactly one position on either side, so a missing position gives null.
    Rows are windowed per (record, position bucket); a sample at a bucket edge
    is also copied into the neighbouring bucket, so each window partition holds
    at most ``bucket + 2`` positions however long the record is.
    """
    p = F.col("sample_idx")
    one = samples.where(F.col("lead") == lead).select("record_id", "sample_idx", "value")
    homes = F.array_distinct(F.array(F.floor((p - 1) / bucket), F.floor(p / bucket), F.floor((p + 1) / bucket)))
    spread = spread_by(one.withColumn("_b", F.explode(homes)), ["record_id", "_b"], one.count())
    w = Window.partitionBy("record_id", "_b").orderBy("sample_idx")
    prev = F.first("value").over(w.rangeBetween(-1, -1))
    nxt = F.first("value").over(w.rangeBetween(1, 1))
    copy_no = F.row_number().over(Window.partitionBy("record_id", "_b", "sample_idx").orderBy("sample_idx"))
    out = (spread.withColumn("_prev", prev).withColumn("_next", nxt).withColumn("_copy", copy_no)
           .where((F.col("_b") == F.floor(p / bucket)) & (F.col("_copy") == 1)))
    return out.select("record_id", "sample_idx",
                      (F.col("value") * F.col("value") - F.col("_prev") * F.col("_next")).alias("teager"))


def signal_stats_grouped(samples: DataFrame) -> DataFrame:
    """Nine statistics per record and lead over distinct positions, nulls and NaN left out."""
    return grouped_stats(distinct_positions(samples), KEYS, "value")


def signal_median_approx(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per record and lead, rank error at most n / accuracy.

    Uses Spark's mergeable quantile sketch, so a record of any size is folded
    partially on every task before the shuffle.
    """
    v = F.col("value")
    clean = distinct_positions(samples).where(v.isNotNull() & ~F.isnan(v))
    return clean.groupBy(*KEYS).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("approx_median"),
    )


def record_summary(samples: DataFrame, recordings: DataFrame | None = None,
                   rate_hz: float = 360.0) -> DataFrame:
    """Coverage, gaps, repeats, missing values and range per record and lead."""
    v = F.col("value")
    per_pos = samples.groupBy("record_id", "lead", "sample_idx").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("value").alias("value"))
    fin = F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    summary = per_pos.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("_rows").alias("_rows"),
        F.min("sample_idx").alias("first_sample"),
        F.max("sample_idx").alias("last_sample"),
        F.sum(v.isNull().cast("long")).alias("n_null"),
        F.sum(F.coalesce(F.isnan(v), F.lit(False)).cast("long")).alias("n_nan"),
        F.min(fin).alias("min_value"),
        F.max(fin).alias("max_value"),
    )
    if recordings is not None:
        names = sized_broadcast(recordings.select("record_id", "sig_name"), max_rows=1_000_000)
        summary = summary.join(names, "record_id", "left")
        lead_name = F.try_element_at(F.col("sig_name"), F.col("lead") + 1)
    else:
        lead_name = F.lit(None).cast("string")
    return summary.select(
        "record_id", "lead", lead_name.alias("lead_name"), "n_positions",
        (F.col("_rows") - F.col("n_positions")).alias("repeated_rows"),
        "first_sample", "last_sample",
        (F.col("last_sample") - F.col("first_sample") + 1 - F.col("n_positions")).alias("missing_positions"),
        "n_null", "n_nan", "min_value", "max_value",
        (F.col("n_positions") / F.lit(rate_hz)).alias("duration_s"),
    )


def annotation_summary(annotations: DataFrame) -> DataFrame:
    """Marks per record and exact symbol, with their first and last positions and notes."""
    distinct = annotations.dropDuplicates(["record_id", "ann_idx"])
    return distinct.groupBy("record_id", "symbol").agg(
        F.count(F.lit(1)).alias("marks"),
        F.min("sample_idx").alias("first_sample"),
        F.max("sample_idx").alias("last_sample"),
        F.count("aux_note").alias("with_note"),
    )


# Samples of a run filtered by one task, and the warm-up kept on either side of
# a piece of a longer run. The filter forgets its state at the rate of its
# largest pole (0.99672 per sample), so after RUN_WARMUP samples a start from
# rest differs from the exact state by less than 1e-23 of the signal's scale.
RUN_CHUNK = 1 << 20
RUN_WARMUP = 1 << 14


def with_run_start(samples: DataFrame, bucket: int = 1 << 16) -> DataFrame:
    """Distinct samples with ``run_start``, the first position of their run of consecutive finite values.

    A sample without a finite value is a run of its own. Runs are found inside
    position buckets; the few runs that go on from one bucket to the next take
    their start from a table with one row per bucket, so no task sorts a record.
    """
    placed = samples.select("record_id", F.col("lead").cast("int").alias("lead"), "sample_idx", "value",
                            F.floor(F.col("sample_idx") / bucket).alias("_b"))
    # Copies of a row share its bucket, so one shuffle serves to drop them and to find the runs.
    rows = (spread_by(placed, [*KEYS, "_b"], samples.count()).dropDuplicates([*KEYS, "_b", "sample_idx"])
            .withColumn("_ok", F.coalesce(F.abs("value") < float("inf"), F.lit(False))))
    inside = Window.partitionBy(*KEYS, "_b").orderBy("sample_idx")
    before = F.lag(F.struct("sample_idx", "_ok")).over(inside)
    joined = (F.col("sample_idx") == before["sample_idx"] + 1) & before["_ok"] & F.col("_ok")
    rows = (rows.withColumn("_new", F.when(before.isNotNull() & ~joined, F.col("sample_idx")))
            .withColumn("_start", F.max("_new").over(inside)))
    edges = rows.groupBy(*KEYS, "_b").agg(
        F.min(F.struct("sample_idx", "_ok")).alias("_first"), F.max(F.struct("sample_idx", "_ok")).alias("_last"),
        F.max("_new").alias("_new"))
    across = Window.partitionBy(*KEYS).orderBy("_b")
    prior = F.lag("_last").over(across)
    goes_on = F.coalesce((F.col("_first.sample_idx") == prior["sample_idx"] + 1) & prior["_ok"]
                         & F.col("_first._ok"), F.lit(False))
    edges = edges.withColumn("_head", F.when(~goes_on, F.col("_first.sample_idx")))
    known = F.last(F.coalesce("_new", "_head"), ignorenulls=True).over(
        across.rowsBetween(Window.unboundedPreceding, -1))
    heads = edges.select(*KEYS, "_b", F.coalesce("_head", known).alias("_head"))
    return rows.join(heads, [*KEYS, "_b"]).select(
        *KEYS, "sample_idx", "value", F.coalesce("_start", "_head").alias("run_start"))


def _filter_run(x: np.ndarray, left_known: bool, right_known: bool) -> np.ndarray:
    """Zero-phase filter of one run; an open end starts its pass from rest instead of the odd extension."""
    if left_known and right_known:
        return dsp.filtfilt_rows(x[None, :])[0]
    pad = dsp.PAD_LEN
    zi = dsp.steady_state()
    sig = x[None, :]
    left = 2.0 * sig[:, :1] - sig[:, pad:0:-1] if left_known else sig[:, :0]
    right = 2.0 * sig[:, -1:] - sig[:, -2:-(pad + 2):-1] if right_known else sig[:, :0]
    ext = np.concatenate([left, sig, right], axis=1)
    fwd = dsp.lfilter_rows(ext, zi[None, :] * ext[:, :1] if left_known else None)
    rev = fwd[:, ::-1]
    bwd = dsp.lfilter_rows(rev, zi[None, :] * rev[:, :1] if right_known else None)[:, ::-1]
    return bwd[0, left.shape[1]:left.shape[1] + x.shape[0]]


def _bandpass_pieces(chunk: int, warmup: int):
    """Filter the pieces (each the same part of its run) that one group holds."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["run_start", "sample_idx"])
        piece = int(pdf["_piece"].iloc[0])
        into = (pdf["sample_idx"] - pdf["run_start"]).to_numpy()
        values = pdf["value"].to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.full(len(pdf), np.nan)
        starts = np.flatnonzero(np.diff(pdf["run_start"].to_numpy(), prepend=np.iinfo(np.int64).min))
        for lo, hi in zip(starts, [*starts[1:], len(pdf)]):
            if into[hi - 1] < piece * chunk:
                continue  # The run ends before this piece of it.
            run_ends = into[hi - 1] < (piece + 1) * chunk + warmup
            if piece > 0 or not run_ends or hi - lo >= dsp.MIN_SIGNAL_LEN:
                out[lo:hi] = _filter_run(values[lo:hi], piece == 0, run_ends)
        pdf["filtered"] = out
        return pdf.loc[into // chunk == piece, [*KEYS, "sample_idx", "filtered"]]
    return run


def record_bandpass(samples: DataFrame, chunk: int = RUN_CHUNK, warmup: int = RUN_WARMUP) -> DataFrame:
    """Zero-phase band-pass along each record and lead, run by run of usable samples.

    A run is a stretch of consecutive positions with finite values; runs of 27
    samples or fewer, and samples outside runs, give null. A run of up to
    ``chunk`` samples (48 minutes at 360 Hz) is filtered whole, wherever it
    lies. A longer one is cut into pieces of that length, counted from its
    start, each filtered with ``warmup`` samples on either side; these differ
    from the whole-run filter by no more than that filter's own rounding. Short
    runs that start near one another share a task's group.
    """
    if chunk <= 2 * warmup + 2:
        raise ValueError("chunk must exceed twice the warm-up")
    into = F.col("sample_idx") - F.col("run_start")
    home = F.floor(into / chunk)
    before = F.when((home > 0) & (into - home * chunk <= warmup), home - 1)
    after = F.when((home + 1) * chunk - into <= warmup, home + 1)
    pieces = F.filter(F.array(home, before, after), lambda c: c.isNotNull())
    spread = (with_run_start(samples).withColumn("_piece", F.explode(pieces))
              .withColumn("_near", F.floor(F.col("run_start") / chunk)))
    groups = spread_by(spread, [*KEYS, "_near", "_piece"], samples.count())
    return groups.groupBy(*KEYS, "_near", "_piece").applyInPandas(
        _bandpass_pieces(chunk, warmup), "record_id string, lead int, sample_idx long, filtered double")
