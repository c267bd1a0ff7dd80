"""The nine summary statistics, in array form and in grouped form.

Definitions, for a series x of n values: mean; population std sqrt(m2) with
m_k = sum((x - mean)^k) / n; max; min; exact median (mean of the two middle
values when n is even); energy sum(x^2); Shannon entropy in nats of
p = |x| / sum|x| (zeros add nothing; undefined when sum|x| = 0); skewness
m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3, without bias correction and
undefined when every value is equal. Undefined values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.dsp import STAT_NAMES


def _sum(x: Column, term) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + term(v))


def with_array_stats(df: DataFrame, array_col: str, prefix: str = "") -> DataFrame:
    """Add the nine statistics of an array column as columns ``<prefix><name>``.

    The array must hold no nulls (validate first). Each step materialises its
    inputs so that the mean and the moments are computed once per row.
    """
    x = F.col(array_col)
    n = F.size(x).cast("double")
    tmp = f"__{array_col}_"
    df = df.withColumn(tmp + "mean", F.try_divide(_sum(x, lambda v: v), n))
    mean = F.col(tmp + "mean")
    df = df.withColumn(tmp + "abs", _sum(x, F.abs))
    total = F.col(tmp + "abs")
    df = (df
          .withColumn(tmp + "m2", F.try_divide(_sum(x, lambda v: F.pow(v - mean, 2)), n))
          .withColumn(tmp + "m3", F.try_divide(_sum(x, lambda v: F.pow(v - mean, 3)), n))
          .withColumn(tmp + "m4", F.try_divide(_sum(x, lambda v: F.pow(v - mean, 4)), n))
          .withColumn(tmp + "sorted", F.array_sort(x)))
    m2, m3, m4 = F.col(tmp + "m2"), F.col(tmp + "m3"), F.col(tmp + "m4")
    srt = F.col(tmp + "sorted")
    size = F.size(x)
    hi, lo = F.array_max(x), F.array_min(x)
    flat = hi == lo
    entropy_terms = _sum(x, lambda v: F.when(v != 0, (F.abs(v) / total) * F.ln(F.abs(v) / total))
                         .otherwise(F.lit(0.0)))
    values = {
        "mean": mean,
        "std": F.sqrt(m2),
        "max": hi,
        "min": lo,
        "median": F.when(size > 0, (F.get(srt, F.floor((size - 1) / 2).cast("int"))
                                    + F.get(srt, F.floor(size / 2).cast("int"))) / 2),
        "energy": F.when(size > 0, _sum(x, lambda v: v * v)),
        "entropy": F.when(total > 0, -entropy_terms),
        "skewness": F.when(~flat, F.try_divide(m3, F.pow(m2, 1.5))),
        "kurtosis": F.when(~flat, F.try_divide(m4, m2 * m2) - 3.0),
    }
    df = df.select("*", *[values[name].alias(prefix + name) for name in STAT_NAMES])
    return df.drop(*[tmp + s for s in ("mean", "abs", "m2", "m3", "m4", "sorted")])


def array_stats_array(df: DataFrame, array_col: str, out_col: str) -> DataFrame:
    """The nine statistics of an array column as one array<double> column ``out_col``."""
    prefix = f"__{out_col}_"
    df = with_array_stats(df, array_col, prefix)
    df = df.withColumn(out_col, F.array(*[F.col(prefix + n) for n in STAT_NAMES]))
    return df.drop(*[prefix + n for n in STAT_NAMES])


def grouped_stats(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """The nine statistics of ``value`` per group, plus ``n`` (values used).

    Nulls and NaN are left out; a group with no values left keeps its row,
    with ``n`` = 0 and null statistics. Sums and moments use Spark's partial
    aggregation. The exact median counts each distinct value once per group and
    finds the middle ranks with a running total, so a group never has to hold
    its values in memory at once.
    """
    v = F.col(value)
    masked = df.select(*keys, F.when(~F.isnan(v), v).alias("v"))
    sums = masked.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("std"),
        F.max("v").alias("max"),
        F.min("v").alias("min"),
        F.sum(F.col("v") * F.col("v")).alias("energy"),
        F.sum(F.abs("v")).alias("_abs"),
        F.sum(F.when(F.col("v") != 0, F.abs("v") * F.ln(F.abs("v"))).otherwise(0.0)).alias("_xlogx"),
        F.skewness("v").alias("_skew"),
        F.kurtosis("v").alias("_kurt"),
    )
    median = exact_median(masked.where(F.col("v").isNotNull()), keys, "v").select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], "median")
    # A null-safe join infers no key filters, so both branches keep the same
    # plan below the first shuffle and Spark reuses that exchange.
    on = [sums[k].eqNullSafe(median[f"_m_{k}"]) for k in keys]
    out = sums.join(median, on, "left")
    flat = F.col("max") == F.col("min")
    total = F.col("_abs")
    return out.select(
        *keys, "n", "mean", "std", "max", "min", "median", "energy",
        F.when(total > 0, F.ln(total) - F.col("_xlogx") / total).alias("entropy"),
        F.when(~flat, F.col("_skew")).alias("skewness"),
        F.when(~flat, F.col("_kurt")).alias("kurtosis"),
    )


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group: (keys..., median).

    A mergeable quantile sketch, whose rank error is at most 1/10,000 of the
    group, first brackets the median. Smaller values are only counted, so that
    the running total that gives exact ranks covers about 1/2,000 of a group.
    """
    brackets = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                     F.percentile_approx(value, [0.4998, 0.5002], 10_000).alias("_q"))
    brackets = brackets.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_n", "_q")
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    near = counts.join(brackets, [counts[k].eqNullSafe(brackets[f"_b_{k}"]) for k in keys])
    near = (near.where(F.col(value) <= F.col("_q")[1])
            .groupBy(*keys, "_n", F.when(F.col(value) >= F.col("_q")[0], F.col(value)).alias(value))
            .agg(F.sum("_c").alias("_c")))
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(value))
    ranked = near.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lo_rank = F.floor((F.col("_n") - 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2)
    before = F.col("_upto") - F.col("_c")
    covers_lo = (before <= lo_rank) & (lo_rank < F.col("_upto"))
    covers_hi = (before <= hi_rank) & (hi_rank < F.col("_upto"))
    picked = ranked.where(covers_lo | covers_hi)
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(covers_lo, F.col(value))) + F.max(F.when(covers_hi, F.col(value)))) / 2)
        .alias("median"))
