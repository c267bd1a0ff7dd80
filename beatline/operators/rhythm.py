"""Heart rhythm from annotation marks: rhythm episodes, the variability of beat intervals and an hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Annotation symbols that mark a beat.
BEAT_SYMBOLS = ["N", "L", "R", "A", "a", "J", "S", "V", "F", "e", "j", "E", "/", "f", "Q"]
VENTRICULAR = ["V", "E"]
SUPRAVENTRICULAR = ["A", "a", "J", "S"]

RATE_HZ = 360.0
FIVE_MINUTES = 108_000  # samples
HOUR = 1_296_000  # samples


def rhythm_episodes(annotations: DataFrame) -> DataFrame:
    """Stretches of one rhythm per record, with duration, beats and heart rate.

    A rhythm mark has symbol '+' and a note that starts with '('. It starts an
    episode unless the record is already in that rhythm; of several at one
    position the one with the largest ann_idx counts. The last episode ends
    with, and includes, the record's last mark. Beats find their episode
    through five-minute buckets, so a long record spreads over tasks.
    """
    marks = annotations.dropDuplicates(["record_id", "ann_idx"])
    note = F.col("aux_note")
    changes = (marks.where((F.col("symbol") == "+") & note.startswith("("))
               .groupBy("record_id", F.col("sample_idx").alias("start_sample"))
               .agg(F.max_by(F.regexp_replace(note, "\\x00+$", ""), "ann_idx").alias("rhythm")))
    order = Window.partitionBy("record_id").orderBy("start_sample")
    starts = (changes.withColumn("_before", F.lag("rhythm").over(order))
              .where(~F.col("rhythm").eqNullSafe(F.col("_before"))))
    last = marks.groupBy("record_id").agg(F.max("sample_idx").alias("_last"))
    following = F.lead("start_sample").over(order)
    episodes = (starts.join(last, "record_id")
                .withColumn("_stop", F.coalesce(following, F.col("_last") + 1))
                .withColumn("end_sample", F.least("_stop", "_last")))
    reach = F.sequence(F.floor(F.col("start_sample") / FIVE_MINUTES), F.floor((F.col("_stop") - 1) / FIVE_MINUTES))
    spans = episodes.select("record_id", "start_sample", "_stop", F.explode(reach).alias("_bucket"))
    beats = (marks.where(F.col("symbol").isin(BEAT_SYMBOLS))
             .select("record_id", "sample_idx", F.floor(F.col("sample_idx") / FIVE_MINUTES).alias("_bucket")))
    counts = (beats.join(spans, ["record_id", "_bucket"])
              .where((F.col("sample_idx") >= F.col("start_sample")) & (F.col("sample_idx") < F.col("_stop")))
              .groupBy("record_id", "start_sample").agg(F.count(F.lit(1)).alias("_beats")))
    seconds = (F.col("end_sample") - F.col("start_sample")) / RATE_HZ
    beats_found = F.coalesce(F.col("_beats"), F.lit(0))
    return episodes.join(counts, ["record_id", "start_sample"], "left").select(
        "record_id", "start_sample", "end_sample", "rhythm", seconds.alias("duration_s"), beats_found.alias("beats"),
        F.when(seconds > 0, 60 * beats_found / seconds).alias("beats_per_minute"))


def heart_rate_variability(annotations: DataFrame) -> DataFrame:
    """Mean, SDNN and RMSSD of the time between normal beats, per record and five minutes.

    An interval lies between two successive beats that are both normal, and
    belongs to its later beat's window. Beats are ordered inside a window only;
    the beat before a window comes from a table with one row per window.
    """
    at = F.col("sample_idx")
    beats = (annotations.dropDuplicates(["record_id", "ann_idx"]).where(F.col("symbol").isin(BEAT_SYMBOLS))
             .select("record_id", (F.floor(at / FIVE_MINUTES) * FIVE_MINUTES).alias("window_start"),
                     F.struct("sample_idx", "ann_idx", "symbol").alias("beat")))
    inside = Window.partitionBy("record_id", "window_start").orderBy("beat")
    across = Window.partitionBy("record_id").orderBy("window_start")
    earlier = (beats.groupBy("record_id", "window_start").agg(F.max("beat").alias("_last"))
               .select("record_id", "window_start", F.lag("_last").over(across).alias("_earlier")))
    pairs = (beats.withColumn("_prior", F.lag("beat").over(inside))
             .join(earlier, ["record_id", "window_start"])
             .withColumn("_prior", F.coalesce("_prior", "_earlier")))
    normal = (F.col("beat.symbol") == "N") & (F.col("_prior.symbol") == "N")
    gap = 1000 * (F.col("beat.sample_idx") - F.col("_prior.sample_idx")) / RATE_HZ
    steps = (pairs.withColumn("_ms", F.when(normal, gap))
             .withColumn("_step", F.col("_ms") - F.lag("_ms").over(inside)))
    return steps.groupBy("record_id", "window_start").agg(
        F.count("_ms").alias("intervals"), F.avg("_ms").alias("mean_ms"), F.stddev_pop("_ms").alias("sdnn_ms"),
        F.sqrt(F.avg(F.col("_step") * F.col("_step"))).alias("rmssd_ms")).where(F.col("intervals") > 0)


def hourly_report(annotations: DataFrame) -> DataFrame:
    """Beats, heart rate, longest interval and ectopic beats per record and hour.

    An interval belongs to the hour of its later beat. A run is a maximal
    series of ventricular beats and belongs whole to the hour of its first one;
    two beats make a couplet. Beats are ordered inside an hour only: what
    crosses its start comes from tables with one row per hour.
    """
    at = F.col("sample_idx")
    beats = (annotations.dropDuplicates(["record_id", "ann_idx"]).where(F.col("symbol").isin(BEAT_SYMBOLS))
             .select("record_id", (F.floor(at / HOUR) * HOUR).alias("hour_start"),
                     F.struct("sample_idx", "ann_idx", "symbol").alias("beat")))
    inside = Window.partitionBy("record_id", "hour_start").orderBy("beat")
    across = Window.partitionBy("record_id").orderBy("hour_start")
    earlier = (beats.groupBy("record_id", "hour_start").agg(F.max("beat").alias("_last"))
               .select("record_id", "hour_start", F.lag("_last").over(across).alias("_earlier")))
    ordered = (beats.withColumn("_prior", F.lag("beat").over(inside)).join(earlier, ["record_id", "hour_start"])
               .withColumn("_prior", F.coalesce("_prior", "_earlier"))
               .withColumn("_gap", F.col("beat.sample_idx") - F.col("_prior.sample_idx"))
               .withColumn("_ventricular", F.col("beat.symbol").isin(VENTRICULAR)))
    hours = ordered.groupBy("record_id", "hour_start").agg(
        F.count(F.lit(1)).alias("beats"), F.avg("_gap").alias("_mean"), F.max("_gap").alias("_longest"),
        F.count_if("_ventricular").alias("ventricular"),
        F.count_if(F.col("beat.symbol").isin(SUPRAVENTRICULAR)).alias("supraventricular"))

    # Parts of runs inside an hour; one that goes on from an earlier hour has no start of its own.
    begins = F.col("_ventricular") & ~F.coalesce(F.col("_prior.symbol").isin(VENTRICULAR), F.lit(False))
    parts = (ordered.withColumn("_start", F.last(F.when(begins, F.col("beat")), ignorenulls=True).over(inside))
             .where("_ventricular").groupBy("record_id", "hour_start", "_start").agg(F.count(F.lit(1)).alias("_n")))
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    continued = (parts.groupBy("record_id", "hour_start")
                 .agg(F.max("_start").alias("_latest"), F.max(F.when(F.col("_start").isNull(), F.col("_n"))).alias("_n"))
                 .withColumn("_start", F.last("_latest", ignorenulls=True).over(before)).where("_n is not null"))
    runs = (parts.where("_start is not null").select("record_id", "_start", "_n")
            .unionByName(continued.select("record_id", "_start", "_n"))
            .groupBy("record_id", "_start").agg(F.sum("_n").alias("_n"))
            .groupBy("record_id", (F.floor(F.col("_start.sample_idx") / HOUR) * HOUR).alias("hour_start"))
            .agg(F.count_if(F.col("_n") == 2).alias("couplets"), F.count_if(F.col("_n") > 2).alias("runs"),
                 F.max("_n").alias("longest_run")))
    return hours.join(runs, ["record_id", "hour_start"], "left").select(
        "record_id", "hour_start", "beats", F.when(F.col("_mean") > 0, 60 * RATE_HZ / F.col("_mean")).alias("mean_bpm"),
        (F.col("_longest") / RATE_HZ).alias("longest_interval_s"), "ventricular", "supraventricular",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("couplets", "runs", "longest_run")])
