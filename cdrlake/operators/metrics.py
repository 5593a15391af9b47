"""Monitoring queries over a table of metric samples.

Samples are rows ``metric, labels, ts, value`` (labels as sorted
``name=value`` text); a series is (metric, labels).  The operators give the
usual meaning of dashboard queries: label selection, alignment to a time grid
with a lookback, sums across series, counter rates with reset handling and
extrapolation to the window edges, and histogram quantiles.

Grid evaluation never materialises (series x grid points).  Each sample is
copied to just the grid points whose lookback or rate window contains it
(``window / step`` copies at most), then a grouped aggregate picks the
answer; empty stretches of the grid cost nothing.  Times are handled as
integer microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.labels import has_label, label_value, labels_text
from cdrlake.functions.levels import level_from_steps
from cdrlake.functions.timecols import (MICROS_PER_SECOND, epoch_micros, from_epoch_micros,
                                         ntz_literal)

SERIES = ["metric", "labels"]


@dataclass(frozen=True)
class Grid:
    """Evaluation times start + k * step for k >= 0, up to and including end."""

    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta

    def __post_init__(self):
        if self.step <= dt.timedelta(0):
            raise ValueError("step must be positive")
        if self.end < self.start:
            raise ValueError("end must not precede start")

    @property
    def start_us(self) -> int:
        return _micros(self.start - dt.datetime(1970, 1, 1))

    @property
    def step_us(self) -> int:
        return _micros(self.step)

    @property
    def last_index(self) -> int:
        return _micros(self.end - self.start) // self.step_us

    def time_of(self, k: Column) -> Column:
        return from_epoch_micros(F.lit(self.start_us) + k * F.lit(self.step_us))


def _needed(samples: DataFrame, grid: Grid, width: dt.timedelta) -> DataFrame:
    """The samples that some window of the grid can hold; the bounds reach the scan."""
    return samples.where(F.col("value").isNotNull() & (F.col("ts") > ntz_literal(grid.start - width))
                         & (F.col("ts") <= ntz_literal(grid.end)))


def _micros(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def _floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _ceil_div(a: Column, b: int) -> Column:
    return -_floor_div(-a, b)


def _covered_points(ts_us: Column, grid: Grid, width_us: int) -> Column:
    """Grid indexes k with ts <= t_k < ts + width, as an array (maybe empty).

    Equivalently the grid times t for which ts lies in (t - width, t].
    """
    rel = ts_us - F.lit(grid.start_us)
    lo = F.greatest(_ceil_div(rel, grid.step_us), F.lit(0))
    hi = F.least(_ceil_div(rel + F.lit(width_us), grid.step_us) - 1, F.lit(grid.last_index))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


# ----------------------------------------------------------------- selection

def select_series(samples: DataFrame, metric: str | Sequence[str] | None = None,
                  equals: Mapping[str, str] | None = None,
                  matches: Mapping[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels pass equality and whole-value regexes.

    A missing label reads as ''.  Rows are returned unchanged.
    """
    cond = F.lit(True)
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        cond = F.col("metric") == names[0] if len(names) == 1 else F.col("metric").isin(*names)
    for name, value in (equals or {}).items():
        cond = cond & (label_value("labels", name) == F.lit(value))
    for name, pattern in (matches or {}).items():
        cond = cond & label_value("labels", name).rlike(rf"^(?:{pattern})\z")
    return samples.where(cond)


def dedup_samples(samples: DataFrame) -> DataFrame:
    """At most one sample per (metric, labels, ts); repeats are identical."""
    return samples.groupBy("metric", "labels", "ts").agg(F.max("value").alias("value"))


# ---------------------------------------------------------------- resampling

def resample(samples: DataFrame, grid: Grid,
             lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per series and grid time t: the newest non-NULL sample in (t - lookback, t]."""
    width = _micros(lookback)
    if width <= 0:
        raise ValueError("lookback must be positive")
    s = _needed(samples, grid, lookback).select(
        "metric", "labels", "ts", "value", epoch_micros("ts").alias("t_us"))
    copies = s.select("metric", "labels", "ts", "value",
                      F.explode(_covered_points(F.col("t_us"), grid, width)).alias("k"))
    newest = copies.groupBy("metric", "labels", "k").agg(
        F.max_by("value", "ts").alias("value"))
    return newest.select("metric", "labels", grid.time_of(F.col("k")).alias("ts"), "value")


def sum_by(resampled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum across series at each time, grouped by the values of ``by`` labels.

    ``labels`` of the result holds only the ``by`` labels with a non-empty
    value, in the stored text form ('' when none).
    """
    keys = [label_value("labels", name).alias(f"__by_{i}") for i, name in enumerate(by)]
    grouped = resampled.select("ts", "value", *keys).groupBy(
        "ts", *[f"__by_{i}" for i in range(len(by))]).agg(F.sum("value").alias("value"))
    text = labels_text([(name, F.col(f"__by_{i}")) for i, name in enumerate(by)])
    return grouped.select("ts", text.alias("labels"), "value")


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """left - right for points with equal labels and time; others drop out."""
    l = left.select("labels", "ts", F.col("value").alias("l"))
    r = right.select("labels", "ts", F.col("value").alias("r"))
    return l.join(r, ["labels", "ts"]).select("labels", "ts", (F.col("l") - F.col("r")).alias("value"))


# --------------------------------------------------------------------- rates

def previous_sample(samples: DataFrame, bucket: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Add ``t_us``, the time in microseconds, and ``prev_us`` and ``prev_value``: the series' previous sample.

    The samples of a series are gathered by time bucket, so even a very long,
    dense series is split across tasks.  A window over these buckets brings each
    one the last sample before it.  The samples are read once.
    """
    at = epoch_micros("ts")
    buckets = samples.groupBy("metric", "labels", F.floor(at / F.lit(_micros(bucket))).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct(at.alias("t_us"), "value", "ts"))).alias("own"))
    in_order = Window.partitionBy("metric", "labels").orderBy("bucket")
    earlier = F.concat(F.array("before"), F.slice("own", F.lit(1), F.size("own") - 1))
    return (buckets.withColumn("before", F.lag(F.element_at("own", -1)).over(in_order))
            .select("metric", "labels", F.explode(F.arrays_zip(F.col("own").alias("now"), earlier.alias("prev"))).alias("s"))
            .select("metric", "labels", "s.now.ts", "s.now.value", "s.now.t_us",
                    F.col("s.prev.t_us").alias("prev_us"), F.col("s.prev.value").alias("prev_value")))


def _window_stats(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Per series and grid time: n, first and last sample, increase with resets."""
    width = _micros(window)
    if width <= 0:
        raise ValueError("window must be positive")
    clean = dedup_samples(_needed(samples, grid, window))
    s = previous_sample(clean)
    step = F.when(F.col("value") >= F.col("prev_value"),
                  F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    copies = s.select("metric", "labels", "t_us", "value", "prev_us", step.alias("step"),
                      F.explode(_covered_points(F.col("t_us"), grid, width)).alias("k"))
    t_k = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    inside = F.col("prev_us").isNotNull() & (F.col("prev_us") > t_k - F.lit(width))
    return copies.groupBy("metric", "labels", "k").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("t_us", "value")).alias("first"),
        F.max(F.struct("t_us", "value")).alias("last"),
        F.coalesce(F.sum(F.when(inside, F.col("step"))), F.lit(0.0)).alias("increase"))


def _extrapolated(stats: DataFrame, grid: Grid, window: dt.timedelta) -> Column:
    width_s = _micros(window) / MICROS_PER_SECOND
    t_k = (F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)).cast("double") / MICROS_PER_SECOND
    first_t = F.col("first.t_us").cast("double") / MICROS_PER_SECOND
    last_t = F.col("last.t_us").cast("double") / MICROS_PER_SECOND
    span = last_t - first_t
    gap = span / (F.col("n") - 1)
    head = first_t - (t_k - F.lit(width_s))
    tail = t_k - last_t
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    inc = F.col("increase")
    head = F.when((inc > 0) & (F.col("first.value") >= 0),
                  F.least(head, span * F.col("first.value") / inc)).otherwise(head)
    return inc * (span + head + tail) / span / F.lit(width_s)


def rate(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Per-second increase of each counter series over (t - window, t].

    Fewer than two samples in the window give no row.
    """
    stats = _window_stats(samples, grid, window).where(F.col("n") >= 2)
    return stats.select("metric", "labels", grid.time_of(F.col("k")).alias("ts"),
                        _extrapolated(stats, grid, window).alias("value"))


def increase(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Increase over the window: the rate times the window length in seconds."""
    seconds = _micros(window) / MICROS_PER_SECOND
    return rate(samples, grid, window).withColumn("value", F.col("value") * F.lit(seconds))


def rate_ratio(samples: DataFrame, numerator: str, denominator: str,
               grid: Grid, window: dt.timedelta) -> DataFrame:
    """Summed rate of ``numerator`` series over summed rate of ``denominator`` series."""
    rates = rate(samples.where(F.col("metric").isin(numerator, denominator)), grid, window)
    return ratio_of_rates(rates, numerator, denominator)


def ratio_of_rates(rates: DataFrame, numerator: str, denominator: str) -> DataFrame:
    """Per time: summed numerator rates over summed denominator rates.

    Rows exist where both sides have a rate; the value is NULL when the
    denominator is 0.
    """
    sums = (rates.where(F.col("metric").isin(numerator, denominator)).groupBy("ts").agg(
        F.sum(F.when(F.col("metric") == numerator, F.col("value"))).alias("num"),
        F.sum(F.when(F.col("metric") == denominator, F.col("value"))).alias("den")))
    return (sums.where(F.col("num").isNotNull() & F.col("den").isNotNull())
            .select("ts", F.try_divide("num", "den").alias("value")))


def histogram_quantile(bucket_rates: DataFrame, quantiles: Sequence[float],
                       group: Sequence[str]) -> DataFrame:
    """Quantiles from cumulative ``le`` buckets by linear interpolation.

    ``bucket_rates`` has the ``group`` columns, ``ts``, ``le`` (text, '+Inf'
    for the overflow bucket) and ``value``.  Counts are made non-decreasing
    with a running maximum; rank = q * count(+Inf); the first bucket reaching
    the rank is interpolated from the previous bucket (0 and 0 for the
    first).  In the +Inf bucket the highest finite bound is returned.  NULL
    when the total is 0, or when there is no +Inf or no finite bucket.
    Windows are per (group, time) and hold one row per bucket bound.
    """
    keys = list(group) + ["ts"]
    le_num = F.when(F.col("le") == "+Inf", F.lit(float("inf"))).otherwise(
        F.col("le").try_cast("double"))
    b = bucket_rates.withColumn("le_num", le_num).where(F.col("le_num").isNotNull())
    w = Window.partitionBy(*keys).orderBy("le_num")
    b = b.withColumn("cum", F.max("value").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    b = (b.withColumn("lo", F.coalesce(F.lag("le_num").over(w), F.lit(0.0)))
         .withColumn("count_lo", F.coalesce(F.lag("cum").over(w), F.lit(0.0))))
    whole = Window.partitionBy(*keys)
    is_inf = F.col("le_num") == float("inf")
    b = (b.withColumn("total", F.max(F.when(is_inf, F.col("cum"))).over(whole))
         .withColumn("top_finite", F.max(F.when(~is_inf, F.col("le_num"))).over(whole)))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    b = b.withColumn("quantile", F.explode(qs)).withColumn("rank", F.col("quantile") * F.col("total"))
    chosen = b.groupBy(*keys, "quantile").agg(
        F.first("total").alias("total"), F.first("top_finite").alias("top_finite"),
        F.min(F.when(F.col("cum") >= F.col("rank"),
                     F.struct("le_num", "lo", "cum", "count_lo"))).alias("c"))
    interpolated = (F.col("c.lo") + (F.col("c.le_num") - F.col("c.lo"))
                    * (F.col("rank") - F.col("c.count_lo"))
                    / (F.col("c.cum") - F.col("c.count_lo")))
    rank = F.col("quantile") * F.col("total")
    value = (F.when(F.col("total").isNull() | (F.col("total") <= 0)
                    | F.col("top_finite").isNull() | F.col("c").isNull(), F.lit(None))
             .when(F.col("c.le_num") == float("inf"), F.col("top_finite"))
             .otherwise(interpolated))
    return chosen.withColumn("rank", rank).select(
        *group, "quantile", "ts", value.cast("double").alias("value"))


def bucket_rate_sums(samples: DataFrame, bucket_metric: str, grid: Grid,
                     window: dt.timedelta, by: Sequence[str]) -> DataFrame:
    """Rates of histogram bucket counters summed by ``by`` labels and ``le``."""
    rates = rate(samples.where(F.col("metric") == bucket_metric), grid, window)
    return sum_bucket_rates(rates, bucket_metric, by)


def sum_bucket_rates(rates: DataFrame, bucket_metric: str, by: Sequence[str]) -> DataFrame:
    """Bucket rates of one histogram summed by ``by`` labels, ``le`` and time."""
    cols = [label_value("labels", name).alias(name) for name in by]
    return (rates.where(F.col("metric") == bucket_metric)
            .select(*cols, label_value("labels", "le").alias("le"), "ts", "value")
            .groupBy(*by, "le", "ts").agg(F.sum("value").alias("value")))


# ---------------------------------------------------------- series summaries

def last_value(samples: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Each series' newest sample (or newest with a non-NULL value)."""
    s = samples.where(F.col("value").isNotNull()) if skip_nulls else samples
    return s.groupBy("metric", "labels").agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


THRESHOLD_STEPS = ((None, "green"), (80.0, "red"))


def threshold(samples: DataFrame, steps=THRESHOLD_STEPS) -> DataFrame:
    """Add ``level``: the label of the highest step whose bound is <= value."""
    return samples.withColumn("level", level_from_steps(F.col("value"), steps))


def label_values(samples: DataFrame, label: str) -> DataFrame:
    """Distinct values of one label; series lacking it contribute nothing."""
    return (samples.where(has_label("labels", label))
            .select(label_value("labels", label).alias("label_value")).distinct())


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Per metric: series, samples, repeated scrapes, NULL values, time range.

    Three stacked aggregates (per timestamp, per series, per metric), each
    with map-side combining, instead of two distinct counts in one aggregate.
    """
    per_ts = samples.groupBy("metric", "labels", "ts").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("value").isNull()).alias("nulls"))
    per_series = per_ts.groupBy("metric", "labels").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("stamps"), F.sum("nulls").alias("nulls"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_series.groupBy("metric").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("c").cast("long").alias("samples"),
        (F.sum("c") - F.sum("stamps")).cast("long").alias("repeated_samples"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def stale_series(samples: DataFrame, as_of: dt.datetime,
                 staleness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Series whose newest sample at ``as_of`` is older than ``as_of - staleness``."""
    limit = as_of - staleness
    newest = (samples.where(F.col("ts") <= ntz_literal(as_of))
              .groupBy("metric", "labels").agg(F.max("ts").alias("last_ts")))
    silent = _floor_div(epoch_micros(ntz_literal(as_of)) - epoch_micros("last_ts"), MICROS_PER_SECOND)
    return (newest.where(F.col("last_ts") < ntz_literal(limit))
            .select("metric", "labels", "last_ts", silent.alias("silent_seconds")))


def downsample(samples: DataFrame, bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per series and bucket: min, max, mean, count and last non-NULL value.

    Buckets are aligned to midnight (for widths that divide a day).
    """
    width = _micros(bucket)
    s = dedup_samples(samples).where(F.col("value").isNotNull())
    start = _floor_div(epoch_micros("ts"), width) * F.lit(width)
    s = s.withColumn("bucket_start", from_epoch_micros(start))
    return s.groupBy("metric", "labels", "bucket_start").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.count("value").alias("samples"),
        F.max_by("value", "ts").alias("last_value"))
