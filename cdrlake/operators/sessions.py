"""Sessionisation and peak concurrency of calls, without hot partitions.

Both operators need calls in time order, which naively means one window
partition per customer (sessions) or one over everything (concurrency).  A
customer can hold a large share of all calls, so both split time into
buckets: ordered work happens inside (key, bucket) partitions, and only one
summary row per bucket crosses bucket borders.  The bucket windows therefore
see at most (time span / bucket width) rows per key, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from cdrlake.session import checkpoint_root


def call_sessions(cdr: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 900) -> DataFrame:
    """Group each customer's calls into sessions split by gaps > ``gap_seconds``.

    A call opens a session when its start is more than the gap after the
    previous call's start (equal starts stay together).

    A time bucket no wider than the gap can't hold the border of a session, so
    calls are first reduced to one row per (customer, bucket) by a hash
    aggregate; only these rows are put in order.
    """
    if not 0 < bucket_seconds <= gap_seconds:
        raise ValueError("bucket_seconds must be positive and at most gap_seconds")
    t = epoch_micros("call_start_time")
    buckets = (cdr.where(F.col("customer_id").isNotNull() & F.col("call_start_time").isNotNull())
               .select("customer_id", "call_start_time", "call_end_time", "cost", t.alias("t"),
                       F.floor(t / F.lit(bucket_seconds * MICROS_PER_SECOND)).alias("b"))
               .groupBy("customer_id", "b").agg(
                   F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                   F.min("call_start_time").alias("start"),
                   F.max(F.greatest("call_start_time", "call_end_time")).alias("end"),
                   F.count(F.lit(1)).alias("calls"),
                   F.sum(F.col("cost").cast("decimal(20,2)")).alias("cost")))
    in_order = Window.partitionBy("customer_id").orderBy("b")
    gap = F.col("first_t") - F.lag("last_t").over(in_order)
    opens = buckets.withColumn("opens", (gap > gap_seconds * MICROS_PER_SECOND).cast("long"))
    numbered = opens.withColumn("session_no", F.sum(F.coalesce("opens", F.lit(1))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_id", "session_no").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("calls").cast("long").alias("calls"),
        F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("total_cost"),
    ).drop("session_no")


def concurrent_calls_peak(cdr: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Peak number of simultaneous voice calls in each clock hour.

    A call occupies [start, end); one ending when another starts does not
    overlap it.  Start and end events are netted per instant first (so many
    calls at one instant cost one row), running counts are taken inside
    minute buckets, and a window over the bounded bucket table carries the
    count across buckets.
    """
    if 3600 % bucket_seconds:
        raise ValueError("bucket_seconds must divide an hour")
    width = bucket_seconds * MICROS_PER_SECOND
    hour = 3600 * MICROS_PER_SECOND
    calls = cdr.where((norm_category("call_type") == "voice")
                      & F.col("call_start_time").isNotNull() & F.col("call_end_time").isNotNull()
                      & (F.col("call_end_time") > F.col("call_start_time")))
    events = calls.select(F.explode(F.array(
        F.struct(epoch_micros("call_start_time").alias("t"), F.lit(1).alias("d")),
        F.struct(epoch_micros("call_end_time").alias("t"), F.lit(-1).alias("d")))).alias("e"))
    instants = (events.groupBy(F.col("e.t").alias("t")).agg(F.sum("e.d").alias("net"))
                .withColumn("b", F.floor(F.col("t") / width)))
    inside = Window.partitionBy("b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    instants = instants.withColumn("run", F.sum("net").over(inside))
    buckets = instants.groupBy("b").agg(
        F.sum("net").alias("net_b"), F.max("run").alias("max_run"),
        F.sum(F.when(F.col("t") == F.col("b") * width, F.col("net"))).alias("net_at_start"))
    # One row per bucket that holds an event: bounded by span / bucket width.
    # It feeds both the hour table and the hour grid, so it is materialised.
    checkpoint_root(cdr.sparkSession)
    buckets = buckets.checkpoint(eager=True)
    ordered = Window.orderBy("b")
    buckets = buckets.withColumn(
        "base", F.coalesce(F.sum("net_b").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    buckets = buckets.withColumn("h", F.floor(F.col("b") * width / hour))
    per_hour = buckets.groupBy("h").agg(
        F.sum("net_b").alias("net_h"),
        F.max(F.col("base") + F.col("max_run")).alias("bucket_peak"),
        F.sum(F.when(F.col("b") * width == F.col("h") * hour, F.col("net_at_start")))
        .alias("net_exact"))
    bounds = buckets.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("h"))
    hours = grid.join(per_hour, "h", "left")
    before = F.coalesce(F.sum("net_h").over(
        Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("at_h", before + F.coalesce("net_exact", F.lit(0)))
    peak = F.greatest("at_h", "bucket_peak")
    return (hours.select(from_epoch_micros(F.col("h") * hour).alias("hour_start"),
                         peak.cast("long").alias("peak_concurrent"))
            .where(F.col("peak_concurrent") > 0))
