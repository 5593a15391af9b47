"""What batch applications took from the cluster, from the samples of their pods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.labels import label_value
from cdrlake.functions.timecols import epoch_micros

#: Columns made from metrics.
METRICS = {"running": "pod_running", "cores": "pod_cpu_request_cores", "memory": "pod_memory_request_bytes",
           "heap_used": "jvm_heap_used_bytes", "heap_max": "jvm_heap_max_bytes"}

#: How long a sample holds at most, when the next one is late.
LONGEST_HOLD = dt.timedelta(minutes=5)

_HOUR = 3600e6
_GIB = float(2 ** 30)


def app_resource_usage(samples: DataFrame, longest_hold: dt.timedelta = LONGEST_HOLD) -> DataFrame:
    """Run time, executors, core-hours, memory-hours and peak heap share of each application.

    A requested amount holds until the series' next sample, at most
    ``longest_hold``; its last sample holds no time.  The samples are read and
    shuffled once: all metrics of a pod meet in one row for each scrape.
    """
    app = label_value("labels", "app")
    scrapes = (samples.where(F.col("metric").isin(*METRICS.values()) & (app != "")).repartition("labels")
               .groupBy("labels", "ts").agg(
                   F.max(F.col("metric") == METRICS["running"]).alias("seen"),
                   *(F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(name) for name, metric in METRICS.items())))
    later = Window.partitionBy("labels").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)

    def amount(name: str) -> Column:
        """The column times the microseconds that it holds."""
        following = F.min(F.when(F.col(name).isNotNull(), epoch_micros("ts"))).over(later)
        wait, most = following - epoch_micros("ts"), F.lit(longest_hold // dt.timedelta(microseconds=1))
        return F.col(name) * F.when(wait > most, most).otherwise(wait)

    held = scrapes.select("labels", "ts", "seen", amount("cores").alias("cores"), amount("memory").alias("memory"),
                          F.when(F.col("heap_max") > 0, F.col("heap_used") / F.col("heap_max")).alias("heap_share"))
    seen = F.when(F.col("seen"), F.col("ts"))
    pods = held.groupBy("labels").agg(
        F.min(seen).alias("started"), F.max(seen).alias("ended"), F.sum("cores").alias("cores"), F.sum("memory").alias("memory"),
        F.max("heap_share").alias("heap_share"))
    is_executor = F.col("started").isNotNull() & (label_value("labels", "role") == "executor")
    return pods.groupBy(label_value("labels", "namespace").alias("namespace"), app.alias("app")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.count_distinct(F.when(is_executor, label_value("labels", "pod"))).alias("executors"),
        F.coalesce(F.sum("cores") / _HOUR, F.lit(0.0)).alias("core_hours"),
        F.coalesce(F.sum("memory") / _HOUR / _GIB, F.lit(0.0)).alias("gib_hours"),
        F.max("heap_share").alias("peak_heap_share")).where(F.col("started").isNotNull())
