"""Dashboard reports over metric samples, as one long table each.

Both reports are declared as lists of measures.  The samples are scanned
once per report: every metric a report needs is resampled (or rated) in one
pass, and each measure is then a filter and a small aggregate over that
result, materialised once.  Output rows are ``measure, series, ts, value``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.labels import label_value
from cdrlake.functions.levels import level_from_steps
from cdrlake.operators import metrics as m
from cdrlake.session import checkpoint_root

OUTPUT = ["measure", "series", "ts", "value"]


def _shared(df: DataFrame) -> DataFrame:
    """Materialise an intermediate read by many measures (reliable checkpoint).

    Each measure filters it differently, so without this Spark would
    recompute it once per measure.  It is one row per series and grid time.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

# Pod-level sums: (measure, metric, role or None for every pod).
POD_SUMS = [
    ("drivers_running", "pod_running", "driver"),
    ("executors_running", "pod_running", "executor"),
    ("cpu_requested_driver", "pod_cpu_request_cores", "driver"),
    ("cpu_requested_executor", "pod_cpu_request_cores", "executor"),
    ("cpu_requested_all", "pod_cpu_request_cores", None),
    ("memory_requested_driver", "pod_memory_request_bytes", "driver"),
    ("memory_requested_executor", "pod_memory_request_bytes", "executor"),
    ("memory_requested_all", "pod_memory_request_bytes", None),
]
# Per-pod values: (measure, metric).
POD_VALUES = [
    ("heap_used", "jvm_heap_used_bytes"),
    ("heap_max", "jvm_heap_max_bytes"),
    ("listener_queue_size", "listener_queue_size"),
]


def workload_report(samples: DataFrame, namespaces: str, grid: m.Grid,
                    lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Resource and JVM measures of application pods, filtered by namespace regex."""
    metrics = sorted({metric for _, metric, _ in POD_SUMS} | {metric for _, metric in POD_VALUES})
    picked = m.select_series(samples, metrics, matches={"namespace": namespaces})
    aligned = _shared(m.resample(picked, grid, lookback).select(
        "metric", "ts", "value",
        label_value("labels", "role").alias("role"),
        label_value("labels", "pod").alias("pod")))
    # One aggregate for every role-level sum: per (metric, role, ts), then
    # the '_all' sums add up the roles (including pods with no role).
    by_role = aligned.groupBy("metric", "role", "ts").agg(F.sum("value").alias("value"))
    parts = []
    for measure, metric, role in POD_SUMS:
        part = by_role.where(F.col("metric") == metric)
        if role is None:
            part = part.groupBy("ts").agg(F.sum("value").alias("value"))
        else:
            part = part.where(F.col("role") == role)
        parts.append(part.select(F.lit(measure).alias("measure"), F.lit("all").alias("series"),
                                 "ts", "value"))
    for measure, metric in POD_VALUES:
        parts.append(aligned.where(F.col("metric") == metric).select(
            F.lit(measure).alias("measure"), F.col("pod").alias("series"), "ts", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*OUTPUT)


# Operator totals summed over instances: (measure, metric).
OPERATOR_SUMS = [
    ("apps_submitted", "apps_submitted_total"),
    ("apps_running", "apps_running"),
    ("apps_succeeded", "apps_succeeded_total"),
    ("executors_failed", "executors_failed_total"),
    ("executors_running", "executors_running"),
    ("executors_succeeded", "executors_succeeded_total"),
    ("failed_apps_run_seconds", "app_failed_run_seconds_total"),
]
# Work-queue gauges and counters per controller: (measure, metric).
QUEUE_VALUES = [
    ("queue_adds", "workqueue_adds_total"),
    ("queue_retries", "workqueue_retries_total"),
    ("queue_unfinished_work_seconds", "workqueue_unfinished_work_seconds"),
    ("queue_longest_running_seconds", "workqueue_longest_running_processor_seconds"),
    ("queue_depth", "workqueue_depth"),
]
QUEUE_HISTOGRAMS = [
    ("queue_wait_seconds", "workqueue_queue_duration_seconds_bucket"),
    ("queue_work_seconds", "workqueue_work_duration_seconds_bucket"),
]
QUANTILES = (0.5, 0.9, 0.99)


def controller_report(samples: DataFrame, grid: m.Grid, lookback: dt.timedelta,
                      window: dt.timedelta) -> DataFrame:
    """Application-outcome and work-queue measures of the job operator.

    ``apps_not_succeeded`` is submitted minus succeeded, series by series, so it
    counts running as well as failed applications.  ``queue_depth_level`` is
    1 when the depth reaches the red step at 80, else 0.  Latency quantiles
    come from the rates of the histogram buckets, per controller.
    """
    gauges = sorted({metric for _, metric in OPERATOR_SUMS} | {metric for _, metric in QUEUE_VALUES})
    aligned = _shared(m.resample(m.select_series(samples, gauges), grid, lookback))
    parts = []
    for measure, metric in OPERATOR_SUMS:
        part = (aligned.where(F.col("metric") == metric).groupBy("ts")
                .agg(F.sum("value").alias("value")))
        parts.append(part.select(F.lit(measure).alias("measure"), F.lit("all").alias("series"),
                                 "ts", "value"))
    submitted = aligned.where(F.col("metric") == "apps_submitted_total")
    succeeded = aligned.where(F.col("metric") == "apps_succeeded_total")
    not_ok = m.difference(submitted, succeeded).groupBy("ts").agg(F.sum("value").alias("value"))
    parts.append(not_ok.select(F.lit("apps_not_succeeded").alias("measure"),
                               F.lit("all").alias("series"), "ts", "value"))
    for measure, metric in QUEUE_VALUES:
        part = (aligned.where(F.col("metric") == metric)
                .groupBy(label_value("labels", "controller").alias("series"), "ts")
                .agg(F.sum("value").alias("value")))
        parts.append(part.select(F.lit(measure).alias("measure"), "series", "ts", "value"))
        if metric == "workqueue_depth":
            level = level_from_steps(F.col("value"), m.THRESHOLD_STEPS)
            parts.append(part.select(F.lit("queue_depth_level").alias("measure"), "series", "ts",
                                     F.when(level == "red", 1.0).when(level.isNotNull(), 0.0)
                                     .alias("value")))
    # One rate pass over every counter the rates below need, shared by the
    # ratio and the quantiles.
    counters = ["app_run_seconds_sum", "app_run_seconds_count"] + [h for _, h in QUEUE_HISTOGRAMS]
    rates = _shared(m.rate(m.select_series(samples, counters), grid, window))
    mean_run = m.ratio_of_rates(rates, "app_run_seconds_sum", "app_run_seconds_count")
    parts.append(mean_run.select(F.lit("mean_successful_run_seconds").alias("measure"),
                                 F.lit("all").alias("series"), "ts", "value"))
    for measure, metric in QUEUE_HISTOGRAMS:
        sums = m.sum_bucket_rates(rates, metric, ["controller"])
        q = m.histogram_quantile(sums, QUANTILES, ["controller"])
        parts.append(q.select(
            F.concat(F.lit(measure + "_p"), (F.col("quantile") * 100).cast("int").cast("string"))
            .alias("measure"),
            F.col("controller").alias("series"), "ts", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*OUTPUT)
