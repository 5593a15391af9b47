"""Subscribers with several calls in progress at once, a sign of a copied SIM card.

A customer may hold a large share of all calls, so calls are never compared in
pairs.  They are reduced to the instants at which one starts or ends.  Running
numbers are taken within time buckets, and a table with one row per customer
and bucket carries them from bucket to bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from cdrlake.operators.quality import COPY_FIELDS
from cdrlake.sources.staging import stored


def cloned_sim_alerts(cdr: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Customers with overlapping voice calls: how many calls overlap, the peak, and when it began.

    A call lasts from its start up to its end, which no longer belongs to it.
    Records that agree on every call field are one call.
    """
    start, end = F.col("call_start_time"), F.col("call_end_time")
    calls = (cdr.where(F.col("customer_id").isNotNull() & (norm_category("call_type") == "voice") & (end > start))
             .select(*COPY_FIELDS).distinct()
             .select("customer_id", epoch_micros("call_start_time").alias("start"), epoch_micros("call_end_time").alias("end")))
    events = calls.select("customer_id", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("step"), F.col("end").alias("until")),
        F.struct(F.col("end").alias("t"), F.lit(-1).alias("step"), F.lit(None).cast("long").alias("until")))).alias("e"))
    width = F.lit(bucket_seconds * MICROS_PER_SECOND)
    instants = events.groupBy("customer_id", F.col("e.t").alias("t")).agg(
        F.sum("e.step").alias("step"), F.count("e.until").alias("starts"), F.max("e.until").alias("until")).withColumn(
        "bucket", F.floor(F.col("t") / width))
    opened = F.when(F.col("starts") > 0, F.col("t"))

    inside = Window.partitionBy("customer_id", "bucket")
    instants = stored(instants.select(
        "*", F.sum("step").over(inside.orderBy("t")).alias("running"),
        F.min(opened).over(inside.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)).alias("next_start")), "instants")
    across = Window.partitionBy("customer_id")
    buckets = instants.groupBy("customer_id", "bucket").agg(F.sum("step").alias("step"), F.min(opened).alias("opened")).select(
        "customer_id", "bucket", (F.sum("step").over(across.orderBy("bucket")) - F.col("step")).alias("before"),
        F.min("opened").over(across.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("later_start"))
    busy = F.col("running") + F.col("before")
    # Alone at its start, a call overlaps another if that one starts before it ends.
    overlapping = F.when(busy > 1, F.col("starts")).when(
        F.col("until") > F.coalesce("next_start", "later_start"), F.col("starts")).otherwise(0)
    return (instants.join(buckets, ["customer_id", "bucket"]).groupBy("customer_id").agg(
        F.sum("starts").alias("voice_calls"), F.sum(overlapping).cast("long").alias("overlapping_calls"),
        F.max(busy).alias("peak_calls"), F.min(F.when(busy > 1, F.col("t"))).alias("first"))
        .where(F.col("peak_calls") > 1)
        .select("customer_id", "voice_calls", "overlapping_calls", "peak_calls", from_epoch_micros("first").alias("first_overlap")))
