"""Alerts on customers whose spend in a calendar month reaches a limit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrlake.functions.money import exact_sum
from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros, month_start
from cdrlake.streaming.batches import BatchTable
from cdrlake.streaming.calls import StreamSource, run_query

KEYS = ("customer_id", "month")


def _spends(out: str, merge_every: int = 20) -> BatchTable:
    return BatchTable(f"{out}/spends", KEYS, "customer_id string, month date, spend decimal(20,2), "
                      "alert struct<cdr_id: bigint, created_at: timestamp_ntz, spend: decimal(20,2)>", merge_every)


def updated_spends(calls: DataFrame, before: DataFrame, limit: Decimal, bucket_seconds: int = 900) -> DataFrame:
    """Spend and alert of each customer and month in ``calls``, given those ``before``.

    Calls count in order of created_at, NULL last, then cdr_id.  Running sums
    are taken within time buckets, and the buckets' own sums carry them on, so
    the calls of one customer are spread over many tasks.
    """
    late = F.col("created_at").isNull()
    # Calls without a time come last, in buckets by their id.
    place = F.when(late, F.col("cdr_id") / 100_000).otherwise(epoch_micros("created_at") / (bucket_seconds * MICROS_PER_SECOND))
    priced = calls.where(F.col("customer_id").isNotNull() & F.col("call_start_time").isNotNull() & F.col("cost").isNotNull()).select(
        "customer_id", month_start("call_start_time").alias("month"), "cost", F.struct(late.alias("late"), "created_at", "cdr_id").alias("at"),
        late.alias("late"), F.floor(place).alias("bucket"))
    bucket = [*KEYS, "late", "bucket"]
    across = Window.partitionBy(*KEYS).orderBy("late", "bucket")
    sums = priced.groupBy(*bucket).agg(exact_sum("cost").alias("cost")).join(before, [*KEYS], "left").select(
        *bucket, "alert", (F.coalesce("spend", F.lit(0)) + F.sum("cost").over(across)).alias("after"), "cost")
    running = priced.select(*bucket, "at", exact_sum("cost").over(Window.partitionBy(*bucket).orderBy("at")).alias("running"))
    spend = (F.col("after") - F.col("cost") + F.col("running")).cast("decimal(20,2)")
    reached = F.when(spend >= F.lit(limit), F.struct("at", spend.alias("spend")))
    last = F.max(F.struct("late", "bucket", "after"))
    return running.join(sums, bucket).groupBy(*KEYS).agg(
        last.alias("last"), F.min(reached).alias("new"), F.first("alert").alias("alert")).select(
        *KEYS, F.col("last.after").cast("decimal(20,2)").alias("spend"),
        F.coalesce("alert", F.when(F.col("new").isNotNull(), F.struct("new.at.cdr_id", "new.at.created_at", "new.spend"))).alias("alert"))


def spend_limit_stream(spark: SparkSession, source: StreamSource, out: str, checkpoint: str, limit: Decimal,
                       merge_every: int = 20) -> DataFrame:
    """One alert for each customer and month, on the call with which the spend first reaches ``limit``.

    Files must arrive in the order of their calls; within a batch, calls are
    put in order.  Later credits don't withdraw an alert.  ``out`` keeps every
    customer's spend, so a restart goes on from there and repeats no alert.
    """
    table = _spends(out, merge_every)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(updated_spends(batch, table.before(batch.sparkSession, batch_id), limit), batch_id)

    run_query(source.read(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    return table.current(spark).where(F.col("alert").isNotNull()).select(*KEYS, "alert.*")
