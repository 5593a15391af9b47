"""Streaming state over arriving metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.streaming.batches import BatchTable
from cdrlake.streaming.calls import StreamSource, run_query


def _last_values(out: str) -> BatchTable:
    return BatchTable(f"{out}/updates", ("metric", "labels"), "metric string, labels string, ts timestamp_ntz, value double")


def last_value_stream(spark: SparkSession, source: StreamSource, out: str,
                      checkpoint: str) -> DataFrame:
    """Each series' newest non-NULL sample, kept in restartable state.

    Samples may arrive in any order: the state keeps the maximum of
    (ts, value) per series, so an older sample never replaces a newer one.
    In update mode each batch emits only the series it changed.
    """
    samples = source.read(spark).where(F.col("value").isNotNull())
    latest = (samples.groupBy("metric", "labels").agg(F.max(F.struct("ts", "value")).alias("n"))
              .select("metric", "labels", "n.ts", "n.value"))
    run_query(latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_last_values(out).write))
    return last_value_table(spark, out)


def last_value_table(spark: SparkSession, out: str) -> DataFrame:
    """The current value of every series."""
    return _last_values(out).current(spark)
