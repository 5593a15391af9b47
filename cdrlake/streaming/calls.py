"""Streaming jobs over arriving call records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from cdrlake.functions.money import exact_sum, money_sum_or_zero
from cdrlake.functions.timecols import epoch_micros, from_epoch_micros
from cdrlake.streaming.batches import BatchTable


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files, optionally narrowed by a file-name glob.

    New files are picked up oldest first; ``max_files_per_trigger`` bounds
    the size of each micro-batch.  Declare the schema for a large landing
    folder; otherwise it is read from the files present at start.
    """

    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None
    recursive: bool = False
    declared_schema: StructType | None = None

    def _options(self) -> dict[str, str]:
        opts = {"pathGlobFilter": self.glob}
        if self.recursive:
            opts["recursiveFileLookup"] = "true"
        return opts

    def schema(self, spark: SparkSession) -> StructType:
        """The declared schema, else the one found in the folder's files."""
        if self.declared_schema is not None:
            return self.declared_schema
        return spark.read.options(**self._options()).parquet(self.folder).schema

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema(spark)).options(**self._options())
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def run_query(writer, available_now: bool = True):
    """Start a streaming write; with ``available_now``, process what is there and stop."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def land_calls_stream(spark: SparkSession, source: StreamSource, landed: str,
                      checkpoint: str) -> DataFrame:
    """Land arriving calls into ``landed``, partitioned by call date.

    The file sink commits each batch in its own log, so readers of ``landed``
    see whole batches only, and a restart from ``checkpoint`` neither loses
    nor repeats rows.
    """
    stream = source.read(spark).withColumn("call_date", F.to_date("call_start_time"))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", landed)
              .partitionBy("call_date"))
    run_query(writer)
    return spark.read.schema(stream.schema).parquet(landed)


def _customer_totals(out: str) -> BatchTable:
    return BatchTable(f"{out}/customer_totals", ("service_type", "customer_id"),
                      "service_type string, customer_id string, rev decimal(30,2), priced bigint, calls bigint")


def service_revenue_stream(spark: SparkSession, source: StreamSource, out: str,
                           checkpoint: str) -> DataFrame:
    """Keep revenue by service current as calls arrive; exact and restartable.

    The state holds one row per service and customer.  Each batch writes the
    rows it changed in one step, and the report is summed from them, so its
    revenue and its customers always belong to the same calls.
    """
    totals = source.read(spark).groupBy("service_type", "customer_id").agg(
        exact_sum("cost").alias("rev"), F.count("cost").alias("priced"),
        F.count(F.lit(1)).alias("calls"))
    run_query(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_customer_totals(out).write))
    return service_revenue_report(spark, out)


def service_revenue_report(spark: SparkSession, out: str) -> DataFrame:
    """The revenue-by-service report as the stream's newest batch left it."""
    revenue, priced = F.sum("rev").cast("double"), F.sum("priced").cast("double")
    return _customer_totals(out).current(spark).groupBy("service_type").agg(
        revenue.alias("total_revenue"), F.try_divide(revenue, priced).alias("avg_revenue_per_call"),
        F.sum("calls").alias("total_calls"), F.count("customer_id").alias("unique_customers"))


def _hourly_totals(out: str) -> BatchTable:
    return BatchTable(f"{out}/updates", ("window_start", "window_end"),
                      "window_start timestamp_ntz, window_end timestamp_ntz, calls bigint, revenue double")


def hourly_usage_stream(spark: SparkSession, source: StreamSource, out: str,
                        checkpoint: str) -> DataFrame:
    """Hourly windows of call start: calls and revenue, late rows included.

    No watermark: a late row updates its window whenever it arrives.  State
    holds one row per hour with calls.  In update mode each batch emits only
    the windows it changed, with their new totals.
    """
    calls = source.read(spark).where(F.col("call_start_time").isNotNull())
    hourly = calls.groupBy(F.window("call_start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), money_sum_or_zero("cost").alias("revenue"))
    shaped = hourly.select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "calls", "revenue")
    run_query(shaped.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_hourly_totals(out).write))
    return hourly_usage_table(spark, out)


def hourly_usage_table(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly totals of the stream."""
    return _hourly_totals(out).current(spark)


def hourly_usage_final_stream(spark: SparkSession, source: StreamSource, out: str,
                              checkpoint: str, lateness: str = "2 hours") -> DataFrame:
    """Hourly windows finalised by a watermark; records later than it are dropped.

    The watermark trails the newest call start seen by ``lateness``.  A
    window is written once, when the watermark passes its end, and rows for
    an already final window are dropped, so state stays bounded.
    """
    # Watermarks need an instant (TIMESTAMP); the zone-free start is read as UTC.
    calls = (source.read(spark).where(F.col("call_start_time").isNotNull())
             .withColumn("event_time", F.timestamp_micros(epoch_micros("call_start_time")))
             .withWatermark("event_time", lateness))
    hourly = calls.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), money_sum_or_zero("cost").alias("revenue"))
    shaped = hourly.select(from_epoch_micros(F.unix_micros("w.start")).alias("window_start"),
                           from_epoch_micros(F.unix_micros("w.end")).alias("window_end"),
                           "calls", "revenue")
    writer = (shaped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    run_query(writer)
    return spark.read.parquet(out)
