"""Merge call snapshots, whose runs may overlap, into one dataset by call date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.operators.conform import CALL_COLUMNS, CALL_SCHEMA
from cdrlake.plans.extract import CDR_PREFIX
from cdrlake.sources.sinks import write_parquet


def read_runs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Calls of all finished runs under ``paths`` in the typed layout, with ``run``, the folder that they come from."""
    return (spark.read.schema(CALL_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
            .select("*", F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*\z", 1).alias("run")))


def merge_calls(calls: DataFrame) -> DataFrame:
    """Each cdr_id once: the version stored last, and of equally old ones the greatest by its columns.

    Rows without cdr_id can't be matched and are merged only if they are equal.
    The result doesn't depend on the order of the runs.
    """
    rest = [name for name in CALL_COLUMNS if name not in ("cdr_id", "created_at")]
    version = F.struct("created_at", *rest)
    return (calls.groupBy("cdr_id", F.when(F.col("cdr_id").isNull(), version)).agg(F.max(version).alias("v"))
            .select("cdr_id", "v.*").select(*CALL_COLUMNS))


def compact_snapshots(spark: SparkSession, root: str, target: str, prefix: str = CDR_PREFIX) -> DataFrame:
    """Write the merged calls of all runs under ``root`` to ``target``, in one folder for each ``call_date``.

    ``target`` is replaced as a whole and must lie outside the runs, which stay
    as they are.  Returns for each date the merged calls, the runs that held
    calls of it, and how many rows were repeats.
    """
    source = f"{root.rstrip('/')}/{prefix}"
    if f"{target.rstrip('/')}/".startswith(f"{source}/"):
        raise ValueError("the merged dataset must not lie among the runs")
    runs = read_runs(spark, [source])
    call_date = F.to_date("call_start_time").alias("call_date")
    # The hint lets Spark split the rows of a busy date over several tasks and files.
    write_parquet(merge_calls(runs).select("*", call_date).hint("rebalance", "call_date"), target, partition_by=["call_date"])
    merged = spark.read.schema(CALL_SCHEMA).parquet(target)
    read = runs.select(call_date, "run", F.lit(1).alias("read"), F.lit(0).alias("calls"))
    kept = merged.select(call_date, F.lit(None).cast("string").alias("run"), F.lit(0).alias("read"), F.lit(1).alias("calls"))
    return read.union(kept).groupBy("call_date").agg(
        F.sum("calls").alias("calls"), F.count_distinct("run").alias("runs"),
        (F.sum("read") - F.sum("calls")).alias("repeats_removed"))
