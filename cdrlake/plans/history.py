"""History of each subscriber's plan and status, kept from successive full rosters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.sources.sinks import write_parquet

HISTORY_SCHEMA = "customer_id string, plan_type string, status string, valid_from date, valid_to date"
STATE = ("plan_type", "status")


def apply_roster(history: DataFrame, roster: DataFrame, day: dt.date) -> DataFrame:
    """The history after the full ``roster`` of ``day``.

    An open period goes on while the customer is listed with the same plan and
    status, compared exactly, a missing value equal to a missing one; otherwise
    it ends on ``day``.  What the history says from ``day`` on is replaced, so
    applying a roster again changes nothing.  Rows without customer_id are left
    out; of several rows for one customer, the greatest by plan and status counts.
    """
    day = F.lit(day.isoformat()).cast("date")
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    listed = (roster.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max(F.struct(*STATE)).alias("now")))
    open_rows = before.where(F.col("valid_to").isNull()).select("customer_id", F.struct(*STATE).alias("was"), "valid_from")
    both = open_rows.join(listed, "customer_id", "full")
    same = F.col("valid_from").isNotNull() & F.col("now").isNotNull() & F.col("was").eqNullSafe(F.col("now"))
    nothing = F.lit(None).cast("date")
    periods = F.array_compact(F.array(
        F.when(F.col("valid_from").isNotNull(), F.struct(
            F.col("was").alias("state"), "valid_from", F.when(same, nothing).otherwise(day).alias("valid_to"))),
        F.when(F.col("now").isNotNull() & ~same, F.struct(
            F.col("now").alias("state"), day.alias("valid_from"), nothing.alias("valid_to")))))
    changed = both.select("customer_id", F.explode(periods).alias("p")).select("customer_id", "p.state.*", "p.valid_from", "p.valid_to")
    return before.where(F.col("valid_to").isNotNull()).unionByName(changed)


def record_roster(spark: SparkSession, root: str, roster: DataFrame, day: dt.date, previous: str | None) -> str:
    """Write the history after ``roster`` to ``<root>/as_of=<day>`` and return that folder.

    ``previous`` is the folder of the history so far, or None at the start.  Each
    roster makes a new folder, so readers of the one before are not disturbed.
    """
    history = spark.read.schema(HISTORY_SCHEMA).parquet(previous) if previous else spark.createDataFrame([], HISTORY_SCHEMA)
    return write_parquet(apply_roster(history, roster, day), f"{root.rstrip('/')}/as_of={day.isoformat()}")
