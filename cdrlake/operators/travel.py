"""Trips of subscribers between regions, read from the cells that carried their calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros
from cdrlake.sources.staging import stored


def region_travel(cdr: DataFrame, attempts: DataFrame, cells: DataFrame, customers: DataFrame,
                  bucket_seconds: int = 900) -> DataFrame:
    """Trips and travellers by day, from one region to another.

    A trip is a customer's sighting in another region than the one before.
    Business accounts are left out, since many people share one.  Sightings
    are compared within time buckets; across buckets, only the first and last
    of each are, so a customer with a large share of all calls is spread over
    many tasks.
    """
    callers = cdr.where(F.col("customer_id").isNotNull()).select("cdr_id", "customer_id")
    places = cells.where(F.col("region").isNotNull()).select("cell_id", norm_category("region").alias("region"))
    seen = (attempts.where(F.col("cdr_id").isNotNull() & F.col("cell_id").isNotNull())
            .select("cdr_id", "cell_id", "attempted_at", "attempt_id").join(places, "cell_id").join(callers, "cdr_id"))
    order = F.struct("attempted_at", "attempt_id")
    bucket = F.floor(epoch_micros("attempted_at") / (bucket_seconds * MICROS_PER_SECOND))
    inside = Window.partitionBy("customer_id", "bucket").orderBy("at")
    seen = seen.select("customer_id", "region", order.alias("at"), bucket.alias("bucket"))
    moves = seen.withColumn("from_region", F.lag("region").over(inside))
    # What stays is each bucket's first and last sighting and the moves between.
    is_last = F.lead("region").over(inside).isNull()
    moves = stored(moves.withColumn("is_last", is_last).where(
        F.col("from_region").isNull() | F.col("is_last") | (F.col("from_region") != F.col("region"))), "moves")

    across = Window.partitionBy("customer_id").orderBy("bucket")
    edges = moves.where(F.col("from_region").isNull() | F.col("is_last")).groupBy("customer_id", "bucket").agg(
        F.min(F.struct("at", "region")).alias("first"), F.max(F.struct("at", "region")).alias("last"))
    entered = edges.select("customer_id", F.col("first.at").alias("at"), F.lag("last.region").over(across).alias("from_region"),
                           F.col("first.region").alias("region"))
    trips = (moves.select(*entered.columns).unionByName(entered).where(F.col("from_region") != F.col("region"))
             .groupBy("customer_id", F.to_date("at.attempted_at").alias("travel_date"), "from_region",
                      F.col("region").alias("to_region")).agg(F.count(F.lit(1)).alias("trips")))
    shared = customers.where(norm_category("plan_type") == "business").select("customer_id")
    return trips.join(shared, "customer_id", "left_anti").groupBy("travel_date", "from_region", "to_region").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("travellers"))
