"""Usage segments: k-means over standardised per-customer call features.

Features are one grouped aggregate per customer (partial aggregation, so a
hot customer is no hot spot) and are standardised with one global
aggregate.  ``pyspark.ml`` k-means (k-means|| seeding, distributed Lloyd
steps) finds the centres; a final exact Lloyd refinement runs until no
customer changes segment, so every centre is the mean of its members and
every customer is nearest to its own centre.  Centres are k small vectors
and travel as literal expressions, never as a join.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category

FEATURES = ["f_calls", "f_minutes", "f_spend", "f_sms", "f_data"]


def usage_features(cdr: DataFrame) -> DataFrame:
    """Raw per-customer features (non-NULL customers only)."""
    ctype = norm_category("call_type")
    dur = F.col("duration_seconds")
    per = (cdr.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum(F.when(dur >= 0, dur.cast("long"))), F.lit(0)).alias("seconds"),
        F.coalesce(F.sum(F.col("cost").cast("decimal(20,2)")), F.lit(0)).cast("double").alias("spend"),
        F.count_if(ctype == "sms").alias("sms"),
        F.count_if(ctype == "data").alias("data")))
    return per.select(
        "customer_id",
        F.log1p(F.col("calls").cast("double")).alias("f_calls"),
        F.log1p(F.col("seconds") / 60.0).alias("f_minutes"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("f_spend"),
        (F.col("sms") / F.col("calls")).alias("f_sms"),
        (F.col("data") / F.col("calls")).alias("f_data"))


def standardise(df: DataFrame, cols=FEATURES) -> DataFrame:
    """(x - mean) / population deviation; 0 for a constant feature."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    # ``stats`` is a single row: a bounded broadcast.
    joined = df.crossJoin(F.broadcast(stats))
    out = [F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
           .otherwise(F.lit(0.0)).alias(c) for c in cols]
    return joined.select("customer_id", *out)


def _distance(centre: list[float], cols=FEATURES) -> Column:
    return F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, centre)))


def _assign(centres: dict[int, list[float]], cols=FEATURES) -> Column:
    """Index of the nearest centre (lowest index on ties)."""
    best = F.least(*[F.struct(_distance(v, cols).alias("d"), F.lit(k).alias("k"))
                     for k, v in sorted(centres.items())]) if len(centres) > 1 else \
        F.struct(_distance(next(iter(centres.values())), cols).alias("d"),
                 F.lit(next(iter(centres))).alias("k"))
    return best


def _means(df: DataFrame, seg: str, cols=FEATURES) -> dict[int, list[float]]:
    rows = df.groupBy(seg).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {int(r[seg]): [float(r[c]) for c in cols] for r in rows}


def usage_segments(cdr: DataFrame, k: int = 5, seed: int = 7, max_refine: int = 100) -> DataFrame:
    points = standardise(usage_features(cdr)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if points.isEmpty():
            return points.select("customer_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
        vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="features").fit(vec)
        # k centres of five numbers each: bounded, fine on the driver.
        centres = {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())
                   if all(math.isfinite(x) for x in c)}
        for _ in range(max_refine):
            assigned = points.withColumn("seg", _assign(centres)["k"])
            means = _means(assigned, "seg")
            check = assigned.withColumn("again", _assign(means)["k"])
            moved = check.where(F.col("seg") != F.col("again")).limit(1).count()
            centres = means
            if moved == 0:
                break
        else:
            raise RuntimeError(f"segments still change after {max_refine} refinements")
        best = _assign(centres)
        result = points.select("customer_id", best["k"].cast("int").alias("segment"),
                               best["d"].alias("distance"))
        # Materialise before the cached points are released.
        return _materialise(result)
    finally:
        points.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    from cdrlake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
