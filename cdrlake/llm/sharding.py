"""Deal records to weighted shards by their key, so that few move when shards are added.

Each shard draws a cost for each key from a hash of both; the shard of least
cost gets the record (rendezvous hashing).  The costs of the old shards don't
depend on how many shards there are, so a new shard takes records only into
itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered independently; each part is sorted in one task.
PARTS = 4_096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, that gets a record with this key.

    A shard's share of all keys is its part of the sum of ``weights``.  Equal
    keys go to one shard; a missing key counts as a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    costs = []
    for shard, weight in enumerate(weights):
        # 53 bits of the hash as a number between 0 and 1, never either of them.
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        costs.append(F.struct((-F.log(chance) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return (F.array_min(F.array(*costs)) if len(costs) > 1 else costs[0])["shard"]


def with_slots(records: DataFrame, shard: str, order: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Number the records of each shard from 0 without gaps, in a column ``slot``.

    Equal records are counted first and numbered together, so one that is
    repeated very often costs no more than the others.  Each shard falls into
    ``parts`` parts by a hash of ``order``; a part starts where those before it end.
    """
    counted = (records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")))
    sizes = counted.groupBy(shard, "__part").agg(F.sum("__n").alias("__size"))
    earlier = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("__shard"), F.col("__part").alias("__p"),
                          F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    within = (Window.partitionBy(shard, "__part").orderBy(*order, *(c for c in records.columns if c not in order))
              .rowsBetween(Window.unboundedPreceding, -1))
    # ``starts`` has at most ``parts`` rows a shard, a bounded broadcast.
    return (counted.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0)))
            .join(F.broadcast(starts), (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__p")))
            .withColumn("slot", F.explode(F.sequence(
                F.col("__start") + F.col("__before"), F.col("__start") + F.col("__before") + F.col("__n") - 1)))
            .select(*records.columns, "slot"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one shard more.

    ``size`` is the length of the text in bytes plus one and ``text_crc32`` its
    checksum; a missing text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(dealt, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def write_shards(records: DataFrame, folder: str, key: str, weights: Sequence[float], parts: int = 64) -> None:
    """Write ``records`` below ``folder``, one folder ``shard=N`` for each shard, in up to ``parts`` files each."""
    (records.withColumn("shard", shard_of(F.col(key), weights))
     .repartition(len(weights) * parts, "shard", F.pmod(F.xxhash64(*records.columns), F.lit(parts)))
     .write.partitionBy("shard").parquet(folder))
