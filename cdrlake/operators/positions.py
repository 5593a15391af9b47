"""Row positions of a globally sorted DataFrame without a one-task window.

``row_number().over(Window.orderBy(...))`` moves every row into a single
task.  Instead we range-partition and sort (a normal distributed sort),
checkpoint the sorted partitions so that they are fixed, count the rows of
each partition (one small row per partition) and add each partition's offset
to the row's index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.session import checkpoint_root

_PID = "__pos_pid"
_MID = "__pos_mid"


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   within: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """Add a 1-based ``name`` column following ``order``.

    With ``within``, positions restart at 1 for each group of those columns;
    ``order`` should then start with the same columns.  ``few_groups`` says that
    there are so few that a row for each can be sent to every task.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias(_PID),
                            F.monotonically_increasing_id().alias(_MID))
    # monotonically_increasing_id is (partition << 33) + index in partition.
    index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny whatever the data size.
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    placed = (tagged.join(F.broadcast(offsets), _PID)
              .withColumn("__global", F.col("__offset") + index + 1))
    if within:
        firsts = placed.groupBy(*within).agg(F.min("__global").alias("__first"))
        placed = placed.join(F.broadcast(firsts) if few_groups else firsts, list(within)).withColumn(
            "__global", F.col("__global") - F.col("__first") + 1)
    return placed.select(*df.columns, F.col("__global").cast("int").alias(name))
