"""A stream's current rows by key, kept as one folder for each batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class BatchTable:
    """The newest row of each key over all batches of one stream.

    A batch writes only the keys that it changed, to ``<folder>/batch=<id>``.
    Every ``merge_every``-th batch writes all keys instead, so readers open at
    most that many folders however long the stream has run.  A batch reads
    only older folders and rewrites its own when it is tried again.  Batch ids
    are those of the stream's checkpoint: 0, 1, 2 and so on.
    """

    folder: str
    keys: tuple[str, ...]
    schema: str
    merge_every: int = 20

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != "batch"]
        rest = [name for name in columns if name not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch").alias("newest"))
                .select(*self.keys, "newest.*").select(*columns))

    def _read(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.schema(f"{self.schema}, batch bigint").option("basePath", self.folder).parquet(*paths)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All keys as they were before a batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        merged = (batch_id - 1) // self.merge_every * self.merge_every
        return self._newest(self._read(spark, *(f"{self.folder}/batch={i}" for i in range(merged, batch_id))))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Keep a batch's rows, one for each key that it changed."""
        if batch_id and batch_id % self.merge_every == 0:
            older = self.before(changed.sparkSession, batch_id).withColumn("batch", F.lit(0))
            changed = self._newest(older.unionByName(changed.withColumn("batch", F.lit(1))))
        changed.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """All keys as the newest batch left them; no rows before the first batch."""
        try:
            newest = self._read(spark, self.folder).agg(F.max("batch")).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return self.before(spark, 0 if newest is None else newest + 1)
