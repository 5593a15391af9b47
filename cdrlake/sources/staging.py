"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.session import scratch_folder

#: Lets go of the shuffle files of a query when it ends.  A stored table has no more use for those that made it.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(table: DataFrame, folder: str) -> DataFrame:
    spark = table.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(folder)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` as Parquet under the session's shared folder and read it back.

    What follows starts from the files, so a lost executor costs no more than
    the tasks it had, and several readers don't compute the table again.
    """
    return _written(table, f"{scratch_folder(table.sparkSession, purpose)}/table")


class Workspace:
    """Stored tables that one computation needs only until its end.

    As a context manager it makes a new folder for them under the session's
    shared folder, and deletes that folder again on leaving.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.folder, self.tables = spark, scratch_folder(spark, purpose), 0

    def stored(self, table: DataFrame) -> DataFrame:
        """Like :func:`stored`; the table can be read until the workspace is left."""
        self.tables += 1
        return _written(table, f"{self.folder}/{self.tables}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
