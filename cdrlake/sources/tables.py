"""Named tables in a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (a file or a directory of
part files).  Readers are lazy; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cdr_records")


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customers")
