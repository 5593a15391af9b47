"""Writers: Parquet tables, snapshot folders, header CSV and JSON lines.

Every writer overwrites its target folder, so a rerun of the same run id
replaces earlier output instead of appending to it.  ``single_file``
compacts an output to one part file; it is meant for small outputs (reports,
hourly extracts), since it funnels the write through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _shape(df: DataFrame, single_file: bool, sort_cols=None) -> DataFrame:
    if single_file:
        df = df.repartition(1)
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
    elif sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    return df


def write_parquet(df: DataFrame, path: str, single_file: bool = False,
                  sort_cols=None, partition_by=None) -> str:
    writer = _shape(df, single_file, sort_cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True, sort_cols=None) -> str:
    _shape(df, single_file, sort_cols).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str, single_file: bool = True) -> str:
    _shape(df, single_file).write.mode("overwrite").json(path)
    return path
