"""Line-oriented text statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of each non-NULL text (split on '\\n', empty lines kept)."""
    return docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))


def line_match_counts(lines: DataFrame, needles: Sequence[str] = ("a", "b"),
                      line_col: str = "line") -> DataFrame:
    """Per needle: lines containing it (case-sensitive) and all lines.

    One pass over the lines: a single aggregate holds one conditional count per
    needle, then the one-row result is unpivoted.
    """
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(F.col(line_col).contains(n)).alias(f"m{i}") for i, n in enumerate(needles)])
    rows = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"m{i}").alias("matching_lines"))
                     for i, n in enumerate(needles)])
    return counts.select(F.explode(rows).alias("r"), "total_lines").select(
        "r.needle", "r.matching_lines", "total_lines")
