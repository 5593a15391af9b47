"""Decide which documents to keep from plain counts of their text.

Two fixed rules reject texts of very few words and texts that mostly repeat
themselves.  The rest is judged by an isolation forest over the statistics of
the text: documents unlike the others are anomalies.  Labelled documents set
the score from which an anomaly is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.isolation_forest import IsolationForest, fit
from cdrlake.llm.statistics import RULE_COUNTS, STATISTICS, statistics_of
from cdrlake.llm.text import WordHashes, map_batches, utf8
from cdrlake.sources.staging import stored

#: Trees of the forest, and about how many documents each of them is grown on.
TREES, TREE_ROWS = 200, 256

#: Steps between the scores 0 and 1 at which a threshold may lie.
THRESHOLD_STEPS = 1_000

#: Statistics the forest looks at: the counts of the rules as shares of the text, and how a text is set.
#: Its length, its language and the numbers in it don't count.
FOREST_STATISTICS = ("mean_word", "symbols", "dup_lines", "repeat_words", "distinct_words",
                     "upper", "shouts", "bars", "doubled_words", "marked_words", "worst_line")
_USED = [STATISTICS.index(name) for name in FOREST_STATISTICS]


def measure_documents(documents: DataFrame) -> DataFrame:
    """doc_id with ``RULE_COUNTS`` and ``FOREST_STATISTICS``; nothing that follows needs the texts."""
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, values = statistics_of(batch.column("text").to_pylist(), WordHashes())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x) for x in counts.T), *(pa.array(x) for x in values[:, _USED].T)],
            ["doc_id", *RULE_COUNTS, *FOREST_STATISTICS])

    kinds = [f"{name} long" for name in RULE_COUNTS] + [f"{name} double" for name in FOREST_STATISTICS]
    return (documents.select(F.col("doc_id").cast("long"), utf8().alias("text"))
            .mapInArrow(map_batches(measure), ", ".join(["doc_id long", *kinds])))


def grow_forest(measured: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS) -> IsolationForest:
    """A forest whose trees draw their rows from all documents.

    A hash of the row decides how often it is drawn and for which trees, so that
    about ``trees * tree_rows`` rows reach the driver, whatever the size of the table.
    """
    total = measured.count()
    if not total:
        return fit([np.zeros((1, len(_USED)))])
    often, key = trees * tree_rows / total, ["doc_id", *FOREST_STATISTICS]
    chance = F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(2.0 ** 53)
    drawn = (measured.withColumn("times", (F.lit(int(often)) + (chance < often % 1).cast("int")))
             .where("times > 0").withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("times"))))
             .select(F.pmod(F.xxhash64("draw", *key), F.lit(trees)).alias("tree"), *FOREST_STATISTICS)
             .orderBy("tree", *FOREST_STATISTICS).toPandas())
    return fit([own[list(FOREST_STATISTICS)].to_numpy() for _, own in drawn.groupby("tree")] or [np.zeros((1, len(_USED)))])


def with_anomaly(measured: DataFrame, forest: IsolationForest) -> DataFrame:
    """doc_id, ``RULE_COUNTS`` and ``anomaly``, the forest's score."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.column_stack([batch.column(name).to_numpy() for name in FOREST_STATISTICS])
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", *RULE_COUNTS)), pa.array(forest.score(values))],
                                          ["doc_id", *RULE_COUNTS, "anomaly"])

    return measured.mapInArrow(map_batches(score), ", ".join(["doc_id long", *(f"{name} long" for name in RULE_COUNTS), "anomaly double"]))


def rejecting_score(scored: DataFrame, labels: DataFrame, label: str = "quality") -> float:
    """The anomaly from which documents are rejected.

    It is the one with the least sum of the two error rates on all labelled
    documents: good ones rejected and bad ones kept.  Without labels of both
    kinds nothing is rejected as an anomaly.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("good"))
    steps = (scored.select("doc_id", "anomaly").join(marked, "doc_id")
             .groupBy(F.floor(F.col("anomaly") * THRESHOLD_STEPS).alias("step"))
             .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("all"))
             .orderBy("step").toPandas())  # at most THRESHOLD_STEPS + 1 rows
    good, bad = steps["good"].to_numpy(float), (steps["all"] - steps["good"]).to_numpy(float)
    if not good.sum() or not bad.sum():
        return float("inf")
    wrong = (good.sum() - good.cumsum()) / good.sum() + bad.cumsum() / bad.sum()
    best = int(wrong.argmin())
    last = steps["step"].iloc[best] + 1
    following = max(steps["step"].iloc[min(best + 1, len(steps) - 1)], last)
    return float((last + following) / 2 / THRESHOLD_STEPS)


def judge_documents(documents: DataFrame, labels: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``anomaly`` of each document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` per cent of them in repeated five-word windows.  Texts are
    read once; a missing text has no words.
    """
    measured = stored(measure_documents(documents), "measured")
    scored = stored(with_anomaly(measured, grow_forest(measured)), "scored")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scored.select(
        "doc_id", *RULE_COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("anomaly") < rejecting_score(scored, labels))).alias("kept"), "anomaly")
