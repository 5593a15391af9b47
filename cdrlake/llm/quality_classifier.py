"""Score documents for quality with boosted trees over document statistics.

The model is fitted on a bounded sample of labelled documents; every document
is then scored where it lies, from its whole text, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.boosted_trees import BoostedTrees, fit
from cdrlake.llm.statistics import STATISTICS, statistics_of
from cdrlake.llm.text import WordHashes, map_batches, utf8, with_text_columns

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on labelled documents outside the held-out quarter.

    Of more than ``training_rows`` labels, those with the least hash of their
    doc_id are taken.  Labels other than 0 and 1, and labels without a document,
    don't count.  Without any, every score is one half.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    # ``chosen`` has at most training_rows pairs of numbers, a bounded broadcast.
    texts = documents.select("doc_id", utf8().alias("text")).join(F.broadcast(chosen), "doc_id")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, values = statistics_of(batch.column("text").to_pylist(), WordHashes())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), *(pa.array(x) for x in values.T)],
            ["doc_id", "label", *STATISTICS])

    columns = ", ".join(f"{name} double" for name in ("label", *STATISTICS))
    rows = (texts.select(F.col("doc_id").cast("long"), "label", "text")
            .mapInArrow(map_batches(measure), f"doc_id long, {columns}")
            .orderBy("doc_id", *STATISTICS).limit(training_rows).toPandas())
    if rows.empty:
        return fit(np.zeros((2, len(STATISTICS))), np.array([0.0, 1.0]), trees=1)
    return fit(rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy())


def score_documents(documents: DataFrame, model: BoostedTrees, column: str = "score") -> DataFrame:
    """``documents`` with a new last ``column`` from 0 to 1, higher for better texts.

    A column of this name is replaced.  Empty and missing texts get the score
    of a document without words.
    """
    def start():
        def score(texts: list[str]) -> list[pa.Array]:
            _, values = statistics_of((text.encode() for text in texts), WordHashes())
            return [pa.array(model.score(values))]
        return score

    return with_text_columns(documents, {column: "double"}, start)


def quality_scores(documents: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``accept`` on) for each document."""
    model = fit_quality(documents, labels)
    return score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= accept).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, accept: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``accept``, with their own columns."""
    # Longer than any other name, so the documents can have a score of their own.
    score = "score" + "_" * max(map(len, documents.columns))
    return score_documents(documents, fit_quality(documents, labels), score).where(F.col(score) >= accept).drop(score)
