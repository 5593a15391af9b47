"""Prepare a corpus for training: from raw documents to tokens.

Each stage takes all documents that the one before it kept.  The stages run in
order; what each returns is written to the cluster's shared folder and read
again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.llm.bpe import encode_documents
from cdrlake.llm.decontamination import without_leaks
from cdrlake.llm.near_duplicates import one_of_each_group
from cdrlake.llm.quality_classifier import good_documents
from cdrlake.llm.queries import tokenizer_definition
from cdrlake.llm.secret_scan import mask_live_secrets
from cdrlake.sources.staging import stored
from cdrlake.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    return mask_live_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_definition()).drop("text")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
