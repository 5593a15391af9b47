"""Named queries over the tables ``documents``, ``labels`` and ``benchmark`` of a folder.

Each takes ``(spark, folder)`` and covers every row and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.bpe import token_digests
from cdrlake.llm.decontamination import leaked_documents
from cdrlake.llm.licence_scan import licence_templates, scan_licences
from cdrlake.llm.near_duplicates import near_duplicate_groups
from cdrlake.llm.quality_classifier import quality_scores
from cdrlake.llm.quality_rules import judge_documents
from cdrlake.llm.secret_scan import secret_spans
from cdrlake.llm.sentence_pieces import piece_digests
from cdrlake.llm.sharding import shard_documents
from cdrlake.llm.substring_dedup import remove_repeated_passages
from cdrlake.llm.suffix_dedup import remove_earlier_bytes
from cdrlake.sources.tables import read_table


def tokenizer_definition(folder: str | None = None) -> str:
    """The word-level BPE tokenizer in ``folder`` (default: TOKENIZER_DIR), read once by the driver program."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document, and whether the document stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop("text_key")


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licences(read_table(spark, folder, "documents"), licence_templates(spark))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without bytes that the corpus held before."""
    return remove_earlier_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without passages that stand elsewhere too."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with a row for each item."""
    return leaked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_spans(read_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of each document, for eight shards."""
    return shard_documents(read_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of each document's tokens."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_definition())


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of each document's sentence pieces, under the model in TOKENIZER_DIR."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return piece_digests(read_table(spark, folder, "documents"), model)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text and whether the quality rules keep it."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
