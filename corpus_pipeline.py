"""A corpus made ready for training, stage by stage.

``STAGES`` are in the order they run. Each takes the documents that the one before
has left, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provenant.llm import bpe_stream, line_dedup, near_duplicates, quality_rules, source_mixing
from provenant.llm.texts import table
from provenant.llm.vocabularies import tokenizer_path
from provenant.runtime import materialize, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that several documents share stay in one."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents come as often as their source's target asks for."""
    return source_mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, as unsigned 32-bit integers, and the text they decode to."""
    return bpe_stream.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written before the next reads it."""
    docs, folder = table(spark, root, "documents"), run_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, root), f"{folder}/{n}")
    return docs
