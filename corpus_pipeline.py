"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes the documents that the one before it kept, as stored in between, and returns
them with the same columns; the last returns where each piece of each document was packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import decontamination, line_dedup, packing, quality_rules, simhash
from lodgeflow.llm.common import stored, vocabulary_path
from lodgeflow.llm.queries import TOKENIZER, read_table
from lodgeflow.llm.tokens import read_vocabulary


def with_lengths(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like``, and ``n_chars``, if there is one, as its text now is."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    return with_lengths(line_dedup.drop_shared_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with passages of the benchmark cut out."""
    return with_lengths(decontamination.remove_contamination(docs, read_table(spark, base_dir, "benchmark")), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the fewest sequences of 2,048 tokens."""
    return packing.pack_documents(docs, read_vocabulary(vocabulary_path(TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
