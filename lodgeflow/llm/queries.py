"""Text jobs over the stored tables: each reads whole tables below ``base_dir`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (decontamination, deobfuscation, fill_in_middle, filter_audit, language_id, line_dedup, packing,
                           quality_rules, simhash, token_counts, toxicity, url_filter, warc)
from lodgeflow.llm.common import vocabulary_path
from lodgeflow.llm.tokens import read_vocabulary

TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for measuring, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out(4, 2))
    dictionaries = language_id.learn_dictionaries(docs.filter("not held_out and lang is not null"))
    return language_id.identify_languages(docs, dictionaries, keep=["doc_id", "held_out"])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(read_table(spark, base_dir, "documents"),
                                               read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), "spans")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    index = warc.write_archives(read_table(spark, base_dir, "pages"), warc.archive_folder(spark))
    return warc.read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest",
                                                               "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the fewest training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), read_vocabulary(vocabulary_path(TOKENIZER)))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"),
                                     read_vocabulary(vocabulary_path(TOKENIZER)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out fold."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    costs = deobfuscation.character_model(docs)
    learnt = toxicity.learn_signs(docs, labels.filter(~held_out(5, 0)), costs)
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out(5, 0)), learnt, costs,
                                   keep=["doc_id", "held_out"])


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                                     F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep."""
    return quality_rules.measure_quality(read_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five usual filters remove in every order, per language: short, repetitive, shouting, marked-up and copied texts."""
    failures = {"A": "n_words < 200", "B": "100 * n_distinct < 50 * n_words", "C": "100 * n_capitals > 3 * n_chars",
                "D": "n_symbols > 0"}
    return filter_audit.audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"),
                                      failures, copies="E")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by hand-written rules or else by the learnt model."""
    model = url_filter.train_address_model(url_filter.labelled_addresses(spark))
    return url_filter.judge_addresses(read_table(spark, base_dir, "pages"), allow=["com/", "www.example.com/en/"],
                                      block=["example.com/en/", "net/es/", "net/fr/"], model=model)


def middle_filling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    cut = fill_in_middle.cut_for_middle(read_table(spark, base_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))
