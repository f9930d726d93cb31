"""Removing lines that many documents share.

What is known about lines lies in levelled runs sorted by line hash: how many documents hold a line, and
the largest id among them.  A new batch of documents is compared with the merged runs: lines already
known to be common, with a larger id on record, need no further entry and are anti-joined away; the rest
become a run of their own.  When a level has filled up, its runs are merged into one run of the next
level.  All runs lie in one table with the same buckets, so merging them shuffles nothing.

A line's key ignores case of A-Z and white space at both ends.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.common import free_name, stored
from lodgeflow.session import intermediate_folder

LEAST_CHARS = 40
LEAST_DOCS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3
WHITE = " \t\n\v\f\r"
KEY = ["hi", "lo"]


def line_key(line: str, least_chars: int = LEAST_CHARS) -> bytes | None:
    """A 128-bit hash of the line's key, or None for a key too short to count."""
    line = line.strip(WHITE)
    return xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()) if len(line) >= least_chars else None


def halves(keys: list[bytes]) -> list[pa.Array]:
    """128-bit keys as two columns of 64-bit integers."""
    data = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
    return [pa.array(data[:, 0]), pa.array(data[:, 1])]


def document_lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """One row for each different long line of each document: the id and the line's key."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            where, keys = [], []
            for k, text in enumerate(batch.column(1)):
                found = {line_key(x, least_chars) for x in (text.as_py() or "").split("\n")} - {None}
                where += [k] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where, pa.int64())), *halves(keys)],
                                             names=["id", *KEY])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, hi long, lo long")


class LineRuns:
    """Levels of runs (``hi``, ``lo``, ``n_docs``, ``last_id``), by number.

    Their table has a partition for each run, and in it one bucket per shuffle partition, sorted by key.
    """

    def __init__(self, spark: SparkSession, least_docs: int = LEAST_DOCS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.least_docs, self.runs_per_level = spark, least_docs, runs_per_level
        self.levels: list[list[int]] = []
        self.n_runs, self.buckets = 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table, self.folder = f"line_runs_{uuid.uuid4().hex}", intermediate_folder(spark, "tables/line-runs")

    def merged(self, runs: list[int]) -> DataFrame:
        """One row per line of these runs."""
        return self.spark.table(self.table).filter(F.col("run").isin(runs)).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def _put(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        (run.withColumn("run", F.lit(self.n_runs)).write.mode("append").partitionBy("run")
         .bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", self.folder).saveAsTable(self.table))
        self.levels[level].append(self.n_runs)
        self.n_runs += 1
        if len(self.levels[level]) >= self.runs_per_level:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, self.merged(runs))

    def common(self) -> DataFrame | None:
        """Lines of at least ``least_docs`` documents, or None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).filter(F.col("n_docs") >= self.least_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in the lines (``id``, ``hi``, ``lo``) of documents that no earlier batch had."""
        own = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        settled = self.common()
        if settled is not None:
            known = settled.select(*KEY, F.col("last_id").alias("known_id"))
            own = own.join(known, (own.hi == known.hi) & (own.lo == known.lo) & (own.last_id < known.known_id),
                           "left_anti")
        self._put(0, own)

    def close(self) -> DataFrame:
        """The common lines, as stored; the runs leave the catalog."""
        common = stored(self.common(), "common-lines")
        self.spark.sql(f"DROP TABLE {self.table}")
        return common


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS,
                least_docs: int = LEAST_DOCS, batches: int = BATCHES,
                runs_per_level: int = RUNS_PER_LEVEL) -> DataFrame:
    """``docs`` without the shared lines in their texts, and with ``n_lines`` (before) and ``n_dropped``.

    A line whose key has ``least_chars`` characters or more and occurs in ``least_docs`` documents
    or more is dropped everywhere but in the document with the largest id.  Other lines stay,
    joined by ``\\n``.  A null or empty text is one empty line.  Ids must not repeat.  Columns of ``docs``
    named like the two counts are replaced.
    """
    runs = LineRuns(docs.sparkSession, least_docs, runs_per_level)
    lines = stored(document_lines(docs, id_col, text_col, least_chars), "document-lines")
    for k in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == k))
    surplus = lines.join(runs.close(), KEY).filter("id <> last_id")
    counts = ["n_lines", "n_dropped"]
    names = [c for c in docs.columns if c.lower() not in counts]
    match, drops = free_name("drop_for", names), free_name("drops", names)
    # a group holds lines of one document
    per_doc = surplus.groupBy(F.col("id").alias(match)).agg(F.collect_list(F.struct(*KEY)).alias(drops))
    joined = docs.select(*names).join(per_doc, F.col(id_col) == F.col(match), "left") \
        .select(*names, F.col(drops)["hi"].alias("hi"), F.col(drops)["lo"].alias("lo"))
    at = names.index(text_col)

    def run(batches):
        for batch in batches:
            kept_texts, totals, dropped = [], [], []
            for text, hi, lo in zip(batch.column(at), *batch.columns[-2:], strict=True):
                lines = kept = (text.as_py() or "").split("\n")
                if hi.is_valid:
                    gone = {struct.pack("<qq", a, b) for a, b in zip(hi.as_py(), lo.as_py(), strict=True)}
                    kept = [x for x in lines if line_key(x, least_chars) not in gone]
                kept_texts.append("\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-2]
            columns[at] = pa.array(kept_texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=[*names, *counts])

    schema = docs.select(*names).schema
    return joined.mapInArrow(run, schema.add("n_lines", "long").add("n_dropped", "long"))
