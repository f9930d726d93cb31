"""Token counts per document without making the documents' ids.

The tokens of a text are those of its pre-tokens: the pieces between white space, and signs that end one.  Pieces are
counted once per distinct pre-token and joined to how often each document holds it.  Common
pre-tokens, a table of fixed size, are joined where the documents are read; all others travel to
a shuffled join, so that no table of the whole vocabulary has to fit anywhere.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored
from lodgeflow.llm.tokens import TRAILING, open_tokenizer

# How many common pre-tokens are joined in place, and how many texts are looked at to find them.
# Both steer speed only: a pre-token that is missed here is counted by the shuffled join.
COMMON = 250_000
COMMON_FROM_TEXTS = 20_000
# Signs that end a piece behind an ASCII letter or digit; they are counted apart from it.
ENDING = re.compile(rb"(?<=[A-Za-z0-9])[" + re.escape(TRAILING) + rb"]+(?![^\t-\r ])")


def pretokens(text: str) -> list[bytes]:
    """The pre-tokens of a text, in ASCII lower case where that can't touch a special token."""
    data = text.encode("utf-8", "replace")
    return ENDING.sub(rb" \g<0>", data if b"<|" in data else data.lower()).split()


def piece_counts(distinct: DataFrame, vocabulary: str) -> DataFrame:
    """``distinct`` pre-tokens (column ``pretoken``, as UTF-8) with their number of tokens, ``n_pieces``."""
    shared = distinct.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encode = open_tokenizer(shared.value).encode
        for batch in batches:
            counts = [len(encode(p.as_py().decode("utf-8", "replace"), add_special_tokens=False)) for p in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             names=["pretoken", "n_pieces"])

    return distinct.select("pretoken").mapInArrow(run, "pretoken binary, n_pieces long")


def common_pretokens(texts: DataFrame, text_col: str, most: int, from_texts: int) -> DataFrame:
    """The most frequent pre-tokens of some of the texts."""

    def run(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pretokens(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["pretoken", "n"])

    share = min(1.0, from_texts / max(1, texts.count()))
    some = texts.select(text_col).filter(F.col(text_col).isNotNull()).sample(share, seed=1)
    counted = some.mapInArrow(run, "pretoken binary, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    return counted.filter(F.octet_length("pretoken") <= 64).orderBy(F.desc("n"), "pretoken").limit(most)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048, common: int = COMMON, common_from_texts: int = COMMON_FROM_TEXTS) -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the tokenizer's on the whole text, without added tokens.  A null or empty text has
    none.  Rows that repeat an id, or have none, are counted each for itself.
    """
    sc = docs.sparkSession.sparkContext
    known = piece_counts(common_pretokens(docs, text_col, common, common_from_texts), vocabulary)
    pieces = sc.broadcast({bytes(r[0]): r[1] for r in known.collect()})
    kind = docs.schema[id_col].dataType.simpleString()

    def split(batches):
        """A row per document with what its common pre-tokens add up to, and one per other pre-token."""
        in_place = pieces.value
        for batch in batches:
            where, counted, sizes, others, times = [], [], [], [], []
            for k, value in enumerate(batch.column(2)):
                text = value.as_py() or ""
                words = pretokens(text)
                found = list(map(in_place.get, words))
                rest = Counter(w for w, n in zip(words, found, strict=True) if n is None) if None in found else {}
                where += [k] * (1 + len(rest))
                counted += [sum(filter(None, found)), *[0] * len(rest)]
                sizes += [len(text.encode("utf-8", "replace")), *[0] * len(rest)]
                others += [None, *rest]
                times += [1, *rest.values()]
            rows = pa.array(where, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(counted, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(others, pa.binary()), pa.array(times, pa.int64())],
                names=["row", "id", "counted", "n_bytes", "pretoken", "times"])

    # the number of a row tells apart those that repeat an id; it is stored, so later steps see the same one
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(numbered.mapInArrow(
        split, f"row long, id {kind}, counted long, n_bytes long, pretoken binary, times long"), "pretoken-frequencies")
    frequencies = rows.filter("pretoken is not null")
    distinct = piece_counts(frequencies.select("pretoken").distinct(), vocabulary)
    joined = frequencies.join(distinct, "pretoken").select(
        "row", "id", (F.col("times") * F.col("n_pieces")).alias("counted"), F.lit(0).cast("long").alias("n_bytes"))
    in_all = rows.filter("pretoken is null").select("row", "id", "counted", "n_bytes").unionByName(joined)
    return in_all.groupBy("row").agg(F.max("id").alias(id_col), F.sum("n_bytes").alias("n_bytes"),
                                     F.sum("counted").alias("n_tokens")) \
        .drop("row").withColumn("over_limit", F.col("n_tokens") > limit)
