"""How document filters interact: what each removes, alone and behind the others, in every order.

One pass over a text's UTF-8 bytes measures all that the filters ask for.  It follows a table from the
state (between words or inside one) and the next byte to the next state and what that byte adds: a word's
start or end, a capital, a code point, a symbol.  The next state depends on the byte alone, so the table is
applied to whole blocks of bytes at once.  The words' spans go into a hash table that compares the bytes
themselves, so that the distinct words are counted exactly.

Filters then meet in counts only: how many documents fail each combination of them.  All orders are worked
out from that small table.
"""

from __future__ import annotations

import hashlib
import json
from itertools import permutations
from math import factorial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import map_texts, stored

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#$%&*|"
# What a step of the transducer says: the state it leads to, and what the byte adds.
IN_WORD, STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = (1 << k for k in range(6))
# Bytes looked at together, so that a very long text needs little memory beside itself.
BLOCK = 1 << 20

MEASURES = {"n_words": "long", "n_distinct": "long", "n_capitals": "long", "n_chars": "long", "n_symbols": "long",
            "digest": "binary"}


def transitions(symbols: bytes = SYMBOLS) -> np.ndarray:
    """The table: row 0 is for bytes that follow white space or nothing, row 1 for those that follow a word's byte."""
    table = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        adds = CAPITAL * (65 <= byte <= 90) | SYMBOL * (byte in symbols) | CODE_POINT * (byte & 0xC0 != 0x80)
        table[0, byte], table[1, byte] = (adds, adds | ENDS) if byte in WHITE_SPACE else (adds | IN_WORD | STARTS,
                                                                                        adds | IN_WORD)
    return table


def measure(data: bytes, table: np.ndarray) -> tuple[int, ...]:
    """Words, distinct words, capitals, code points and symbols of one text in UTF-8."""
    steps, state = np.zeros(64, np.int64), 0
    begins, ends = [], []
    for low in range(0, len(data), BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - low), low)
        states = np.empty(len(block) + 1, np.uint8)
        states[0] = state
        np.bitwise_and(table[0][block], IN_WORD, out=states[1:])
        out = table.ravel()[states[:-1].astype(np.uint16) * 256 + block]
        state = states[-1]
        steps += np.bincount(out, minlength=64)
        begins += (np.flatnonzero(out & STARTS) + low).tolist()
        ends += (np.flatnonzero(out & ENDS) + low).tolist()
    if state:
        ends.append(len(data))
    distinct = {data[a:b] for a, b in zip(begins, ends, strict=True)}
    kinds = np.arange(64)
    return len(begins), len(distinct), *(int(steps[kinds & what > 0].sum()) for what in (CAPITAL, CODE_POINT, SYMBOL))


def measure_documents(docs: DataFrame, keep: list[str], text_col: str = "text", symbols: bytes = SYMBOLS) -> DataFrame:
    """The ``keep`` columns and what filters ask for: ``n_words`` to ``n_symbols``, and a ``digest`` of the text.

    Words are what stands between ASCII white space.  A null text counts as an empty one.  Memory grows with the
    distinct words of one text.
    """
    def start():
        table = transitions(symbols)

        def of_text(text: str | None) -> tuple:
            data = (text or "").encode("utf-8", "replace")
            return *measure(data, table), hashlib.blake2b(data, digest_size=16).digest()

        return of_text

    return map_texts(docs, keep, text_col, MEASURES, start)


def failed_together(measured: DataFrame, failures: dict[str, str], copies: str, keys: list[str],
                    id_col: str = "doc_id") -> DataFrame:
    """How many documents (``n``) of each combination of ``keys`` fail which filters (``fails``, a bit per filter).

    ``failures`` has each filter's condition on the measures, in SQL; bits follow its order.  The filter named ``copies`` comes
    last: it fails documents whose text a document with a smaller id has too.  Of rows that repeat an id and its text, one is
    the first; rows without an id come after all others.  Copies are found by counting all documents and then the
    first one of each text, so no group of copies meets in one task and no row is joined to its group.
    """
    if copies in failures:
        raise ValueError(f"{copies!r} names two filters")
    bit = F.lit(1 << len(failures))
    fails = F.lit(0)
    for k, condition in enumerate(failures.values()):
        fails = fails + F.when(F.expr(condition), 1 << k).otherwise(0)
    # a few bytes per document, stored so that texts are measured once for both counts
    judged = stored(measured.select(*keys, id_col, "digest", fails.alias("fails")), "judged")
    parts = [*keys, "fails"]
    everyone = judged.groupBy(*parts).agg(F.count("*").alias("n")).withColumn("fails", F.col("fails") + bit)
    first = F.min(F.struct(F.col(id_col).isNull(), id_col, *parts)).alias("first")
    firsts = judged.groupBy("digest").agg(first).select("first.*").groupBy(*parts).agg(F.count("*").alias("n"))
    moved = firsts.unionByName(firsts.select(*keys, (F.col("fails") + bit).alias("fails"), (-F.col("n")).alias("n")))
    return everyone.unionByName(moved).groupBy(*parts).agg(F.sum("n").alias("n")).filter("n > 0")


def audit_orders(counts: DataFrame, filters: str, part: str, good: str, bad: str) -> DataFrame:
    """One row per ``part``, order of the filters and step in it, zeros included.

    ``counts`` comes from ``failed_together``; ``filters`` has one letter per filter, in the order of its bits; ``good`` and
    ``bad`` are its boolean columns for documents that a filter should keep or remove.  ``kept`` counts what is left after the
    step, ``removed`` what it takes out, ``redundant`` what fails its filter but was gone before, ``unique_fails`` what fails no
    other filter, ``good_lost`` and ``toxic_lost`` the good and the bad ones among those removed, and ``shapley`` what the filter
    removes over all orders together: a document that fails k filters is each one's in one order out of k.
    """
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for k, f in enumerate(order):
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": k + 1, "before": before, "own": 1 << f})
            before |= 1 << f
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")
    rows = counts.select("*", F.inline(every_step))
    fails, before, own = F.col("fails"), F.col("before"), F.col("own")
    earlier, failing = fails.bitwiseAND(before) != 0, fails.bitwiseAND(own) != 0
    removed = failing & ~earlier

    def count(condition: Column, times: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * times).otherwise(0)).cast("long")

    share = F.lit(factorial(len(filters))) / F.greatest(F.bit_count(fails), F.lit(1))
    return rows.groupBy(part, "filter_order", "step").agg(
        count(~earlier & ~failing).alias("kept"), count(removed).alias("removed"), count(failing & earlier).alias("redundant"),
        count(fails == own).alias("unique_fails"), count(removed & F.col(good)).alias("good_lost"),
        count(removed & F.col(bad)).alias("toxic_lost"), count(failing, share.cast("long")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, str], copies: str, part_col: str = "lang",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every order of the filters, per value of ``part_col`` (as ``part``; null: empty), as ``audit_orders`` counts them.

    ``failures`` maps a letter to an SQL condition on the columns of ``measure_documents``; ``copies`` is the letter of the filter
    against repeated texts.  ``labels`` has ``quality`` and ``toxic``, 1 or 0; a document with several rows there is good or
    toxic if any says so, one without is neither.  No documents give no rows.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr("quality <=> 1")).alias("good"),
                                                         F.max(F.expr("toxic <=> 1")).alias("bad"))
    measured = measure_documents(picked, ["id", "part"]).join(marks, "id", "left").fillna(False, ["good", "bad"])
    counts = failed_together(measured, failures, copies, ["part", "good", "bad"], "id")
    return audit_orders(counts, "".join(failures) + copies, "part", "good", "bad")
