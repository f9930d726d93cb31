"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints that differ in at most ``r`` bits must meet in some table.  Every bit position has a
nonzero vector of r + 1 bits, and every nonzero vector v of that size makes one table, keyed by the
positions whose vector has an odd product with v.  The vectors of r differing positions can't span
the whole space, so some v is orthogonal to all of them, and that table's key ignores them all:
no pair is missed.

Exact copies share a fingerprint and are one entry in the tables.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import free_name, map_texts, stored
from lodgeflow.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# A table entry with more fingerprints than this is divided by a second cover over its free bits.
LARGEST_BUCKET = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the text's shingle hashes, as a signed 64-bit integer; 0 without a word."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both act on ASCII only
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:n - 1]]
    stops = ends[shingle_words - 1:] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(values[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def cover_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions``: any ``radius`` of them are all left out by at least one mask."""
    most = (1 << (radius + 1)) - 1
    vectors = {p: k % most + 1 for k, p in enumerate(positions)}
    return [sum(1 << p for p, a in vectors.items() if (a & v).bit_count() % 2) for v in range(1, most + 1)]


def as_long(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_links(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` bits, directly or through others, one per member at most."""
    sources, roots = [], []
    rest = members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = np.array([root])
        while len(front) and len(rest):
            near = (np.bitwise_count(rest[:, None] ^ front[None, :64]) <= radius).any(1)
            found, rest = rest[near], rest[~near]
            front = np.concatenate([front[64:], found])
            if len(found):
                sources.append(found)
                roots.append(np.full(len(found), root))
    none = np.empty(0, members.dtype)
    return np.concatenate(sources or [none]), np.concatenate(roots or [none])


def links_in_tables(entries: DataFrame, keys: list[str], radius: int, largest: int | None) -> DataFrame:
    """Links ``a``, ``b`` among the entries (column ``fp``) of equal ``keys``.

    With ``largest``, the entries of a larger group come back as they are, with ``b`` null and
    their first key in ``mask``.  Groups stream past in order, so a task holds one of them at most.
    """
    def run(batches):
        held: list[np.ndarray] = []
        n_held, current, spilling = 0, None, False

        def batch_of(a, b, mask):
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(mask, pa.int64())], names=["a", "b", "mask"])

        def closed():
            if n_held > 1 and not spilling:
                a, b = bucket_links(np.concatenate(held).view(np.uint64), radius)
                return a.view(np.int64), b.view(np.int64)
            return np.empty(0, np.int64), np.empty(0, np.int64)

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(len(keys) + 1)]
            fp = columns[-1]
            change = np.zeros(len(fp), bool)
            for c in columns[:-1]:
                change[1:] |= c[1:] != c[:-1]
            first = np.concatenate([[0], np.flatnonzero(change)])
            last = np.append(first[1:], len(fp))
            out_a, out_b = [], []
            for k, (at, to) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
                if k or current != tuple(c[0] for c in columns[:-1]):
                    a, b = closed()
                    out_a.append(a)
                    out_b.append(b)
                    held, n_held, spilling = [], 0, False
                    if to - at == 1 and to < len(fp):  # most groups: nothing to link
                        continue
                held.append(fp[at:to])
                n_held += to - at
                if largest and n_held > largest:
                    spilling = True
                    whole = np.concatenate(held)
                    yield batch_of(whole, pa.nulls(len(whole), pa.int64()), np.full(len(whole), columns[0][at]))
                    held = []
            current = tuple(c[-1] for c in columns[:-1])
            yield batch_of(np.concatenate(out_a or [fp[:0]]), np.concatenate(out_b or [fp[:0]]),
                           np.full(sum(map(len, out_a)), -1))
        a, b = closed()
        yield batch_of(a, b, np.full(len(a), -1))

    dealt = entries.select(*keys, "fp").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a long, b long, mask long")


def near_links(prints: DataFrame, radius: int = MAX_BITS, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) within ``radius`` bits of each other."""
    masks = cover_masks(list(range(64)), radius)

    def tabled(rows: DataFrame, of: list[int]) -> DataFrame:
        table = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("mask"),
                                             F.col("fp").bitwiseAND(F.lit(as_long(m))).alias("key"))
                                    for k, m in enumerate(of)]))
        return rows.select(table.alias("t"), "fp").select("t.mask", "t.key", "fp")

    found = stored(links_in_tables(tabled(prints, masks), ["mask", "key"], radius, largest), "near-links")
    links = found.filter("b is not null").select("a", "b")
    crowded = found.filter("b is null")
    for k in [r[0] for r in crowded.select("mask").distinct().collect()]:  # at most one per table
        # members agree on the key's bits, so a cover of the others leaves groups of bounded size
        free = [p for p in range(64) if not masks[k] >> p & 1]
        inner = crowded.filter(F.col("mask") == k).select(F.col("a").alias("fp"),
                                                          F.col("a").bitwiseAND(F.lit(as_long(masks[k]))).alias("outer"))
        sub = F.explode(F.array(*[F.struct(F.lit(j).cast("long").alias("sub"),
                                           F.col("fp").bitwiseAND(F.lit(as_long(m))).alias("key"))
                                  for j, m in enumerate(cover_masks(free, radius))]))
        entries = inner.select("outer", sub.alias("t"), "fp").select("outer", "t.sub", "t.key", "fp")
        links = links.union(links_in_tables(entries, ["outer", "sub", "key"], radius, None).select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                    largest: int = LARGEST_BUCKET) -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the least id it is linked to.

    Fingerprints of at most ``radius`` differing bits are linked, and links carry over.  Texts
    without a word, null ones included, share fingerprint zero and are linked like any other.  A group's
    null ids don't count; one without any other id has none.
    """
    prints = stored(map_texts(docs, [id_col], text_col, {"fp": "long"},
                              lambda: lambda text: (fingerprint(text, shingle_words),)), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_links(firsts.select("fp"), radius, largest))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates: that with the least id, with its columns as they were.

    Rows without an id come after all others.  Of rows that repeat the least id, one stays.
    """
    row = free_name("row", docs.columns)
    number = F.monotonically_increasing_id().alias("number")
    # stored, since a row must keep its number
    numbered = stored(docs.withColumn(row, F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), number)),
                      "numbered")
    least = near_duplicates(numbered, row, text_col, shingle_words, radius).select("component_id.number").distinct()
    return numbered.join(least, numbered[row]["number"] == least["number"], "left_semi").drop(row)
