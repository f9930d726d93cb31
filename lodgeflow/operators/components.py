"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns ``a``, ``b``): ``node`` and ``root``, the least node it is connected to.

    Each pass ties the neighbours of every node to the least among them, first the larger
    neighbours and then the smaller ones, until all hang from their roots.  Passes grow with the
    logarithm of a component's size.  Nothing but a row count and a checksum reaches the driver.
    """
    def directed(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = cut_lineage(directed(links.select("a", "b")))
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        pairs = directed(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        hung = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = cut_lineage(directed(hung.union(least)))
        after = state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.union(pairs.select(F.col("a").alias("node"), F.col("b").alias("root")))
