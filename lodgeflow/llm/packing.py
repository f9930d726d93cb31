"""Packing documents into fixed-length training sequences by best-fit decreasing.

Every document becomes its token ids and an end id, cut into pieces only where it is longer than
a sequence.  Pieces go, longest first, into the open sequence with the least room that still
holds them.  That choice depends on the lengths alone, so the plan is made for whole length
classes: it needs one count per length, however many documents there are, and gives ranges
of pieces and sequences, which each piece then looks up by its rank within its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored
from lodgeflow.llm.tokens import PieceIds

CAPACITY = 2048
END_ID = 0
# Pieces are ranked within groups of about this many rows, then by the groups' totals.
GROUP_ROWS = 50_000


class RoomTree:
    """Open sequences by remaining room, in a segment tree that finds the least sufficient room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += n
            node //= 2

    def put(self, room: int, first: int, n: int) -> None:
        """Open the sequences ``first`` to ``first + n - 1`` with this room."""
        if room and n:
            self.ranges[room].append((first, n))
            self._add(room, n)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` adjacent sequences with exactly this room."""
        first, n = self.ranges[room].pop()
        taken = min(n, most)
        if taken < n:
            self.ranges[room].append((first + taken, n - taken))
        self._add(room, -taken)
        return first, taken

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.size
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces per sequence, offset) of the best-fit-decreasing packing.

    ``counts`` has the number of pieces of each length.  A row holds from its first rank to the
    next row's: rank r goes to sequence ``first + (r - first rank) // per``, after the others there.
    """
    tree, rows, opened = RoomTree(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                per = capacity // length
                whole = left // per
                first, n, room = opened, whole or 1, capacity
                opened += n
            else:
                per = room // length
                first, n = tree.take(room, max(1, left // per))
            used = min(left, n * per)  # a last sequence may get fewer than it could hold
            rows.append((length, rank, first, per, capacity - room))
            full, rest = divmod(used, per)
            tree.put(room - per * length, first, full)
            if rest:
                tree.put(room - rest * length, first + full, 1)
            rank, left = rank + used, left - used
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's pieces: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()
    extra = ", ids array<int>" if with_ids else ""
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long{extra}"
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoded = PieceIds(shared.value)
        for batch in batches:
            where, rows, ids = [], [], []
            for k, text in enumerate(batch.column(1)):
                data = encoded.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    where.append(k)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            made = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=True)]
            if with_ids:
                made.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where, pa.int64())), *made],
                                             names=[id_col, "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY,
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is read several times, so it should be a stored table.  Only the counts per length,
    at most ``capacity`` of them, reach the driver.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    per_group = pieces.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_group.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    order = Window.partitionBy("_group", "length").orderBy(id_col, "piece")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1).join(bases, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_group", "_base"))

    starts = {}
    for k, length in enumerate(plan[:, 0].tolist()):
        starts.setdefault(length, k)
    names = [c for c in pieces.columns if c != "_group"]

    def run(batches):
        keys = plan[:, 0] * -(1 << 44) + plan[:, 1]  # lengths fall along the plan, ranks rise within one
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = plan[np.searchsorted(keys, length * -(1 << 44) + rank, side="right") - 1]
            if len(plan):
                nth, within = np.divmod(rank - row[:, 1], row[:, 3])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), pa.array(row[:, 2] + nth), pa.array(row[:, 4] + within * length)],
                    names=[*names, "sequence_id", "offset"])

    schema = pieces.drop("_group").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*names, "_rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    ``vocabulary`` is the text of a tokenizer's JSON file.  A null or empty text is a piece holding
    only the end id.  Repeated rows are packed once each.  An empty table gives no rows.
    """
    return place_pieces(stored(token_pieces(docs, vocabulary, id_col, text_col, capacity, end_id), "pieces"),
                        id_col, capacity)


def sequence_ids(docs: DataFrame, placed: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids`` in order."""
    pieces = token_pieces(docs, vocabulary, id_col, text_col, capacity, end_id, with_ids=True)
    parts = pieces.select(id_col, "piece", "ids").join(placed.select(id_col, "piece", "sequence_id", "offset"),
                                                       [id_col, "piece"])
    # a sequence holds at most ``capacity`` ids, so its group is small
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))
