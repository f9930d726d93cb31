"""Finding and removing passages of test sets in training documents.

Each task indexes its documents in shards (``fm_index``), searches the test items' windows of words
backwards through each shard, locates the occurrences and merges them into spans.  Only stretches
of words that the test items know, and that are long enough to hold a window, are indexed: nothing
else can match.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import free_name, stored
from lodgeflow.llm.fm_index import FMIndex

WINDOW = 10
# Words of documents per index, and words of test items per pass over the documents.
SHARD_WORDS = 2_000_000
PASS_WORDS = 2_000_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# In lower-cased UTF-8, bytes of digits, letters and all other characters beyond ASCII make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES).split()


class Phrases:
    """Windows of the test items: each different one once, with the items that hold it."""

    def __init__(self, items: list[tuple], window: int):
        self.ids = [i for i, _ in items]
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple, set[int]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in word_list(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at:at + window]), set()).add(k)
        self.by_length: dict[int, tuple[np.ndarray, list[set[int]]]] = {}
        for n in sorted({len(p) for p in owners}):
            found = [p for p in owners if len(p) == n]
            self.by_length[n] = np.array(found, np.int64), [owners[p] for p in found]
        self.shortest = min(self.by_length, default=0)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching half-open spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def search_shard(texts: list[list[int]], phrases: Phrases) -> dict[int, tuple[list[tuple[int, int]], set[int]]]:
    """By number of the text: the word spans that items' windows cover, and those items."""
    none = len(phrases.numbers)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + 1)  # a separator after each text
    words = np.full(int(ends[-1]) + 1 if len(ends) else 1, none, np.int64)
    for t, end in zip(texts, ends.tolist(), strict=True):
        words[end - len(t):end] = t
    # stretches of known words, kept with the separator before them
    known = words != none
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    long_enough = stops - starts >= phrases.shortest
    starts, stops = starts[long_enough], stops[long_enough]
    if not len(starts):
        return {}
    sizes = stops - starts + 1
    origin = np.repeat(starts - 1 - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    index = FMIndex(np.append(words[origin], none), none)
    found: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
    for n, (windows, owners) in phrases.by_length.items():
        low, high = index.search(windows)
        count = high - low
        which = np.repeat(np.arange(len(windows)), count)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        at = origin[index.locate(rows)]
        text = np.searchsorted(ends, at, side="right")
        first = at - (ends[text] - lengths[text])
        for k, start, window in zip(text.tolist(), first.tolist(), which.tolist(), strict=True):
            spans, items = found.setdefault(k, ([], set()))
            spans.append((start, start + n))
            items |= owners[window]
    return {k: (merge_spans(spans), items) for k, (spans, items) in found.items()}


def _pass_over(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, item_type: str, window: int,
               shard_words: int) -> DataFrame:
    """Per row: ``n_words``, its covered ``spans`` of words, and ``item_ids``, for these items; its ``text`` if any are covered."""
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(items)
    kind = docs.schema[id_col].dataType.simpleString()
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        phrases = Phrases(shared.value, window)
        number, none = phrases.numbers.get, len(phrases.numbers)
        for batch in batches:
            spans, item_ids, counts = [], [], []
            texts: list[list[int]] = []
            held = 0

            def flush():
                found = search_shard(texts, phrases) if phrases.shortest else {}
                for k in range(len(texts)):
                    where, which = found.get(k, ((), ()))
                    spans.append([{"start": a, "end": b} for a, b in where])
                    item_ids.append(list(dict.fromkeys(phrases.ids[i] for i in sorted(which))))
                texts.clear()

            for text in batch.column(2):
                words = [number(w, none) for w in word_list(text.as_py())]
                counts.append(len(words))
                texts.append(words)
                held += len(words)
                if held >= shard_words:
                    flush()
                    held = 0
            flush()
            hit = pa.array(map(bool, spans), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(spans, span_type),
                 pa.array(item_ids, id_list), pc.if_else(hit, batch.column(2), pa.scalar(None, batch.column(2).type))],
                names=["id", "text_hash", "n_words", "spans", "item_ids", "text"])

    id_list = pa.list_({"string": pa.string(), "int": pa.int32()}.get(item_type, pa.int64()))
    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(
        run, f"id {kind}, text_hash long, n_words long, spans array<struct<start:long,end:long>>, item_ids array<{item_type}>, "
             "text string")


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, pass_words: int):
    """The test items in lists of at most ``pass_words`` words, or of a single longer item."""
    block, size = [], 0
    for row in benchmark.select(item_col, text_col).filter(F.col(text_col).isNotNull()).toLocalIterator():
        n = len(word_list(row[1]))
        if block and size + n > pass_words:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += n
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       shard_words: int = SHARD_WORDS, pass_words: int = PASS_WORDS) -> DataFrame:
    """Per row: ``id``, ``n_words``, the ``spans`` of words [start, end) found in test items, and those ``item_ids``.

    A match is ``window`` consecutive words of an item, or the whole of a shorter one; A-Z are
    compared in lower case.  Null or empty texts have no words and match nothing.  The items are
    searched in blocks of bounded size, so each pass over the documents carries one block.  Rows may repeat or
    lack an id; an item stored twice counts once.  ``text_hash`` tells apart rows that share an id, and ``text`` is
    null where nothing was found.
    """
    item_type = benchmark.schema[item_col].dataType.simpleString()
    passes = [_pass_over(docs, block, id_col, text_col, item_type, window, shard_words)
              for block in item_blocks(benchmark, item_col, item_text_col, pass_words)]
    if len(passes) == 1:
        return passes[0]
    # rows equal in id and text are found equal in every pass; as many come out as went in
    copies = F.explode(F.sequence(F.lit(1), (F.count("*") / len(passes)).cast("int")))
    both = reduce(DataFrame.unionByName, passes).groupBy("id", "text_hash").agg(
        copies.alias("copy"), F.max("n_words").alias("n_words"), F.max("text").alias("text"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
    # touching spans join: each span in order either extends the last one or follows it
    merged = F.aggregate(
        F.array_sort("spans"), F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return both.withColumn("spans", merged).select(*passes[0].columns)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in these spans and what lies between them, a line break in their place."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in WORD.finditer(data.lower())]
    parts, at = [], 0
    for start, end in spans:
        parts.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*parts, data[at:]]).decode("utf-8", "replace")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the found passages cut out of their texts, and without documents that were nothing else.

    Documents that match nothing keep their text as it is, null included.  Repeated rows, and rows without an id, stay
    as many as they are.
    """
    found = find_contamination(docs, benchmark, id_col, text_col, item_col, item_text_col, window).filter(F.size("spans") > 0)
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        """The text that is left of each hit document, null if nothing is."""
        for batch in batches:
            left = []
            for text, spans, n_words in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True):
                where = [(s["start"], s["end"]) for s in spans]
                left.append(cut_words(text, where) if sum(b - a for a, b in where) < n_words else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(left, pa.string())], names=["id", "text_hash", "left"])

    hit = found.select("id", "text_hash", "text", "spans", "n_words").mapInArrow(cut, f"id {kind}, text_hash long, left string")
    own_id, own_hash, left = (free_name(n, docs.columns) for n in ("hit_id", "hit_text", "hit_left"))
    hit = stored(hit.dropDuplicates(["id", "text_hash"]), "contaminated").toDF(own_id, own_hash, left)
    joined = docs.join(hit, docs[id_col].eqNullSafe(hit[own_id]) & (F.xxhash64(docs[text_col]) == hit[own_hash]), "left")
    text = F.coalesce(hit[left], docs[text_col]).alias(text_col)
    return joined.filter(hit[own_hash].isNull() | hit[left].isNotNull()).select(*(text if c == text_col else docs[c] for c in docs.columns))
