"""Toxicity scores from restored text.

Disguised words are first restored (``deobfuscation``).  What is toxic is then learnt from labelled
documents as a short list of signs: words, word beginnings, and beginnings that several words of a
text share.  Each one added explains the most toxic documents that are not explained well enough by those
before it, so that words which merely keep toxic ones company stay out.
"""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import map_texts, stored
from lodgeflow.llm.deobfuscation import Readings

# Labelled documents to learn from at most, picked by the hash of their id.
MOST_LABELLED = 30_000
# A sign must occur in so many toxic documents, and explain so many that still need it.
LEAST_SUPPORT, LEAST_GAIN = 4, 3
# A toxic document is explained by so many of its words, so that no toxic word hides behind a more common one.
WORDS_TO_EXPLAIN = 3
# After the first word only signs count that clean documents hold so rarely, as a share of the toxic ones.
MOST_CLEAN = 0.01
# How many signs may, on average, look as telling as a learnt one by chance alone.
BY_CHANCE = 0.01
# Documents holding a sign must be toxic with at least this chance, so that clean ones are left alone.
LEAST_CHANCE = 0.75
BEGINNINGS = (4, 5, 6, 7, 8)
# A sign's share of toxic documents is drawn toward the overall share as if seen so many times more.
PRIOR_DOCS = 2.0


def signs(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def signs_by_word(words: dict[str, str]) -> list[set[str]]:
    """The signs of each different word, from its readings; a beginning shared with another counts with two stars too."""
    found: dict[str, set[str]] = {}
    for reading, word in words.items():
        found.setdefault(word, set()).update(signs(reading))
    times = Counter(s for of_word in found.values() for s in of_word if s[-1] == "*")
    return [of_word | {s + "*" for s in of_word if times[s] > 1} for of_word in found.values()]


def evidence(n_toxic: int, n_clean: int, share: float) -> float:
    """How unlikely (as a negative logarithm) so many toxic documents are where ``share`` of all are toxic."""
    n = n_toxic + n_clean
    return sum(k * log(k / (n * p)) for k, p in ((n_toxic, share), (n_clean, 1 - share)) if k)


def sign_counts(texts: DataFrame, costs: np.ndarray, only: set[str] | None = None) -> DataFrame:
    """In how many of the texts each sign occurs, counting those in ``only`` if given."""
    shared = texts.sparkSession.sparkContext.broadcast(only)

    def run(batches):
        readings, wanted, counts = Readings(costs), shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                found = {s for of_word in signs_by_word(readings.of_text(text.as_py())) for s in of_word}
                counts.update(found if wanted is None else found & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["sign", "n"])

    return texts.select("text").mapInArrow(run, "sign string, n long").groupBy("sign").agg(F.sum("n").alias("n"))


def learn_signs(docs: DataFrame, labels: DataFrame, costs: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", most: int = MOST_LABELLED) -> dict[str, float]:
    """Signs of toxic text with the chance that a document holding one is toxic; "" has the chance without any.

    Rows of ``labels`` without a label, and documents without text, teach nothing.  A document or text that is
    labelled several times is toxic if any label says so.
    """
    toxic = F.max("toxic").alias("toxic")
    picked = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic")) \
        .groupBy(id_col).agg(toxic).orderBy(F.xxhash64(id_col), id_col).limit(most)
    taught = stored(docs.select(id_col, F.col(text_col).alias("text")).filter("length(text) > 0")
                    .join(F.broadcast(picked), id_col).groupBy("text").agg(toxic), "labelled")
    total = {r["toxic"]: r["count"] for r in taught.groupBy("toxic").count().collect()}
    n_toxic, n_all = total.get(1, 0), sum(total.values())
    if not n_toxic:
        return {"": 0.0}
    share = n_toxic / n_all
    toxic, clean = taught.filter("toxic = 1"), taught.filter("toxic <> 1")
    # what reaches the driver is bounded by the labelled sample
    often = {r["sign"]: r["n"] for r in sign_counts(toxic, costs).filter(F.col("n") >= LEAST_SUPPORT).collect()}
    in_clean = {r["sign"]: r["n"] for r in sign_counts(clean, costs, set(often)).collect()}
    chance = {s: (n + PRIOR_DOCS * share) / (n + in_clean.get(s, 0) + PRIOR_DOCS) for s, n in often.items()}
    least = log(len(often) / BY_CHANCE) if often else 0.0
    telling = {s for s, p in chance.items()
               if p >= LEAST_CHANCE and evidence(often[s], in_clean.get(s, 0), share) > least}
    pure = {s for s in telling if in_clean.get(s, 0) <= MOST_CLEAN * often[s]}

    def start():
        readings = Readings(costs)

        def of_text(text: str) -> tuple:
            found = ([s for s in of_word if s in telling] for of_word in signs_by_word(readings.of_text(text)))
            return ("\n".join(" ".join(of_word) for of_word in found if of_word),)

        return of_text

    # per toxic document, the telling signs of each of its words, and how many words are still to be explained
    open_docs = [([set(of_word.split(" ")) for of_word in r["found"].split("\n") if of_word], WORDS_TO_EXPLAIN)
                 for r in map_texts(toxic, [], "text", {"found": "string"}, start).collect()]
    n_bare = sum(not words for words, _ in open_docs)
    learnt: dict[str, float] = {}
    while True:
        gains = Counter(s for words, _ in open_docs for s in set().union(*words))
        if not gains:
            break
        sign = max(gains, key=lambda s: (gains[s] * (2 * chance[s] - 1), chance[s], s))
        if gains[sign] < LEAST_GAIN:
            break
        learnt[sign] = chance[sign]
        still_open = []
        for words, left in open_docs:
            others = [w for w in words if sign not in w]
            if len(others) < len(words):
                others, left = [w & pure for w in others if w & pure], left - 1
            if others and left:
                still_open.append((others, left))
        open_docs = still_open
    learnt[""] = min(0.49, n_bare / max(1, n_bare + n_all - n_toxic))
    return learnt


def score_toxicity(docs: DataFrame, learnt: dict[str, float], costs: np.ndarray, id_col: str = "doc_id",
                   text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row: its id, ``score`` from 0 to 1 (the chance that any of its signs holds), and ``predicted``.

    A null or empty text has the score of a text without signs.
    """
    def start():
        readings, none = Readings(costs), learnt.get("", 0.0)
        weights: dict[str, tuple[float, list[str]]] = {}
        # most words neither are a sign nor begin like one
        starts, nothing = {s[:BEGINNINGS[0]] for s in learnt if s[-1:] == "*"}, (0.0, [])

        def weight(word: str) -> tuple[float, list[str]]:
            """The chance by the word alone, and its beginnings that count once another word shares them."""
            if word[:BEGINNINGS[0]] not in starts and word not in learnt:
                return nothing
            if word not in weights:
                if len(weights) > 500_000:
                    weights.clear()
                of_word = signs(word)
                weights[word] = (max(learnt.get(s, 0.0) for s in of_word),
                                 [s + "*" for s in of_word[1:] if s + "*" in learnt])
            return weights[word]

        class Telling(dict):
            """Whether a written word has any reading that counts; few words do."""

            def __missing__(self, word: str) -> bool:
                found = False
                for reading in readings[word] + tuple(readings.others.get(word, ())):
                    chance, beginnings = weight(reading)
                    if chance or beginnings:
                        found = True
                        break
                self[word] = found
                return found

        telling = Telling()

        def of_text(text: str | None) -> tuple:
            readings.make_room()
            if len(telling) > readings.most:
                telling.clear()
            if not any(map(telling.__getitem__, readings.written(text))):
                return 1 - (1 - none), int(none >= 0.5)
            clean, chances, shared = 1 - none, {}, {}
            for reading, word in readings.of_text(text).items():
                p, beginnings = weight(reading)
                if p:
                    chances[word] = max(p, chances.get(word, 0.0))
                for sign in beginnings:
                    shared.setdefault(sign, set()).add(word)
            for word in sorted(chances):
                clean *= 1 - chances[word]
            for sign in sorted(shared):
                if len(shared[sign]) > 1:
                    clean *= 1 - learnt[sign]
            return 1 - clean, int(1 - clean >= 0.5)

        return of_text

    return map_texts(docs, keep or [id_col], text_col, {"score": "double", "predicted": "int"}, start)
