"""Made-up rows for the text operators' tests, odd ones included."""

import random

DOCS = "doc_id long, text string, n_dropped string, kept string, score string"
SYLLABLES = "ba de fi go lu mar ne pol qui ras sto tur".split()


def prose(n_words: int, seed: int) -> str:
    """Invented words with sentences and line breaks."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + ("." if k % 9 == 8 else "") + ("\n" if k % 40 == 39 else "") for k, w in enumerate(words))


def docs(spark, texts: list):
    """Documents with ids from 0, and extra columns whose names clash with results."""
    return spark.createDataFrame([(k, t, None, "x", None) for k, t in enumerate(texts)], DOCS).repartition(3)


def odd_texts() -> list:
    """Null, empty, blank and very long texts, ones without letters, and repeated ones."""
    return [None, "", " \t\n ", "!!! 123 ###", prose(30_000, 1), "é" * 5000, "word", prose(80, 2), prose(80, 2), "a\n\na\n"]
