"""Language identification by compression.

Each language has a zstandard dictionary of its own raw text.  A text is compressed once with
every dictionary; the smallest result names the language, since the compressed length estimates
how many bits the text needs under that language.  Where the runner-up is almost as small the
answer is marked as not accepted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import map_texts, stored

# Bounds of the learnt sample: texts taken per language, and dictionary bytes made of them.
SAMPLE_TEXTS = 800
DICTIONARY_BYTES = 256 * 1024
# A text that is longer than its share of the dictionary gives stretches from so many places, its start and end included.
PLACES = 4
# Texts are encoded in pieces, so that the dictionary helps all along a long text.
PIECE_BYTES = 8192
# The runner-up must need at least this share more bytes for an answer to be accepted.
LEAST_MARGIN = 0.02
UNKNOWN = "und"
# zstandard takes no dictionary of fewer bytes.
LEAST_BYTES = 8

# ASCII characters that are no letters become spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def normalised(text: str) -> bytes:
    """Lower-cased letters, with single spaces for all else that is ASCII."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())


def fair_share(sizes: list[int], budget: int) -> int:
    """The most bytes each text may give so that all fit the budget; what short texts leave goes to the longer ones."""
    for k, size in enumerate(sorted(sizes)):
        share = budget // (len(sizes) - k)
        if size > share:
            return share
        budget -= size
    return max(sizes, default=0)


def stretches(data: bytes, share: int, places: int = PLACES) -> bytes:
    """``data``, or evenly spread stretches of it that take ``share`` bytes with the spaces between them."""
    if len(data) <= share:
        return data
    width = (share + 1) // places - 1
    starts = [k * (len(data) - width) // (places - 1) for k in range(places)]
    return b" ".join(data[at:at + width] for at in starts)


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A raw-content dictionary per language, from at most ``sample_texts`` of its texts.

    The texts are picked by their hash, so the same rows give the same dictionaries.  They share
    the dictionary fairly, so that few texts fill it too if they are long enough.  Rows without
    text or language teach nothing.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                            F.xxhash64(text_col).alias("picked")).filter("lang is not null and length(text) > 0")
    # only hashes are ranked; the texts of the first ones, a bounded number per language, are then looked up
    order = Window.partitionBy("lang").orderBy("picked")
    first = texts.select("lang", "picked").distinct().withColumn("nth", F.row_number().over(order)) \
        .filter(F.col("nth") <= sample_texts)
    sample = texts.join(F.broadcast(first), ["lang", "picked"]).dropDuplicates(["lang", "picked"])
    sample = stored(map_texts(sample, ["lang", "nth"], "text", {"letters": "binary"},
                              lambda: lambda text: (normalised(text),)), "language-sample")
    sizes: dict[str, list[int]] = {}
    for row in sample.select("lang", F.octet_length("letters").alias("size")).toLocalIterator():
        sizes.setdefault(row["lang"], []).append(row["size"] + 1)  # with the space after it
    shares = {lang: max(64, fair_share(of_lang, dictionary_bytes + 1) - 1) for lang, of_lang in sizes.items()}

    def cut(batches):
        for batch in batches:
            lang, nth, letters = batch.columns
            taken = [stretches(data.as_py(), shares[x.as_py()]) for x, data in zip(lang, letters, strict=True)]
            yield pa.RecordBatch.from_arrays([lang, nth, pa.array(taken, pa.binary())], names=["lang", "nth", "letters"])

    found: dict[str, list[bytes]] = {}
    for row in sample.mapInArrow(cut, sample.schema).orderBy("lang", "nth").toLocalIterator():
        found.setdefault(row["lang"], []).append(bytes(row["letters"]))
    return {lang: b" ".join(texts)[:dictionary_bytes] for lang, texts in found.items()}


def classifier(dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN):
    """A function from a text to (language, score, margin, accepted)."""
    names = sorted(dictionaries)
    encoders = []
    for name in names:
        content = zstandard.ZstdCompressionDict(dictionaries[name].ljust(LEAST_BYTES), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=3)
        encoders.append(zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))

    def classify(text: str | None) -> tuple:
        if not names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0, False
        data = normalised(text)
        pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(e.compress(p)) for p in pieces) for e in encoders])
        best = int(sizes.argmin())
        # a compressed length is a negative log2 probability in bytes
        score = float(1 / np.exp2(-8.0 * np.minimum(sizes - sizes[best], 100)).sum())
        others = np.delete(sizes, best)
        margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
        return names[best], score, margin, margin >= least_margin

    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", keep: list[str] | None = None,
                       least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Per row: its id, ``lang_pred``, ``score`` from 0 to 1, ``margin`` and ``accepted``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when nothing
    was learnt.  Ties go to the first language by name.
    """
    added = {"lang_pred": "string", "score": "double", "margin": "double", "accepted": "boolean"}
    return map_texts(docs, keep or [id_col], text_col, added, lambda: classifier(dictionaries, least_margin))
