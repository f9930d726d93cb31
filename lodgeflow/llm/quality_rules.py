"""Quality rules: word counts, repetition, and bands of zstandard compression ratios.

Repetitive text compresses far better than prose of its length, and random or encoded text far
worse.  A document passes when its whole-text ratio lies in the band for its length and so does
the ratio of every fixed-size chunk of it, so that one bad stretch in a long text still shows.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import free_name, map_texts

CHUNK_BYTES = 4096
# Lowest and highest ratio of raw to compressed bytes, for texts of up to so many bytes.
# Prose reaches the lowest ratio of its length in all languages tried, random characters do not.
RATIO_BANDS = ((128, 0.97, 2.5), (192, 1.05, 2.5), (256, 1.12, 2.5), (512, 1.25, 3.0), (1024, 1.35, 3.0), (4096, 1.50, 3.5),
               (float("inf"), 1.60, 4.0))
# A last chunk shorter than this says little by itself; it is judged with what stands before it, as a full chunk.
LEAST_CHUNK_BYTES = 128

SYMBOLS = b"#*$%&|<>"
WHITE = re.compile(r"[\x20\x09-\x0D]+")
WINDOW = 8
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "ratio": "double",
            "least_chunk_ratio": "double", "highest_chunk_ratio": "double"}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a ``window``-word sequence (a power of two) found at least twice.

    Windows are named by doubling: names of adjacent half windows form pairs, and equal pairs
    get one name.  It stops as soon as no shorter window repeats.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    names = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        pairs = names[:-width] * len(words) + names[width:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return 0
        width *= 2
    starts = np.flatnonzero(counts[names] > 1)
    hit = np.zeros(len(words), bool)
    for k in range(window):
        hit[starts + k] = True
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def band(n_bytes: int, bands=RATIO_BANDS) -> tuple[float, float]:
    return next((low, high) for most, low, high in bands if n_bytes <= most)


def measurer(chunk_bytes: int = CHUNK_BYTES, bands=RATIO_BANDS):
    """A function from a text to the values of ``MEASURES``."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)

    def ratio(data: bytes) -> float:
        return len(data) / len(compressor.compress(data))

    def inside(value: float, n_bytes: int) -> bool:
        low, high = band(n_bytes, bands)
        return low <= value <= high

    def measure(text: str | None) -> tuple:
        text = text or ""
        data = text.encode("utf-8", "replace")
        words = data.split()  # bytes split at exactly the six ASCII white-space characters
        n_words = len(words)
        n_repeat = repeated_words(words)
        failed = n_words < 20 or 100 * n_repeat > 30 * n_words
        whole = ratio(data) if data else None
        chunks = [data[k:k + chunk_bytes] for k in range(0, len(data), chunk_bytes)] if len(data) > chunk_bytes else []
        if chunks and len(chunks[-1]) < LEAST_CHUNK_BYTES:
            chunks[-1] = data[-chunk_bytes:]
        parts = [(ratio(c), len(c)) for c in chunks]
        kept = not failed and inside(whole, len(data)) and all(inside(r, n) for r, n in parts)
        ratios = [r for r, _ in parts] or [whole]
        return (n_words, len(text) - sum(map(len, WHITE.findall(text))), len(data) - len(data.translate(None, SYMBOLS)),
                repeated_lines(text), n_repeat, failed, kept, whole, min(ratios), max(ratios))

    return measure


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    chunk_bytes: int = CHUNK_BYTES, bands=RATIO_BANDS) -> DataFrame:
    """Per row: its id, the word, symbol and repetition counts, the ratios, and ``kept``.

    A null or empty text has no words, no ratios, and is not kept.  Repeated rows are judged
    alike, and columns other than the id and text play no part.
    """
    return map_texts(docs, [id_col], text_col, MEASURES, lambda: measurer(chunk_bytes, bands))


def keep_good(docs: DataFrame, text_col: str = "text", chunk_bytes: int = CHUNK_BYTES, bands=RATIO_BANDS) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    verdict = free_name("kept", docs.columns)

    def start():
        measure, at = measurer(chunk_bytes, bands), list(MEASURES).index("kept")
        return lambda text: (measure(text)[at],)

    return map_texts(docs, docs.columns, text_col, {verdict: "boolean"}, start).filter(F.col(verdict)).drop(verdict)
