import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm import decontamination
from lodgeflow.llm.fm_index import FMIndex
from tests.llm.rows import docs, odd_texts, prose


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 2), min_size=1, max_size=4))
def test_index_finds_every_occurrence(symbols, phrase):
    text = np.array([3, *symbols, 3])
    index = FMIndex(text, 3)
    low, high = index.search(np.array([phrase]))
    found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
    assert found == [k for k in range(len(text)) if text[k:k + len(phrase)].tolist() == phrase]


def brute_force(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, which = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for window in {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} - {()}:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    which.add(item)
    return len(words), len(hit), which


@pytest.mark.parametrize("pass_words", [10_000, 30])
def test_spans_match_brute_force(spark, pass_words):
    long, other = prose(25, 50), prose(14, 51)
    items = [(1, long), (2, other), (3, "Short Él one"), (4, None), (5, "..."), (6, long)]
    texts = [*odd_texts(), f"{prose(40, 3)} {long.upper()} {prose(9, 4)}", f"{long} {long} {other}", "a short-él, one b",
             " ".join(long.split()[:9]), prose(20, 5) + " " + " ".join(other.split()[2:13])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = docs(spark, texts)
    found = {r["id"]: r for r in decontamination.find_contamination(frame, benchmark, shard_words=100,
                                                                    pass_words=pass_words).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[k]
        got = row["n_words"], sum(s["end"] - s["start"] for s in row["spans"]), set(row["item_ids"])
        assert got == brute_force(text, items)
    clean = decontamination.remove_contamination(frame, benchmark)
    assert clean.columns == frame.columns
    left = {r["doc_id"]: r["text"] for r in clean.collect()}
    for k, text in enumerate(texts):
        n_words, n_hit, _ = brute_force(text, items)
        if not n_hit:
            assert left[k] == text
        elif n_hit == n_words:
            assert k not in left
        else:
            assert brute_force(left[k], items)[1] == 0 and brute_force(left[k], items)[0] == n_words - n_hit


@pytest.mark.parametrize("pass_words", [10_000, 5])
def test_repeated_rows_and_rows_without_an_id(spark, pass_words):
    passage, other = prose(12, 60), prose(11, 61)
    texts = [(None, f"keep {passage}"), (None, "clean"), (1, f"keep {passage}"), (1, f"keep {passage}"), (1, f"also {other}")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (7, passage), (8, other)], "item_id long, text string")
    found = decontamination.find_contamination(frame, benchmark, pass_words=pass_words).collect()
    assert sorted((r["id"] or 0, r["n_words"], tuple(r["item_ids"])) for r in found) == [
        (0, 1, ()), (0, 13, (7,)), (1, 12, (8,)), (1, 13, (7,)), (1, 13, (7,))]
    left = decontamination.remove_contamination(frame, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["text"].strip()) for r in left) == [
        (0, "clean"), (0, "keep"), (1, "also"), (1, "keep"), (1, "keep")]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_contamination(docs(spark, ["a b"]), benchmark).first()["spans"] == []
    assert decontamination.remove_contamination(docs(spark, ["a"]).limit(0), benchmark).count() == 0
