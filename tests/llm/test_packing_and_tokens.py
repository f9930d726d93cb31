import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgeflow.llm import packing, token_counts
from lodgeflow.llm.common import vocabulary_path
from lodgeflow.llm.tokens import PieceIds, read_vocabulary
from tests.llm.rows import docs, odd_texts, prose

PATH = vocabulary_path("word_bpe_49k.json")
# Made-up texts that try the borders between pieces: marks, quotes, digits, special tokens, other white space.
TRICKY = ["It's 'sun, isn't IT?! a.b,c 3.14 1,000", "x<|endoftext|>y <|EndOfText|> <|endoftext|>.", "…, “quoted”. naïve, É.",
          "a\x1cb c d\x85e", "é É. ́x Å!", "ΣΑΣ. İstanbul, straße|", "1.2.3... ,,, |a| don't. we'll!"]


def best_fit_bins(lengths, capacity):
    """Plain best-fit decreasing, one piece at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms[rooms.index(min(fits))] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_plain_best_fit(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 64, 100])
    lengths = [draw.randint(1, capacity) if seed % 2 else min(capacity, int(draw.expovariate(0.1)) + 1) for _ in range(400)]
    plan = packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, capacity)
    used = {}
    for k, (n, rank, first, per, offset) in enumerate(plan.tolist()):
        end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == n else lengths.count(n)
        for r in range(rank, end):
            bin_, within = first + (r - rank) // per, offset + (r - rank) % per * n
            assert used.get(bin_, 0) == within
            used[bin_] = within + n
    assert max(used.values()) <= capacity and sum(used.values()) == sum(lengths)
    assert len(used) == best_fit_bins(lengths, capacity)


def test_packed_documents(spark):
    vocabulary, library = read_vocabulary(PATH), Tokenizer.from_file(PATH)
    texts = [*odd_texts(), *TRICKY, *(prose(n, n) for n in range(5, 400, 20))]
    frame = docs(spark, texts)
    placed = packing.pack_documents(frame, vocabulary)
    rows = sorted(placed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = [r for r in rows if r["doc_id"] == k]
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (a, len(ids[a:a + 2048]), zlib.crc32(np.array(ids[a:a + 2048], "<u4").tobytes())) for a in range(0, len(ids), 2048)]
    total = sum(r["length"] for r in rows)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.sequence_ids(frame, placed, vocabulary).collect()}
    assert sum(map(len, sequences.values())) == total and len(sequences) <= -(-total // 2048) + 1
    for r in rows:
        part = np.array(sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    assert packing.pack_documents(frame.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("common", [100_000, 3])
def test_token_counts_equal_the_library(spark, common):
    vocabulary, library = read_vocabulary(PATH), Tokenizer.from_file(PATH)
    texts = [*odd_texts(), *TRICKY]
    rows = token_counts.count_tokens(docs(spark, texts), vocabulary, limit=100, common=common).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 100)
    assert token_counts.count_tokens(docs(spark, ["a"]).limit(0), vocabulary).count() == 0


def test_rows_that_repeat_an_id_are_counted_each(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d")], "doc_id long, text string")
    got = token_counts.count_tokens(rows, read_vocabulary(PATH), common=1).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in got) == [(0, 1, 1), (1, 1, 1), (1, 3, 2), (1, 3, 2)]


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        PieceIds(read_vocabulary(os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json")))
