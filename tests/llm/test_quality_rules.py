from collections import Counter
import random
import re

from lodgeflow.llm import quality_rules as rules
from tests.llm.rows import docs, odd_texts, prose

NOISE = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ", k=3000))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, hit, lines, dup = Counter(windows), set(), set(), 0
    for k, w in enumerate(windows):
        if seen[w] > 1:
            hit.update(range(k, k + 8))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(hit),
            len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_counts_match_brute_force(spark):
    phrase = prose(12, 9)
    texts = [*odd_texts(), "spam " * 60, f"{phrase} x {phrase} {prose(60, 5)}", "a\x0bb\x1cc d # <b>\n" * 9]
    rows = {r["doc_id"]: r for r in rules.measure_quality(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert tuple(rows[k])[1:7] == expected(text), text and text[:50]


def test_prose_stays_and_junk_goes(spark):
    half_bad = prose(1500, 6) + "ab " * 3000 + prose(1500, 7)
    frame = docs(spark, [prose(n, n) for n in (30, 100, 700, 5000)] + ["la la " * 500, NOISE, half_bad, None])
    kept = rules.keep_good(frame)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3]


def test_every_stretch_of_a_text_counts(spark):
    tail, short_noise = prose(1500, 8)[:8192] + "ab" * 495, " ".join(NOISE[k:k + 9].replace(" ", "x") for k in range(0, 180, 9))
    late = prose(1500, 8)[:8192 - 3000] + "ab" * 1550  # the last chunk holds 100 bytes
    rows = rules.measure_quality(docs(spark, [tail, short_noise, late, prose(1500, 8)[:8200]])).collect()
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in rows} == {
        0: (False, False), 1: (False, False), 2: (False, False), 3: (False, True)}


def test_empty_table(spark):
    assert rules.measure_quality(docs(spark, ["a"]).limit(0)).count() == 0
