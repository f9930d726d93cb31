import re
from collections import Counter
from itertools import permutations
from math import factorial

from lodgeflow.llm import filter_audit
from tests.llm.rows import docs, odd_texts, prose

TEXTS = [*odd_texts(), "A|B c\x0bD\x1cc é #É", "x" * 3_000_000 + " y", "Ab Cd " * 300, prose(300, 3), prose(300, 3), prose(250, 4) + " 100%"]
FAILURES = {"A": "n_words < 200", "B": "100 * n_distinct < 50 * n_words", "C": "100 * n_capitals > 3 * n_chars",
            "D": "n_symbols > 0"}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""),
            len(re.findall(r"[#$%&*|]", text or "")))


def test_measures_equal_regular_expressions(spark):
    rows = filter_audit.measure_documents(docs(spark, TEXTS), ["doc_id"]).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in rows} == {k: plain_measures(t) for k, t in enumerate(TEXTS)}


def test_words_that_cross_blocks(monkeypatch):
    text = "Ünder ab  ab\tabc " * 9 + "end"
    monkeypatch.setattr(filter_audit, "BLOCK", 7)
    assert filter_audit.measure(text.encode(), filter_audit.transitions()) == plain_measures(text)


def plain_audit(rows, good, toxic):
    """Apply every order of the filters to every document, one after the other."""
    failing = []
    for k, text, lang in rows:
        words, distinct, capitals, chars, symbols = plain_measures(text)
        copy = any((t or "") == (text or "") and other < k for other, t, _ in rows)
        failing.append({f for f, bad in zip("ABCDE", (words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * chars,
                                                      symbols > 0, copy), strict=True) if bad})
    out, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {lang or "" for *_, lang in rows}:
            left = [(k, f) for (k, _, lang), f in zip(rows, failing, strict=True) if (lang or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [k for k, f in left if name in f]
                redundant = sum(name in f for _, f in everyone) - len(gone)
                left = [(k, f) for k, f in left if name not in f]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, sum(f == {name} for _, f in everyone),
                                                   len(good & set(gone)), len(toxic & set(gone)))
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_audit_equals_applying_every_order(spark):
    rows = [(k, t, ["en", None, "de"][k % 3]) for k, t in enumerate(TEXTS)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, part string, n long")
    labels = spark.createDataFrame([(k, int(k % 2 == 0), int(k % 4 == 1)) for k in range(0, len(TEXTS), 1) if k % 5] +
                                   [(1, 1, None), (900, 1, 1)], "doc_id long, quality int, toxic int")
    good = {k for k in range(len(TEXTS)) if k % 5 and k % 2 == 0} | {1}
    toxic = {k for k in range(len(TEXTS)) if k % 5 and k % 4 == 1}
    got = filter_audit.audit_filters(frame, labels, FAILURES, "E").collect()
    assert len(got) == 3 * factorial(5) * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(rows, good, toxic)
    assert filter_audit.audit_filters(frame.limit(0), labels, FAILURES, "E").count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    frame = spark.createDataFrame([(None, "a", "x"), (7, "a", "x"), (7, "a", "x"), (8, "b", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    only_copies = {"A": "false"}
    rows = {(r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(frame, labels, only_copies, "E").collect()}
    assert rows["EA", 1]["removed"] == 2 and rows["EA", 2]["kept"] == 2
