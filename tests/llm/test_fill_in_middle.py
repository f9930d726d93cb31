import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import fill_in_middle as fim
from tests.llm.rows import docs, odd_texts, prose


@pytest.mark.parametrize("seed", range(5))
def test_skip_list_equals_adding_up(seed):
    draw = random.Random(seed)
    widths = np.array([draw.randint(1, 9) for _ in range(draw.choice([0, 1, 31, 32, 33, 1024, 40_000]))], np.int64)
    units = fim.SkipList(widths)
    for rank in {0, len(widths), *(draw.randint(0, len(widths)) for _ in range(50))}:
        assert units.code_points_before(rank) == widths[:rank].sum()


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    pre, mid, suf = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suf}<P>{pre}<M>{mid}"
    return len(text), "psm", a, b - a, f"<P>{pre}<S>{suf}<M>{mid}"


def test_cuts_and_restores_every_text(spark):
    texts = [*odd_texts(), "has <S> inside", "<", "<P", "a<S b>", *(prose(k, k) + "é\U0001f600" * k for k in range(1, 60))]
    cut = fim.cut_for_middle(docs(spark, texts)).withColumn("restored", fim.restored_text(F.col("output"), F.col("form")))
    rows = cut.collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r[1:6]) == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert fim.cut_for_middle(docs(spark, ["a"]).limit(0)).count() == 0


def test_cuts_between_words_and_without_ids(spark):
    frame = spark.createDataFrame([(None, "one two three four "), (None, "one two three four "), (5, None)],
                                  "doc_id long, text string")
    rows = fim.cut_for_middle(frame, plain_percent=0, unit=r"\S+\s*").collect()
    assert [r["n"] for r in rows] == [4, 4, 0] and rows[0] == rows[1]
    starts = {0, 4, 8, 14, 19}
    assert rows[0]["prefix_chars"] in starts and rows[0]["prefix_chars"] + rows[0]["middle_chars"] in starts


def test_marks_that_could_be_misread_are_refused(spark):
    with pytest.raises(ValueError, match="marks"):
        fim.cut_for_middle(docs(spark, ["a"]), marks={"prefix": "<P<", "suffix": "<S>", "middle": "<M>"})
