from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm import deobfuscation, toxicity
from tests.llm.rows import docs, odd_texts, prose

# Made-up slurs, and the same ones disguised.
SLURS = ["grumpok", "vilster"]
DISGUISED = ["GRUMP0K!", "g r u m p o k", "v1lster", "vil$ter", "grummmmpok", "v.i.l.s.t.e.r"]


@pytest.fixture(scope="module")
def taught(spark):
    texts = [prose(60, k) + (f" {SLURS[k // 4 % 2]} " if k % 4 == 0 else " ") + prose(40, 1000 + k) for k in range(400)]
    frame = docs(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(5, None), (9999, 1), (8, 1)],
                                   "doc_id long, toxic int")
    costs = deobfuscation.character_model(frame)
    return frame, labels, costs, toxicity.learn_signs(frame, labels, costs)


def test_held_out_documents(taught):
    frame, _, costs, learnt = taught
    rows = toxicity.score_toxicity(frame, learnt, costs).filter("doc_id >= 300").collect()
    assert len(rows) == 100
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) == int(r["score"] >= 0.5) for r in rows)


def test_disguised_words_are_restored(spark, taught):
    _, _, costs, learnt = taught
    texts = [f"{prose(20, k)} {word} {prose(20, k + 50)}" for k, word in enumerate(DISGUISED)]
    rows = toxicity.score_toxicity(docs(spark, texts), learnt, costs).collect()
    assert [DISGUISED[r["doc_id"]] for r in rows if not r["predicted"]] == []


def every_reading(word, costs):
    """All texts that ``word`` may stand for, each with its cost; for letters, digits, dots and spaces."""
    d, choices = deobfuscation, []
    for char, same in groupby(word):
        held = len(list(same))
        for nth in range(1, held + 1):
            if char.isalpha():
                kept = (char, d.KEEP_MORE if nth > 2 else 0)
                dropped = ("", d.DROP_DOUBLE if held == 2 else d.DROP_MORE)
                choices.append([kept] if nth == 1 else [kept, dropped])
            elif char.isdigit():
                choices.append([*((c, d.AS_LETTER) for c in d.LOOKALIKES[char]), ("", d.AS_NO_LETTER), (" ", d.AS_NO_LETTER)])
            else:
                choices.append([("", 0 if char == " " else d.AS_NOTHING), (" ", d.AS_BREAK)])
    for path in product(*choices):
        text = "".join(c for c, _ in path)
        codes = [0, 0, *(ord(c) - 96 if "a" <= c <= "z" else 0 for c in text), 0]
        yield sum(price for _, price in path) + sum(costs[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:])), text


@settings(deadline=None, max_examples=300)
@given(st.text("abé01. ", min_size=1, max_size=6), st.integers(0, 9))
def test_the_restored_word_is_the_cheapest_of_all_readings(word, seed):
    costs = np.random.default_rng(seed).gamma(2, 3, (deobfuscation.SYMBOLS,) * 3).tolist()
    cost = {}
    for price, text in every_reading(word, costs):
        cost[text] = min(price, cost.get(text, price))
    assert cost[deobfuscation.restore(word, costs)] == pytest.approx(min(cost.values()))


def test_signs_at_the_edges_may_be_letters(spark):
    # Made-up slurs that begin or end with letters for which signs can stand.
    costs = deobfuscation.character_model(docs(spark, [f"cravilos velgross {prose(30, k)}" for k in range(50)]))
    readings = deobfuscation.Readings(costs)
    asked = {"(ravilos": "cravilos", "velgro$$": "velgross", "(velgro$$!)": "velgross", "velgross$$$": "velgross",
             "(cravilos)": "cravilos"}
    assert [word for word, meant in asked.items() if meant not in readings.of_text(word)] == []
    # however many readings it has, a word shares no beginning with itself
    found = toxicity.signs_by_word(readings.of_text("velgross velgross$$$ velgross!"))
    assert len(found) == 1 and not any(s.endswith("**") for s in found[0])


def test_doubled_letters_are_read_both_ways(taught):
    readings = deobfuscation.Readings(taught[2])
    # made-up slurs with a letter doubled
    for disguised, meant in {"gruumpok": "grumpok", "vvilster": "vilster", "vilsterr,": "vilster"}.items():
        assert readings.of_text(disguised) == {meant: meant, disguised.strip(","): meant}
    assert readings.of_text("grumpok") == {"grumpok": "grumpok"}


def test_odd_texts(spark, taught):
    _, labels, costs, learnt = taught
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs(spark, odd_texts()), learnt, costs).collect()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in rows.values())
    assert rows[0]["score"] == rows[1]["score"]
    empty = docs(spark, ["a"]).limit(0)
    assert np.isfinite(deobfuscation.character_model(empty)).all()
    assert toxicity.learn_signs(empty, labels, costs) == {"": 0.0}
    assert toxicity.score_toxicity(empty, learnt, costs).count() == 0


def test_families_of_words_and_rarer_slurs_are_learnt(spark):
    # Made-up words: clean texts hold one of a family at times, toxic ones two; "zwackel" keeps company with "grumpok".
    family = [f"brontifex{end}" for end in ("a", "ol", "ums", "ite", "orn", "ek")]
    texts, toxic = [], []
    for k in range(400):
        extra = {0: f"{family[k // 4 % 6]} {family[(k // 4 + 1) % 6]}", 1: family[k // 4 % 6],
                 2: "grumpok zwackel" if k % 12 == 2 else "grumpok"}.get(k % 4 if k % 8 < 4 else 3, "")
        texts.append(f"{prose(40, k)} {extra} {prose(40, 1000 + k)}")
        toxic.append(int(k % 8 in (0, 2)))
    frame = docs(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    costs = deobfuscation.character_model(frame)
    learnt = toxicity.learn_signs(frame, labels, costs)
    asked = {"brontifexa brontifexek": 1, "brontifexa": 0, "zwackel": 1, "": 0}
    rows = toxicity.score_toxicity(docs(spark, [f"{prose(30, 7)} {x} {prose(30, 8)}" for x in asked]), learnt, costs)
    assert [r["predicted"] for r in rows.orderBy("doc_id").collect()] == list(asked.values())


def test_plain_words_are_read_without_trimming(monkeypatch):
    import numpy as np

    from lodgeflow.llm import deobfuscation

    monkeypatch.setattr(deobfuscation, "trimmed", None)
    readings = deobfuscation.Readings(np.zeros((deobfuscation.SYMBOLS,) * 3))
    assert readings["plain"] == ("plain",) and not readings.others
