import random

import zstandard
from pyspark.sql import functions as F

from lodgeflow.llm import language_id
from tests.llm.rows import docs, odd_texts

# Made-up languages, each with syllables of its own and some shared ones.
SOUNDS = {"xa": "kra tro vek zim ola pe", "xb": "sha lui ano rei pe ola", "xc": "örg ünd schi ken pe ola"}


def text_in(lang, n_words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SOUNDS[lang].split(), k=3)) for _ in range(n_words))


def test_held_out_texts_are_recognised(spark):
    rows = [(k, text_in(lang, 15 + k % 60, k), lang) for k, lang in enumerate(list(SOUNDS) * 60)]
    rows += [(900, None, "xa"), (901, "text", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = language_id.learn_dictionaries(frame.filter("doc_id % 2 = 0"), sample_texts=40)
    assert sorted(learnt) == sorted(SOUNDS)
    found = language_id.identify_languages(frame, learnt, keep=["doc_id", "lang"]).filter("doc_id % 2 = 1 and doc_id < 900")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total == 90 and right >= 86


def test_few_long_texts_fill_the_dictionary_from_all_their_parts(spark):
    header = "same header " * 40
    rows = [(k, f"{header}{text_in('xa', 3000, k)} ending{'abcdef'[k]}", "xa") for k in range(5)] + [(5, "short", "xa")]
    learnt = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                            dictionary_bytes=20_000)["xa"]
    assert 19_900 < len(learnt) <= 20_000
    assert all(f"ending{x}".encode() in learnt for x in "abcde") and b"short" in learnt
    assert language_id.fair_share([10, 500, 500], 410) == 200


def test_answers_equal_plain_compression(spark):
    learnt = {lang: text_in(lang, 300, k).encode() for k, lang in enumerate(SOUNDS)} | {"xd": b"olape"}
    texts = [text_in(lang, n, n) for lang in SOUNDS for n in (1, 3, 10, 50)]

    def size(lang, text):
        dictionary = zstandard.ZstdCompressionDict(learnt[lang].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return len(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress(text.encode()))

    rows = language_id.identify_languages(docs(spark, texts), learnt).collect()
    for r in rows:
        assert size(r["lang_pred"], texts[r["doc_id"]]) == min(size(lang, texts[r["doc_id"]]) for lang in learnt)


def test_odd_texts(spark):
    signs = language_id.identify_languages(docs(spark, ["½ ² 12 _ !"]), {"xa": b"some words"}).first()
    assert signs["lang_pred"] == "und"
    learnt = {"xa": text_in("xa", 300, 1).encode(), "xb": text_in("xb", 300, 2).encode()}
    rows = {r["doc_id"]: r for r in language_id.identify_languages(docs(spark, odd_texts()), learnt).collect()}
    assert [rows[k]["lang_pred"] for k in range(4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and rows[4]["lang_pred"] != "und"
    assert rows[7][1:] == rows[8][1:]
    same = language_id.identify_languages(docs(spark, ["some words"]), {"b": learnt["xa"], "a": learnt["xa"]}).first()
    assert same["lang_pred"] == "a" and not same["accepted"]
    assert language_id.identify_languages(docs(spark, ["a b"]), {}).first()["lang_pred"] == "und"
    assert language_id.learn_dictionaries(docs(spark, ["a"]).limit(0), lang_col="kept") == {}
