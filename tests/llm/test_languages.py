"""Language detection on texts in made-up languages: held-out accuracy, odd rows and whole texts."""

import random

import numpy as np

from renewscope.llm import languages

SYLLABLES = {"aa": "ka to mi re su", "bb": "ßel grö nach ver sta", "cc": "да ни то ве ра"}


def text(maker, lang, words):
    return " ".join("".join(maker.choices(SYLLABLES[lang].split(), k=maker.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    maker = random.Random(1)
    rows = [(i, text(maker, lang, maker.randint(3, 60)), lang, "x") for i, lang in enumerate(maker.choices(["aa", "bb", "cc", "aa"], k=600))]
    copies = [(1000 + i, rows[0][1], rows[0][2], "x") for i in range(300)]
    odd = [(2000, None, "aa", "x"), (2001, "", "bb", "x"), (2002, "12 + 7 = 19!", "cc", "x"), (2003, rows[1][1], None, "x"), (None, rows[1][1], "bb", "x"), (3, rows[3][1], rows[3][2], "x")]
    docs = spark.createDataFrame(rows + copies + odd, "doc_id long, text string, lang string, score string").repartition(4)
    got = languages.languages(docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows + copies + odd) and sum(r.doc_id == 3 for r in got) == 2
    judged = [by_id[i].lang_pred == lang for i, _, lang, _ in rows if by_id[i].held_out]
    assert len(judged) > 80 and sum(judged) >= 0.98 * len(judged)
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (2000, 2001, 2002)] == [("und", 0.0)] * 3
    assert by_id[2003].lang_pred == by_id[None].lang_pred == by_id[1].lang_pred
    assert all(0 < r.score < 1 for r in got if r.lang_pred != "und")


def test_no_documents_or_no_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in languages.languages(docs).collect()] == [("und", 0.0)]
    assert languages.languages(docs.limit(0)).count() == 0


def test_long_texts_count_to_their_end(monkeypatch):
    detector = languages.Detector(["aa", "bb"], np.zeros((languages.BUCKETS, 2)))
    for number, lang in enumerate(["aa", "bb"]):
        for part in languages.grams(text(random.Random(3), lang, 500)):
            detector.weights[part, number] = 1
    monkeypatch.setattr(languages, "PART", 100)
    one, two = text(random.Random(4), "aa", 20), text(random.Random(4), "bb", 200)
    assert detector.detect(one)[0] == detector.detect(two + one * 50)[0] == "aa" and detector.detect(one + two)[0] == "bb"
