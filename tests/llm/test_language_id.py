"""Languages are told apart on held-out documents; texts without letters stay undetermined."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import language_id
from gridlens.llm.language_id import document_languages, drop_unidentified, fit_language_model, gram_presence, predict_languages

# Made-up sentences, two languages.
ENGLISH = "the weather was good and the train left when we came {}"
GERMAN = "das Wetter war schön und der Zug fuhr als wir kamen {}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN).format(i), "en" if i % 2 else "de") for i in range(40)]
    return fit_language_model(spark.createDataFrame([*rows, (99, None, "en"), (98, "text", None)], "doc_id long, text string, lang string"))


def test_odd_rows(spark, model):
    rows = [(1, "the train was good", "x"), (2, "der Zug war schön", "x"), (3, None, "x"), (4, "", None), (5, "12 + 3 = 15 !", "x"),
            (None, "we left and the weather came", None), (1, "the train was good", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {(r.doc_id, r.lang_pred) for r in predict_languages(docs, model).collect()}
    assert found == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en")}
    assert predict_languages(docs, model).count() == 7
    assert predict_languages(docs.limit(0), model).count() == 0


def test_short_texts_are_kept(spark, model):
    # Made-up texts; the last two are too foreign and without a letter.
    texts = ["A.", "Hello", "Guten Morgen", "Zyx", "fresh bread daily", "Привет " + " ".join(chr(0x430 + i * i % 32) * (i % 5 + 1) + chr(0x430 + i % 31) for i in range(99)), "12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_unidentified(docs, model).collect()} == {0, 1, 2, 3, 4}


def test_no_labels_means_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in predict_languages(docs, fit_language_model(docs)).collect()] == [("und", 0.0)]


def test_rare_language_is_learned(spark):
    rows = [(i, ENGLISH.format(i), "en") for i in range(600)] + [(i, GERMAN.format(i), "de") for i in (1000, 1001)]
    assert fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20).languages == ["de", "en"]


def test_long_texts_are_read_whole(monkeypatch):
    text = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(5000))
    whole = gram_presence(text)
    monkeypatch.setattr(language_id, "BLOCK", 100)
    assert np.array_equal(whole, gram_presence(text))


def test_held_out_accuracy(spark, root):
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, root).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
