"""Predicted languages of held-out documents and of odd texts."""

import os

from starlens.llm.language import predict_languages

SCHEMA = "doc_id long, text string, lang string, score double, held_out string"


def test_held_out_documents_get_their_language(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = predict_languages(documents).where("held_out").join(documents, "doc_id").select("lang", "lang_pred").collect()
    assert len(held) > 200 and sum(a == b for a, b in held) >= 0.95 * len(held)


def test_odd_rows(spark):
    # Made-up sentences; the last language has a script of its own.
    known = {"en": "the cat sat on the mat and the dog ran", "de": "der Hund und die Katze sind nicht hier", "el": "η γάτα και ο σκύλος"}
    rows = [(i, text, lang, 0.0, "x") for i, (lang, text) in enumerate(list(known.items()) * 8)]
    asked = [(None, "the dog and the cat", None), (100, None, "en"), (101, "", None), (102, "12 + 34 !", None), (103, "ΚΑΙ", None),
             (104, "die Katze " * 60_000, None), (104, "the mat", None)]
    found = predict_languages(spark.createDataFrame(rows + [(*r, 0.0, "x") for r in asked], SCHEMA)).collect()
    assert [r.lang_pred for r in found[-7:]] == ["en", "und", "und", "und", "el", "de", "en"]
    assert [r.score == 0 for r in found[-7:]] == [False, True, True, True, False, False, False] and all(0 <= r.score <= 1 for r in found)


def test_without_known_languages_nothing_is_determined(spark):
    assert predict_languages(spark.createDataFrame([], SCHEMA)).isEmpty()
    found = predict_languages(spark.createDataFrame([(1, "text", None, 0.0, "x")], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)]
