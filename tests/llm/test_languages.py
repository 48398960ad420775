"""Language identification on held-out documents and on odd rows."""

from __future__ import annotations

import os
import unicodedata

from flowlens.llm.languages import document_languages, identify_languages, learn_languages, subwords


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row["lang_pred"] == "und") == (not any(unicodedata.category(c)[0] == "L" for c in row["text"] or ""))
        assert 0 <= row["score"] <= 1
    held = [r for r in rows if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang"] == r["lang_pred"] for r in held) > 0.98 * len(held)
    accepted = [r for r in held if r["accepted"]]
    assert len(accepted) > 0.9 * len(held) and sum(r["lang"] == r["lang_pred"] for r in accepted) > 0.98 * len(accepted)


def test_subwords_stay_within_a_word():
    assert len(subwords("ab")) == 4 + 3 + 2 + 1
    assert len(subwords("")) == len(subwords(None)) == len(subwords("12 .")) == 0
    assert set(subwords("ab cd")) == set(subwords("ab")) | set(subwords("cd"))


def test_odd_rows(spark):
    rows = [(i, t, lang, 1) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 30)]
    rows += [(None, "the", "en", 1), (0, "the cat and the dog", "en", 1), (90, None, "de", 1), (91, "the cat", None, 1), (92, "", "en", 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = learn_languages(labelled)
    texts = [("the dog", "en"), ("die katze " * 50_000, "de"), ("12 ?", "und"), (None, "und"), ("", "und"), ("²½", "und")]
    docs = spark.createDataFrame([(t, e, 5) for t, e in texts], "text string, expected string, score int")
    found = identify_languages(docs, model).collect()
    assert [r["lang_pred"] for r in found] == [r["expected"] for r in found]
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = learn_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
