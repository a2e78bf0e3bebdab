"""Languages of held-out texts, and of texts that have none."""

import os

from pyspark.sql import functions as F

from riskloom.llm import languages
from riskloom.llm.languages import fit_languages, grams, text_languages


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = fit_languages(docs.where("doc_id % 3 > 0"))
    assert model.languages == tuple(sorted(r.lang for r in docs.select("lang").distinct().collect()))
    held = text_languages(docs, model).alias("g").join(docs.alias("d"), "doc_id").where("doc_id % 3 = 0")
    right, rows = held.agg(F.avg(F.expr("cast(g.lang = d.lang as int)")), F.count(F.lit(1))).first()
    assert rows > 300 and right > 0.95


def test_texts_without_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "some text", None)] + [(5, "und", "de")] * 2
    odd = [(6, None, "en"), (7, "", "en"), (8, "12 34 !", "en"), (9, "THE dog " * 300_000, "x"), (None, "die Katze", None)]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(rows, schema)
    model = fit_languages(docs)
    assert model.languages == ("de", "en")
    got = {r.doc_id: (r.lang, r.score) for r in text_languages(spark.createDataFrame(odd, schema), model).collect()}
    assert got[6] == got[7] == got[8] == ("und", 0.0)
    assert got[9] == ("en", 1.0) and got[None][0] == "de" and 0.5 < got[None][1] <= 1
    none = fit_languages(docs.limit(0))
    assert {r.lang for r in text_languages(docs, none).collect()} == {"und"}
    assert text_languages(docs.limit(0), model).count() == 0


def test_grams_are_counted_in_steps(monkeypatch):
    assert len(grams("Ab c")) == 6 + 5 + 4  # blank a b blank c blank
    assert sorted(grams("ab, c")) == sorted(grams(" AB c!"))
    monkeypatch.setattr(languages, "STEP", 4)
    assert len(grams("abc def")) == 2 * (5 + 4 + 3)
