"""Language profiles and quality scores on held-out documents, and on odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.llm import language_profiles as L
from dimflow.llm import quality_net as Q
from dimflow.llm import queries
from dimflow.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts_have_a_language_or_none(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None), (None, "fr")], "text string, lang string")
    odd = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (3, "12 !?", "k"), (4, "a", "k"), (5, "the " * 50_000, "k"), (5, "THE DOG", "k")],
                                "doc_id long, text string, score string")
    rows = L.predict_languages(odd, L.learn_profiles(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and rows[3].lang_pred in ("en", "de")
    assert [r.lang_pred for r in rows[4:]] == ["en", "en"] and all(0 <= r.score <= 1 for r in rows)
    nothing = L.learn_profiles(known.limit(0))
    assert {r.lang_pred for r in L.predict_languages(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    rows = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ordered = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ordered > 0.95


def test_scores_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (3, "one"), (None, "word " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 0)], "doc_id long, quality int")
    vectors = Q.learn_word_vectors(docs)
    for chosen, low in ((labels, 0.9), (labels.limit(0), 0.5)):
        rows = Q.score_texts(docs, vectors, Q.learn_network(docs, chosen, vectors)).collect()
        assert len(rows) == 5 and all(low <= r.score <= 1 for r in rows)
    assert Q.learn_word_vectors(docs.limit(0)).shape == (Q.BUCKETS, 2 * Q.WIDTH)
