"""Plain counts against Python; the likelihood ratio on invented good and bad texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from dimflow.llm import text_rules as R


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    parts = ["a", "b", "é👍", " ", " ", "\n", "\t", "\x0b", "\x0c", "\r", "\xa0", "#|", "<>", "word "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(400))) for _ in range(200)]
    texts += [None, "", " ", "x", "a b c", "a a a a", "a b c " * 30, "\n\n\nq\nq\n q"]
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, _x int")
    rows = R.text_counts(docs).orderBy("doc_id").collect()
    for text, r in zip(texts, rows):
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == counts(text), repr(text)


def test_texts_unlike_trusted_ones_are_rejected(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8))) for _ in range(60)]
    good = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(200)]
    bad = [" ".join(rng.choice(words) + rng.choice(["###", "$$$", "%%"]) for _ in range(90)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad])), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(100)] + [(None,), (5,)], "id long")
    judged = R.judge_texts(docs, R.fit_ratios(docs, trusted))
    assert sorted(r.doc_id for r in judged.where("kept").collect()) == list(range(200))
    nobody = R.judge_texts(docs, R.fit_ratios(docs, trusted.limit(0)))
    assert nobody.where("kept").count() == 220
    assert R.judge_texts(docs.limit(0), R.fit_ratios(docs.limit(0), trusted)).count() == 0


def test_junk_inside_long_words_is_rejected(spark):
    rng = random.Random(10)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    good = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(200)]
    # Ordinary words around one long run without a gap; the runs are made up for the test.
    signs = ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "bcdfghjkmpqvwxyz", "(){};=!&|,.et0n"]
    bad = [f"{text[:200]} {''.join(rng.choice(signs[i % 3]) for _ in range(3000))} {text[200:]}" for i, text in enumerate(good[100:112])]
    docs = spark.createDataFrame(list(enumerate([*good, *bad])), "doc_id long, text string")
    judged = R.judge_texts(docs, R.fit_ratios(docs, docs.where("doc_id < 100").select("doc_id")))
    assert sorted(r.doc_id for r in judged.where("kept").collect()) == list(range(200))


def test_every_trusted_text_counts(spark):
    # If all texts are trusted, no n-gram is likelier in either set, however many texts there are.
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.hex(F.xxhash64("id")), F.hex("id")).alias("text"))
    model = R.fit_ratios(docs, docs.select("doc_id"))
    absent = R.math.log(R.PRIOR / (1 + R.PRIOR))
    assert {round(x, 9) for x in model.gaps + model.inside} == {0.0, round(absent, 9)}


def test_a_corpus_is_judged_as_by_its_model(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    texts = [" ".join(rng.choice(words) + "#" * (i % 9 == 0) for _ in range(40 + i)) for i in range(90)]
    # Ids may repeat or be missing, and so may texts.
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[4]), (None, texts[5]), (6, None), (7, "")], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(60) if i % 9] + [(None,), (5,)], "id long")
    once = R.judge_corpus(docs, trusted)
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" not in plan and "regexp" not in plan  # scores are read, not computed again
    twice = R.judge_texts(docs, R.fit_ratios(docs, trusted)).drop("text")
    assert once.columns == twice.columns
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert {r.kept for r in once.collect()} == {True, False}


def test_long_words_are_scored_like_short_ones(spark, monkeypatch):
    rng = random.Random(13)
    texts = [" ".join("".join(rng.choice("abcdé👍") for _ in range(n)) for n in (1, 2, 3, 4, 5, 15, 16, 17, 18, 33, 250 + i)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = R.fit_ratios(docs, docs.where("doc_id < 6").select("doc_id"))
    by_position = {r.doc_id: r.ngram_ratio for r in R.judge_texts(docs, model).collect()}
    monkeypatch.setattr(R, "LONG_WORD", 4)
    monkeypatch.setattr(R, "PIECE", 16)
    by_pattern = {r.doc_id: r.ngram_ratio for r in R.judge_texts(docs, model).collect()}
    assert len(set(by_position.values())) > 6
    assert all(abs(by_position[i] - by_pattern[i]) < 1e-9 for i in by_position)


def plain_ratio(text, model, bucket):
    """Mean ratio of the two kinds of n-grams, one n-gram after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    gaps = [model.gaps[bucket[x[-2:], y[:2]]] for x, y in zip(words, words[1:])]
    inside = [model.inside[bucket[w[i:i + 3],]] for w in words for i in range(len(w) - 2)]
    return min(sum(x) / len(x) if x else 0.0 for x in (gaps, inside))


def test_ratios_equal_plain_python(spark):
    rng = random.Random(11)
    parts = ["one", "of", "a", "the", "é👍x", " ", " ", "\n\n", "\t", "longer", "#", "Z" * 50]
    texts = [None, "", "one of a the\n\nend"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = R.fit_ratios(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    ngrams = {(w[i:i + 3],) for t in texts for w in (t or "").split() for i in range(len(w) - 2)}
    ngrams |= {(x[-2:], y[:2]) for t in texts for w in [(t or "").split()] for x, y in zip(w, w[1:])}
    known = spark.createDataFrame([(list(n),) for n in ngrams], "n array<string>").select(
        "n", F.when(F.size("n") == 1, R._bucket(F.get("n", 0))).otherwise(R._bucket(F.get("n", 0), F.get("n", 1)))).collect()
    bucket = {tuple(n): b for n, b in known}
    counts = {kind: {} for kind in ("gaps", "inside")}
    for i, t in enumerate(texts):
        w = (t or "").split()
        for kind, found in (("gaps", [(x[-2:], y[:2]) for x, y in zip(w, w[1:])]), ("inside", [(x[k:k + 3],) for x in w for k in range(len(x) - 2)])):
            for n in found:
                raw, trusted = counts[kind].get(bucket[n], (0, 0))
                counts[kind][bucket[n]] = raw + 1, trusted + (i % 2 == 0)
    for kind, found in counts.items():
        raw, trusted = map(sum, zip(*found.values()))
        for b, (r, t) in found.items():
            assert abs(getattr(model, kind)[b] - R.math.log((t / trusted / (r / raw) + R.PRIOR) / (1 + R.PRIOR))) < 1e-9
    for r in R.judge_texts(docs, model).collect():
        assert abs(r.ngram_ratio - plain_ratio(r.text, model, bucket)) < 1e-3, repr(r.text)
