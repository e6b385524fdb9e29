"""Licence names against a plain search of every place; notices with other words between them."""

from __future__ import annotations

import random
import re

from dimflow.llm import license_notices as L


def plain_places(text, names):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for name, label in names.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    return len(words), sorted(hits)


def test_names_equal_a_plain_search(spark):
    rng = random.Random(1)
    names = L.MAIN_NAMES | L.FURTHER_NAMES
    parts = [*names, *(w for n in names for w in n.split()), "É", "ß", "\x00", "\x7f", "MIT", "License", "x9", "日本", "Cc BY", "K"]
    texts = [None, "", " \n", "cc by", "by cc", "license"] + [
        rng.choice(["", "-"]) + "".join(rng.choice(parts) + rng.choice([" ", "-", "\n * ", ", ", ""]) for _ in range(rng.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([(t, i, i) for i, t in enumerate(texts)], "text string, words int, hits int")
    for r in L.find_licenses(docs).collect():
        got = sorted((x.start, x.label) for x in r.licenses if not x.notice)
        assert (r.n_words, got) == plain_places(texts[r.words], names), texts[r.words]
        assert r.hits == r.words


def test_notices(spark):
    mit = next(n for label, _, n in L.NOTICES if label == "mit")
    wrapped = "# Made up.\n" + re.sub(r"(\S+ \S+ \S+) ", r"\1\n# ", mit).upper()
    texts = ["word " * 50_000 + wrapped, "Permission is hereby granted, free of charge, to leave the room.", "He let us use the source and binary forms.", "Under the MIT license.", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id int, text string")
    found = L.find_licenses(docs).select("doc_id", L.label_text(L.F.col("licenses")), L.license_score(L.F.col("licenses"))).collect()
    assert sorted(map(tuple, found)) == [x for y in [(0, "mit", 1.0), (1, "", 0.0), (2, "", 0.0), (3, "mit", 0.5), (4, "", 0.0)] for x in (y, y)]


def test_rare_words_follow_the_corpus(spark):
    docs = spark.createDataFrame([("mit dem Zug",)] * 9 + [("the license",), (None,)], "text string")
    weights = L.word_weights(docs)
    assert weights["license"] > weights["mit"]
    assert abs(weights["mit"] - L.math.log(13 / 10)) < 1e-9


def test_no_texts(spark):
    assert L.find_licenses(spark.createDataFrame([], "text string, licenses int")).count() == 0
