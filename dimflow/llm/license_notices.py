"""Licence names and notices in texts, found by their rarest words, on built-in functions.

Templates are the names and the usual notices of licences, as lists of words.
How many texts hold each template word is counted over the whole corpus, so the
rare ones are known. A positional index maps the rarest word of every
template's mandatory phrase to its place there. In a text only those words are
looked up; each occurrence puts a template at one place, where the mandatory
phrase must stand word for word. For a notice, the other rare words are then
compared at their own relative places, and the share of their weight that
agrees tells a whole notice from a fragment.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z in lower case, so line breaks and comment signs inside a notice don't matter.

Defined cases: a null text counts as empty and has no words; every occurrence is
a place of its own, also where templates overlap; repeated rows are scanned
alike. A column of the input named like a result is replaced.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.columns import free_names, own_columns

# Names that mark a licence wherever they stand.
MAIN_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FURTHER_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
}
# Usual notices: label, mandatory phrase, notice.
NOTICES = (
    ("gpl", "gnu general public license",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation"),
    ("apache", "apache license",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License."),
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("isc", "distribute this software for any purpose",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "free and unencumbered software",
     "This is free and unencumbered software released into the public domain."),
)
RARE_WORDS = 8  # words of a notice that are compared, the rarest first
MIN_SHARE = 0.5  # of their weight that must agree
NAME_SCORE = 0.5  # score of a name without its notice

_ASCII_SIGNS = "".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
_SIGNS_AS = "".join(c.lower() if c.isalpha() else " " for c in _ASCII_SIGNS)


def license_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _ASCII_SIGNS, _SIGNS_AS), " "), "")


def _template_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


@dataclass(frozen=True)
class Template:
    """A name or notice: its mandatory phrase, and what stands where relative to the phrase's first word."""

    label: str
    main: bool
    notice: bool
    phrase: tuple[str, ...]
    around: tuple[tuple[int, str], ...]


def templates() -> list[Template]:
    out = []
    for names, main in ((MAIN_NAMES, True), (FURTHER_NAMES, False)):
        for name, label in names.items():
            words = tuple(_template_words(name))
            out.append(Template(label, main, False, words, tuple(enumerate(words))))
    for label, phrase, notice in NOTICES:
        words, key = _template_words(notice), _template_words(phrase)
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        out.append(Template(label, False, True, tuple(key), tuple((i - at, w) for i, w in enumerate(words))))
    return out


def word_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word, counted over all of ``docs``."""
    known = sorted({w for t in templates() for _, w in t.around})
    present = F.array_intersect(license_words(F.col(text)), F.array(*map(F.lit, known)))
    # The empty word stands for the text itself. There are no more rows than template words.
    counts = dict(docs.select(F.explode(F.array_append(present, "")).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1))).collect())
    return {w: math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in known}


def _index(weights: dict[str, float]) -> tuple[Column, Column, Column]:
    """The rarest words of the mandatory phrases, their postings, and the templates, as constants."""
    postings: dict[str, list[tuple[int, int]]] = {}
    rows = []
    for n, t in enumerate(templates()):
        at = max(range(len(t.phrase)), key=lambda i: (weights[t.phrase[i]], -i))
        postings.setdefault(t.phrase[at], []).append((n, at))
        rare = sorted(t.around, key=lambda x: (-weights[x[1]], x[0]))[:RARE_WORDS]
        total = sum(weights[w] for _, w in rare)
        rows.append(F.struct(
            F.lit(t.label).alias("label"), F.lit(t.main).alias("main"), F.lit(t.notice).alias("notice"),
            F.array(*map(F.lit, t.phrase)).alias("phrase"),
            F.array(*[F.struct(F.lit(d).alias("at"), F.lit(w).alias("word"), F.lit(weights[w] / total).alias("weight"))
                      for d, w in rare]).alias("rare")))
    places = F.create_map(*[x for w, found in postings.items() for x in (F.lit(w), F.array(*[
        F.struct(F.lit(n).alias("template"), F.lit(at).alias("at")) for n, at in found]))])
    return F.array(*map(F.lit, postings)), places, F.array(*rows)


def find_licenses(docs: DataFrame, weights: dict[str, float] | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``: an array of ``(start, words, label, main, notice, share)`` by place.

    ``start`` counts words from 0. ``share`` is how much of the notice agrees;
    names have 1. ``weights`` are the :func:`word_weights` of the corpus, by
    default those of ``docs``.
    """
    rare, postings, known = _index(word_weights(docs, text) if weights is None else weights)
    words, hits, places = free_names(docs, "words", "hits", "places")
    w = F.col(words)

    def put(hit: Column) -> Column:
        return F.transform(F.element_at(postings, hit["word"]),
                           lambda p: F.struct((hit["at"] - p["at"]).alias("start"), F.get(known, p["template"]).alias("t")))

    def stands(place: Column) -> Column:
        phrase = place["t"]["phrase"]
        return (place["start"] >= 0) & (F.slice(w, F.greatest(place["start"], F.lit(0)) + 1, F.size(phrase)) == phrase)

    def share(place: Column) -> Column:
        agreed = F.aggregate(place["t"]["rare"], F.lit(0.0), lambda a, r: a + F.when(
            F.get(w, place["start"] + r["at"]) == r["word"], r["weight"]).otherwise(0.0))
        return F.when(place["t"]["notice"], F.least(agreed, F.lit(1.0))).otherwise(1.0)

    found = docs.withColumn(words, license_words(F.col(text)))
    # Few texts hold any of the rare words; only in those are they looked up one by one.
    seen = F.filter(F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))), lambda x: F.array_contains(rare, x["word"]))
    found = found.withColumn(hits, F.when(F.arrays_overlap(w, rare), seen))
    found = found.withColumn(places, F.filter(F.flatten(F.transform(hits, put)), stands))
    result = F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), F.size(p["t"]["phrase"]).alias("words"), p["t"]["label"].alias("label"),
        p["t"]["main"].alias("main"), p["t"]["notice"].alias("notice"), share(p).alias("share")))
    result = F.filter(result, lambda p: p["share"] >= MIN_SHARE)
    return found.select(*own_columns(docs, ("n_words", "licenses")), F.size(w).cast("long").alias("n_words"),
                        F.coalesce(F.array_sort(result), F.array().cast(
                            "array<struct<start:int,words:int,label:string,main:boolean,notice:boolean,share:double>>")).alias("licenses"))


def label_text(licenses: Column) -> Column:
    """The distinct labels of the given places, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(licenses, lambda x: x["label"]))), ",")


def license_score(licenses: Column) -> Column:
    """How surely a text is under a licence: the largest share of a notice, half for a mere name, else 0."""
    return F.coalesce(F.array_max(F.transform(licenses, lambda x: F.when(x["notice"], x["share"]).otherwise(NAME_SCORE))), F.lit(0.0))
