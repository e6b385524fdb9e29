"""Near-copy classes against a brute force over all pairs of small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from dimflow.llm import near_copies as N


def similarity(a: str, b: str) -> float:
    def units(text):
        w = text.split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
    x, y = units(a), units(b)
    return sum((x & y).values()) / sum((x | y).values())


def brute_force(rows):
    root = {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            b = rows[j][1]
            if a and b and a.split() and b.split() and similarity(a, b) >= 0.8:
                root[find(i)] = find(j)
    members = {}
    for i, (doc, _) in enumerate(rows):
        members.setdefault(find(i), []).append(doc)
    least = {k: min((d for d in v if d is not None), default=None) for k, v in members.items()}
    return sorted(((doc, least[find(i)]) for i, (doc, _) in enumerate(rows)), key=repr)


def invented_rows(seed: int):
    """Made-up texts: groups of edited copies, a shared passage, repeats, odd lengths."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(5000)
    rows, doc = [], 0
    for _ in range(8):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, len(base) // 40 + 1)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((doc := doc + 1, " ".join(copy)))
    passage = [word() for _ in range(60)]
    for _ in range(15):
        rows.append((doc := doc + 1, " ".join([word() for _ in range(60)] + passage)))
    rows += [(doc + 1, None), (doc + 2, ""), (doc + 3, " \n\t"), (doc + 4, "one"), (doc + 5, "one"),
             (doc + 6, "a b c"), (None, "no id here at all"), (doc + 7, " ".join(["again"] * 50)),
             (doc + 8, " ".join(["again"] * 48)), rows[0], rows[0]]
    return rows


def test_classes_equal_brute_force(spark, monkeypatch):
    rows = invented_rows(1)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, bands string")
    expected = brute_force(rows)
    got = sorted(((r.doc_id, r.class_id) for r in N.near_copy_classes(docs).collect()), key=repr)
    assert got == expected
    monkeypatch.setattr(N, "TILE", 3)  # clusters over several tiles give the same classes
    got = sorted(((r.doc_id, r.class_id) for r in N.near_copy_classes(docs).collect()), key=repr)
    assert got == expected


def test_one_row_stays_per_class(spark):
    rows = invented_rows(2)
    docs = spark.createDataFrame([(t, d) for d, t in rows], "text string, doc_id long")
    left = N.without_near_copies(docs)
    assert left.columns == docs.columns
    kept = Counter(r.doc_id for r in left.collect())
    assert kept == Counter({c for _, c in brute_force(rows)})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_copy_classes(docs).count() == 0
    assert N.without_near_copies(docs).count() == 0


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = random.Random(3)
    a = ["w%d" % rng.randrange(999) for _ in range(300)]
    b = a[:250] + ["z%d" % i for i in range(40)]
    texts = [" ".join(a), " ".join(b), "short text", ""]
    (units, text, n), = N._units_of(pa.array(texts))
    signs = N.dart_signatures(units, text, n, 6000)
    assert abs((signs[0] == signs[1]).mean() - similarity(*texts[:2])) < 0.03
    alone = [next(N._units_of(pa.array([t]))) for t in texts[:3]]
    for i, (u, t, k) in enumerate(alone):
        assert np.array_equal(N.dart_signatures(u, t, k, 6000)[0], signs[i])
