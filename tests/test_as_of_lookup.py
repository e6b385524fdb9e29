"""The as-of surrogate key lookup against a brute force, overlaps included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from dimflow.operators.raw import surrogate_key_lookup_as_of
from dimflow.sources.tables import HISTORY_SCHEMA

T0 = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(3000, 1, 1)


def at(h):
    return T0 + dt.timedelta(hours=h)


def version(vid, sk, key, frm, to):
    return (vid, sk, key, "x", None, None, None, 1, 1, 1, frm, to, 1, T0, frm, None)


def test_lookup_equals_brute_force(spark):
    # Made-up versions. Brand 1: clean chain. Brand 2: overlapping versions,
    # one spanning days, and one open. Brand 3: a gap and an inverted version.
    history = [
        version(10, 10, 1, at(0), at(5)), version(11, 10, 1, at(5) + dt.timedelta(microseconds=1), OPEN),
        version(20, 20, 2, at(0), at(100)), version(21, 20, 2, at(10), at(20)),
        version(22, 22, 2, at(15), OPEN), version(23, 20, 2, at(15), at(16)),
        version(30, 30, 3, at(0), at(2)), version(31, 30, 3, at(10), OPEN),
        version(32, 30, 3, at(9), at(3)),
    ]
    facts = [(1, 1, at(-1)), (2, 1, at(5)), (3, 1, at(6)), (4, 2, at(1)), (5, 2, at(12)),
             (6, 2, at(15)), (7, 2, at(15)), (8, 2, at(99)), (9, 2, at(500)), (10, 3, at(5)),
             (11, 3, at(10)), (12, 4, at(1)), (13, 2, at(16))]
    h = spark.createDataFrame(history, HISTORY_SCHEMA)
    f = spark.createDataFrame(facts, "fid long, key int, t timestamp_ntz")
    got = Counter(tuple(r) for r in surrogate_key_lookup_as_of(f, h, "key", "t").collect())

    def brute(key, t):
        hits = [v for v in history if v[2] == key and v[10] <= t <= v[11]]
        return max(hits, key=lambda v: v[0])[1] if hits else None

    want = Counter((fid, key, t, brute(key, t)) for fid, key, t in facts)
    assert got == want, (sorted(got - want), sorted(want - got))
