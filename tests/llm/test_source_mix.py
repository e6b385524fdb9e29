"""Mixed order: every row once, less than one block from the target after any number of blocks."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from dimflow.llm import source_mix as M


def mixed(spark, sizes, shares, block=1, slice_rows=None):
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    given = spark.createDataFrame([("" if k is None else "=" + k, v) for k, v in shares.items()], "source_key string, share int")
    out = M.mix_sources(docs, given, block_rows=block).collect()
    assert Counter((r.doc_id, r.source) for r in out) == Counter(rows)
    return sorted(out, key=lambda r: (r.mix_block, r.mix_row))


@pytest.mark.parametrize("slice_rows", [10_000, 40])
def test_less_than_one_block_from_target(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(M, "SLICE_ROWS", slice_rows)
    shares = {"a": 7, "b": 3, "c": 1, None: 2}
    sizes = {"a": 200, "b": 90, "c": 31, None: 120}
    out = mixed(spark, sizes, shares)
    assert [r.mix_block for r in out] == list(range(sum(sizes.values())))
    given = Counter()
    for place, r in enumerate(out, 1):
        given[r.source] += 1
        if place <= 13 * min(sizes[s] // shares[s] for s in shares):  # until the first source runs out
            for s, share in shares.items():
                assert abs(given[s] - Fraction(place * share, 13)) < 1, (place, s)


def test_blocks_stay_together(spark):
    out = mixed(spark, {"a": 50, "b": 23}, {"a": 2, "b": 1}, block=5)
    blocks = {}
    for r in out:
        blocks.setdefault(r.mix_block, []).append(r)
    assert sorted(blocks) == list(range(15))
    for rows in blocks.values():
        assert len({r.source for r in rows}) == 1 and [r.mix_row for r in rows] == list(range(len(rows)))


def test_default_shares_repeats_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, None, "b"), (2, "y", None)] * 9, "doc_id long, source string, share string")
    out = M.in_mixed_order(docs)
    assert out.columns == docs.columns
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, docs.collect()))
    assert M.in_mixed_order(docs.limit(0)).count() == 0


def test_a_large_source_among_many_small_ones_gets_its_weight(spark):
    sizes = {"large": 20_000} | {f"small {i}": 100 for i in range(60)}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    out = M.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), block_rows=10).orderBy("mix_block", "mix_row").limit(5_000).collect()
    target = 20_000 ** 0.7 / (20_000 ** 0.7 + 60 * 100 ** 0.7)
    assert abs(sum(r.source == "large" for r in out) / 5_000 - target) < 0.01
