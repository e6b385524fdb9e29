"""The load equals a brute-force, batch-by-batch reading of the rules, also for
brands whose captures do not arrive in version-id order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from dimflow.operators import history as H
from dimflow.sources.tables import HISTORY_SCHEMA, RAW_SCHEMA
from dimflow.spec import HISTORY_COLUMNS, TRACKED

T0 = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(3000, 1, 1)
TICK = dt.timedelta(microseconds=1)


def at(h):
    return T0 + dt.timedelta(hours=h)


def raw_row(vid, key, name, batch, upd_h):
    return (vid, key, name, None, None, None, 1, 1, 1, batch, T0, None if upd_h is None else at(upd_h), None)


def hist_row(vid, key, name, batch=1):
    return (vid, vid, key, name, None, None, None, 1, 1, 1, at(vid), OPEN, batch, T0, at(vid), None)


def brute_force(history, raw, batches):
    """The per-batch rules written out plainly over Python tuples."""
    hist = [dict(zip(HISTORY_COLUMNS, r)) for r in history]
    caps = {r[0]: r for r in raw if r[9] in batches}
    # Bad captures: judged once over all batches against the starting open versions.
    bad = set()
    for key in {r[1] for r in caps.values()}:
        seen = [h["updated_at"] for h in hist if h["ops_brand_id"] == key and h["to_time"] == OPEN]
        for r in sorted((r for r in caps.values() if r[1] == key), key=lambda r: r[0]):
            if r[11] is None or any(s is not None and r[11] <= s for s in seen):
                bad.add(r[0])
            seen.append(r[11])
    state = lambda row: tuple(row[c] for c in TRACKED)
    for b in sorted(batches):
        for key in sorted({r[1] for r in caps.values() if r[9] == b}):
            opens = [h for h in hist if h["ops_brand_id"] == key and h["to_time"] == OPEN]
            if opens and max(o["dw_batch_id"] for o in opens) >= b:
                continue
            new = []
            for r in caps.values():
                if r[9] == b and r[1] == key and r[0] not in bad:
                    new.append({"brand_hist_id": r[0], "brand_id": r[0], "ops_brand_id": r[1],
                                "brand_name": r[2].strip(" ").lower(), "ups_account_number": r[3],
                                "deleted_at": r[4], "short_code": r[5], "round_msrp": r[6],
                                "show_brand_code": r[7], "ops_admin_vendor_id": r[8],
                                "from_time": r[11], "to_time": OPEN, "dw_batch_id": r[9],
                                "created_at": r[10], "updated_at": r[11], "archived_at": r[12],
                                "_new": True})
            seq = sorted(opens + new, key=lambda x: x["brand_hist_id"])
            kept, prev = [], None
            for x in seq:
                if not x.get("_new") or prev is None or state(x) != state(prev):
                    kept.append(x)
                prev = x
            if not any(x.get("_new") for x in kept):
                continue
            sk = opens[0]["brand_id"] if opens else next(x for x in kept if x.get("_new"))["brand_hist_id"]
            chain = []
            for i, x in enumerate(kept):
                y = {k: v for k, v in x.items() if k != "_new"}
                y["brand_id"] = sk
                if x.get("_new"):
                    y["from_time"] = x["created_at"] if (i == 0 and not opens) else x["updated_at"]
                y["to_time"] = kept[i + 1]["updated_at"] - TICK if i + 1 < len(kept) else OPEN
                chain.append(y)
            hist = [h for h in hist if not (h["ops_brand_id"] == key and h["to_time"] == OPEN)] + chain
    return Counter(tuple(h[c] for c in HISTORY_COLUMNS) for h in hist)


def test_load_equals_brute_force_with_irregular_brand(spark):
    # Made-up brands. 7: a later batch brings a capture id below an earlier
    # batch's (irregular). 8: regular, with a repeat and a late capture.
    # 9: new brand with a NULL time. 11: its open version already covers batch 5.
    history = [hist_row(10, 7, "a"), hist_row(11, 8, "a"), hist_row(12, 11, "a", batch=5)]
    raw = [
        raw_row(50, 7, "b", 5, 50), raw_row(53, 7, "c", 5, 53), raw_row(51, 7, "b", 6, 52),
        raw_row(60, 7, "d", 6, 61), raw_row(61, 7, "e", 6, 62),
        raw_row(54, 8, "b", 5, 54), raw_row(55, 8, " B", 5, 55), raw_row(62, 8, "c", 6, 40),
        raw_row(63, 8, "d", 6, 63),
        raw_row(56, 9, "x", 5, None), raw_row(57, 9, "x", 5, 57), raw_row(64, 9, "y", 6, 64),
        raw_row(58, 11, "z", 5, 58), raw_row(65, 11, "z2", 6, 65),
    ]
    h = spark.createDataFrame(history, HISTORY_SCHEMA)
    r = spark.createDataFrame(raw, RAW_SCHEMA)
    assert H.irregular_brands(H.batch_rows(r, [5, 6]), h).count() >= 1
    got = Counter(tuple(x) for x in H.scd2_catch_up(h, r, [5, 6]).collect())
    want = brute_force(history, raw, [5, 6])
    assert got == want, (sorted(got - want), sorted(want - got))
