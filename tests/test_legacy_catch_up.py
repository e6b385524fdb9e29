"""The loop-free legacy catch-up equals applying the legacy load batch by batch."""

from __future__ import annotations

import datetime as dt

from dimflow.operators import history as H
from dimflow.queries.history_load import _tables, pending_batch_ids
from dimflow.sources.tables import HISTORY_SCHEMA, RAW_SCHEMA
from helpers import diff, spark_rows

T0 = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(3000, 1, 1)


def _raw(vid, key, name, batch):
    upd = T0 + dt.timedelta(hours=vid)
    return (vid, key, name, None, None, None, 1, 1, 1, batch, T0, upd, None)


def _hist(vid, key, name, to=OPEN):
    at = T0 + dt.timedelta(hours=vid)
    return (vid, vid, key, name, None, None, None, 1, 1, 1, at, to, 1, T0, at, None)


def test_scan_equals_loop_on_tables(spark, sf0001):
    raw, hist, audit = _tables(spark, sf0001)
    ids = pending_batch_ids(audit)[:12]
    got = spark_rows(H.scd2_catch_up_sql_mode_scan(hist, raw, ids))
    want = spark_rows(H.scd2_catch_up_sql_mode(hist, raw, ids))
    assert got == want, diff(got, want)


def test_scan_equals_loop_on_made_up_brands(spark):
    # Made-up brands: 7 flips A/B/A across batches, 8 repeats within a batch,
    # 9 has two open versions (handled by the loop), 10 is new.
    hist = [_hist(1, 7, "a"), _hist(2, 8, "a"), _hist(3, 9, "a"), _hist(4, 9, "b")]
    raw = [
        _raw(10, 7, "b", 5), _raw(11, 7, "a", 5), _raw(20, 7, "a", 6), _raw(21, 7, "b", 6),
        _raw(30, 7, "b", 7), _raw(12, 8, "b", 5), _raw(13, 8, "b", 5), _raw(22, 8, "a", 6),
        _raw(14, 9, "c", 5), _raw(23, 9, "a", 6), _raw(15, 10, "x", 5), _raw(24, 10, "x", 6),
        _raw(31, 10, "y", 7), _raw(31, 10, "y", 7),
    ]
    h = spark.createDataFrame(hist, HISTORY_SCHEMA)
    r = spark.createDataFrame(raw, RAW_SCHEMA)
    got = spark_rows(H.scd2_catch_up_sql_mode_scan(h, r, [5, 6, 7]))
    want = spark_rows(H.scd2_catch_up_sql_mode(h, r, [5, 6, 7]))
    assert got == want, diff(got, want)
