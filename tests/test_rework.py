"""Late batches, commits per batch, the nightly run and rebuilt chains, also when a run stops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from dimflow.operators import analysis
from dimflow.operators import rework as R
from dimflow.plans import jobs
from dimflow.sources.tables import AUDIT_SCHEMA, CURRENT_SCHEMA, HISTORY_SCHEMA, RAW_SCHEMA
from dimflow.spec import CURRENT_JOB, EXTRACT_JOB, HISTORY_JOB
from helpers import spark_rows
from test_irregular_load import OPEN, T0, at, hist_row, raw_row


def log_row(batch, job, status="end"):
    return (batch, job, status, *[None] * 5, 0, T0 + dt.timedelta(minutes=batch), T0 + dt.timedelta(minutes=batch + 1), *[None] * 4)


def folder_of(spark, raw, history, finished, loaded) -> str:
    """Warehouse tables in a new folder; the current table holds the open versions."""
    folder = tempfile.mkdtemp(prefix="tables-")
    opens = [(h[1], *h[2:10], *h[12:]) for h in history if h[11] == OPEN]
    log = [log_row(b, EXTRACT_JOB) for b in finished] + [log_row(b, HISTORY_JOB) for b in loaded] + [log_row(max(loaded), CURRENT_JOB)]
    for name, rows, schema in (("brand_changes", raw, RAW_SCHEMA), ("brand_history", history, HISTORY_SCHEMA),
                               ("brand_current", opens, CURRENT_SCHEMA), ("audit_log", log, AUDIT_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def shown(df) -> list[tuple]:
    """Version, surrogate key, name, and validity in hours."""
    hour = lambda t: None if t == OPEN else round((t - T0).total_seconds() / 3600, 2)
    return [(r.brand_hist_id, r.brand_id, r.brand_name, hour(r.from_time), hour(r.to_time)) for r in df.orderBy("brand_hist_id").collect()]


@pytest.fixture(scope="module")
def late(spark) -> str:
    """Batch 2 finished after batch 3 was loaded: its captures belong between, before and behind versions."""
    chain = [list(hist_row(10, 1, "a")), list(hist_row(30, 1, "c", 3))]
    chain[0][11], chain[1][1], chain[1][10] = at(30) - dt.timedelta(microseconds=1), 10, at(30)
    history = [tuple(r) for r in chain] + [hist_row(50, 2, "x", 3), hist_row(60, 3, "only")]
    raw = [raw_row(20, 1, " B", 2, 20), raw_row(21, 1, "b", 2, 21), raw_row(22, 1, "late", 2, 40), raw_row(23, 1, "none", 2, None),
           raw_row(70, 2, "y", 2, 70), raw_row(70, 2, "y", 2, 70), raw_row(71, 4, "new", 2, 71), raw_row(61, 3, "ONLY ", 2, 61)]
    return folder_of(spark, raw, history, [1, 2, 3], [1, 3])


LATE_RESULT = [(10, 10, "a", 0, 20), (20, 10, "b", 20, 30), (30, 10, "c", 30, None), (50, 50, "x", 0, 70), (60, 60, "only", 60, None),
               (70, 50, "y", 70, None), (71, 71, "new", 0, None)]


def random_feed(rng, batches):
    history = [hist_row(v, v, f"n{v}") for v in (1, 2, 3)] + [hist_row(4, 3, "second open")]
    raw = [raw_row(10 * b + i, rng.randrange(1, 6), rng.choice(["n1", "p", "q "]), b, None if rng.random() < 0.1 else rng.randrange(8 * b, 12 * b + 9))
           for b in batches for i in range(6)]
    return history, raw


def line(vid, key, name, batch, hour):
    return f"{vid};{key};{name};;;;1;1;1;{batch};{T0};{at(hour)};"


def test_repaired_history_is_stable(spark):
    rng, rows = random.Random(7), []
    for vid in range(1, 200):  # several open versions, keys and null or falling times
        row = list(hist_row(vid, rng.randrange(9), rng.choice("ab")))
        row[14] = None if rng.random() < 0.1 else at(vid + rng.randrange(-9, 9))
        rows.append(tuple(row))
    once = jobs.repair_history(spark.createDataFrame(rows, HISTORY_SCHEMA), tempfile.mkdtemp(prefix="repair-"))
    open_versions = once.where(F.col("to_time") == F.lit(OPEN).cast("timestamp_ntz")).groupBy("ops_brand_id").count()
    assert {r["count"] for r in open_versions.collect()} == {1}
    assert once.groupBy("ops_brand_id").agg(F.count_distinct("brand_id").alias("n")).where("n > 1").isEmpty()
    again = R.rechained_history(once)
    assert spark_rows(again.drop("reason")) == spark_rows(once) and again.where("reason is not null").isEmpty()


def test_changes_between_two_moments(spark):
    def version(vid, key, name, start, end):
        row = list(hist_row(vid, key, name))
        row[1], row[10], row[11] = key, at(start), OPEN if end is None else at(end)
        return tuple(row)
    rows = [version(1, 1, "same", 0, None), version(2, 2, "old", 0, 15), version(3, 2, "new", 16, None), version(4, 3, "gone", 0, 15),
            version(5, 4, "fresh", 15, None), version(6, 5, "back", 0, 12), version(7, 5, "away", 13, 17), version(8, 5, "back", 18, None)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = analysis.dimension_changes_between(history, str(at(10)), str(at(20))).select("ops_brand_id", "change", "old_hist_id", "new_hist_id", "brand_name")
    assert sorted(map(tuple, got.collect())) == [(2, "changed", 2, 3, "new"), (3, "removed", 4, None, "gone"), (4, "added", None, 5, "fresh")]
    assert analysis.dimension_changes_between(history, str(at(10)), str(at(10))).isEmpty()


def test_reconcile_finds_lost_and_distorted_captures(spark):
    history = spark.createDataFrame([hist_row(10, 1, "a"), hist_row(20, 1, "b")], HISTORY_SCHEMA)
    raw = spark.createDataFrame([raw_row(5, 1, "early", 1, 5), raw_row(10, 1, " A ", 1, 10), raw_row(15, 1, "lost", 1, 15), raw_row(15, 1, "lost", 1, 15),
                                 raw_row(20, 1, "B", 1, 20), raw_row(25, 1, "not loaded", 2, 25), raw_row(9, 2, "other", 1, 9)], RAW_SCHEMA)
    got = analysis.history_source_reconcile(raw, history, spark.createDataFrame([(1,)], "dw_batch_id int"))
    assert sorted(map(tuple, got.collect())) == [(5, 1, 1, "no_version", None), (9, 2, 1, "no_version", None), (15, 1, 1, "differs", 10)]


def test_merge_lists_replaced_keys_and_is_stable(spark):
    history = spark.createDataFrame([hist_row(10, 1, "a"), hist_row(20, 1, "b", 2), hist_row(30, 2, "x")], HISTORY_SCHEMA)
    rows = [(h[1], *h[2:10], *h[12:]) for h in (hist_row(10, 1, "a"), hist_row(20, 1, "b", 2), hist_row(30, 2, "x"), hist_row(40, 9, "no history"))]
    current, target = spark.createDataFrame(rows, CURRENT_SCHEMA), tempfile.mkdtemp(prefix="merge-") + "/out"
    merged = jobs.merge_split_brands(history, current, target)
    before = {r.ops_brand_id: r.brand_id for r in current.collect()}
    assert sorted((r.ops_brand_id, r.brand_id, r.brand_name) for r in merged.collect()) == [(1, 10, "b"), (2, 30, "x"), (9, before[9], "no history")]
    keys = spark.read.parquet(f"{target}/replaced_keys").select("old_brand_id", "ops_brand_id", "new_brand_id")
    old = {(r.brand_id, r.ops_brand_id) for df in (history, current) for r in df.collect()}
    assert sorted(map(tuple, keys.collect())) == sorted((o, k, {1: 10, 2: 30}[k]) for o, k in old if k != 9 and o != {1: 10, 2: 30}[k])
    repaired = spark.read.parquet(f"{target}/history")
    assert spark_rows(R.merged_current(merged, repaired)) == spark_rows(merged) and R.replaced_keys(merged, repaired).isEmpty()


def test_compared_histories_name_each_difference(spark):
    same, moved, keyed, lost, twice = (list(hist_row(v, k, "n")) for v, k in ((1, 1), (2, 2), (3, 2), (4, 3), (5, 4)))
    other_end, other_key = list(moved), list(keyed)
    other_end[11], other_key[1] = None, 77
    old = [same, moved, keyed, lost, twice, twice[:1] + [99] + twice[2:]]
    new = [same, same, other_end, other_key, twice, [*hist_row(6, 5, "n")]]
    frames = [spark.createDataFrame([tuple(r) for r in rows], HISTORY_SCHEMA) for rows in (old, new)]
    assert sorted(map(tuple, R.compared_histories(*frames).collect())) == [(2, 0, 0, 1, 1), (3, 1, 0, 0, 0), (4, 0, 0, 1, 0), (5, 0, 1, 0, 0)]
    assert R.compared_histories(frames[0], frames[0]).isEmpty()
