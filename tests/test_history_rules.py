"""Change rules on small invented rows: one brand, a few captures per case."""

from __future__ import annotations

import datetime as dt

import pytest

from dimflow.operators import history as H
from dimflow.sources.tables import HISTORY_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(3000, 1, 1)
US = dt.timedelta(microseconds=1)


def t(i: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=i)


def raw_row(vid, name, batch=5, key=7, upd=None, deleted=None, vendor=1):
    return (vid, key, name, None, deleted, None, 1, 1, vendor, batch, T0, upd or t(vid), None)


def hist_row(vid, name, sk=None, batch=1, key=7, to=OPEN, frm=None):
    return (vid, sk or vid, key, name, None, None, None, 1, 1, 1, frm or t(vid), to, batch, T0, t(vid), None)


def run(spark, history, raw, batch=5, sql_mode=False):
    h = spark.createDataFrame(history, HISTORY_SCHEMA)
    r = spark.createDataFrame(raw, RAW_SCHEMA)
    b = spark.createDataFrame([(batch,)], "dw_batch_id int")
    f = H.scd2_apply_batch_sql_mode if sql_mode else H.scd2_apply_batch
    rows = f(h, r, b).orderBy("brand_hist_id").collect()
    return [(x.brand_hist_id, x.brand_id, x.from_time, x.to_time) for x in rows]


def test_new_entity_starts_at_created(spark):
    assert run(spark, [], [raw_row(10, "A")]) == [(10, 10, T0, OPEN)]


@pytest.mark.parametrize("sql_mode", [False, True])
def test_no_change_and_name_case(spark, sql_mode):
    h = [hist_row(10, "a")]
    assert run(spark, h, [raw_row(20, "  A ")], sql_mode=sql_mode) == [(10, 10, t(10), OPEN)]


@pytest.mark.parametrize("sql_mode", [False, True])
def test_one_change_closes_one_tick_before(spark, sql_mode):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b", deleted=t(20))], sql_mode=sql_mode)
    assert got == [(10, 10, t(10), t(20) - US), (20, 10, t(20), OPEN)]


def test_exact_duplicate_rows_count_once(spark):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(20, "b")])
    assert got == [(10, 10, t(10), t(20) - US), (20, 10, t(20), OPEN)]


def test_two_changes_keep_first_key(spark):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "c")])
    assert [g[1] for g in got] == [10, 10, 10]
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "c")], sql_mode=True)
    assert [g[1] for g in got] == [10, 10, 20]


def test_change_and_back(spark):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "a")])
    assert [(g[0], g[3]) for g in got] == [(10, t(20) - US), (20, t(30) - US), (30, OPEN)]
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "a")], sql_mode=True)
    assert [(g[0], g[3]) for g in got] == [(10, t(20) - US), (20, OPEN)]


def test_repeated_state(spark):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "b")])
    assert [g[0] for g in got] == [10, 20]
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "b"), raw_row(30, "b")], sql_mode=True)
    assert [(g[0], g[1]) for g in got] == [(10, 10), (20, 10), (30, 20)]


@pytest.mark.parametrize("sql_mode", [False, True])
def test_two_open_versions_without_a_change_stay(spark, sql_mode):
    h = [hist_row(10, "a", sk=1), hist_row(12, "b", sk=2), hist_row(11, "c", key=8)]
    as_they_were = [(10, 1, t(10), OPEN), (11, 11, t(11), OPEN), (12, 2, t(12), OPEN)]
    assert run(spark, h, [raw_row(20, "x", key=9)], sql_mode=sql_mode)[:3] == as_they_were
    assert run(spark, h, [raw_row(20, "b")], sql_mode=sql_mode) == as_they_were


def test_legacy_load_compares_with_every_open_version(spark):
    h = [hist_row(10, "a", sk=1), hist_row(12, "b", sk=2)]
    got = run(spark, h, [raw_row(20, "b"), raw_row(30, "c")], sql_mode=True)
    assert got == [(10, 1, t(10), t(12) - US), (12, 1, t(12), t(30) - US), (30, 2, t(30), OPEN)]


def test_legacy_current_rows_repeat_per_closed_version(spark):
    from dimflow.operators.current import current_rebuild, revised_rows_with_delta
    h = spark.createDataFrame([
        hist_row(10, "a", to=t(11)), hist_row(11, "b", sk=10, to=t(12)), hist_row(12, "c", sk=10),  # two closed versions
        hist_row(20, "d", key=8, to=None), hist_row(21, "e", sk=20, key=8),  # one without an end time
        hist_row(30, "f", key=9, batch=4)], HISTORY_SCHEMA)
    got = revised_rows_with_delta(current_rebuild(h), h, 3).select("brand_id", "brand_name").collect()
    assert sorted(map(tuple, got)) == [(10, "c"), (10, "c"), (30, "f")]


def test_null_differs_from_standin(spark):
    got = run(spark, [hist_row(10, "a")], [raw_row(20, "a", vendor=-1)])
    assert [g[0] for g in got] == [10, 20]


def test_empty_batch_and_replay(spark):
    assert run(spark, [hist_row(10, "a")], [], batch=5) == [(10, 10, t(10), OPEN)]
    # A capture from a batch at or below the open version's batch is a replay.
    assert run(spark, [hist_row(10, "a", batch=5)], [raw_row(20, "b", batch=5)]) == [
        (10, 10, t(10), OPEN)]


def test_bad_rows_are_set_aside(spark):
    h = spark.createDataFrame([hist_row(10, "a")], HISTORY_SCHEMA)
    r = spark.createDataFrame([raw_row(20, "b", upd=t(5)), raw_row(30, "c"),
                               (40, 7, "d", None, None, None, 1, 1, 1, 5, T0, None, None)], RAW_SCHEMA)
    bad = {(x.dw_id, x.reason) for x in H.bad_change_rows(r, h).collect()}
    assert bad == {(20, "not_later"), (40, "null_updated_at")}
    b = spark.createDataFrame([(5,)], "dw_batch_id int")
    got = [x.brand_hist_id for x in H.scd2_apply_batch(h, r, b).collect()]
    assert sorted(got) == [10, 30]


def test_replay_changes_nothing(spark, sf0001):
    from dimflow.queries.history_load import _tables
    from dimflow.operators.batches import next_pending_batch
    from helpers import spark_rows
    from dimflow.spec import EXTRACT_JOB, HISTORY_JOB
    raw, hist, audit = _tables(spark, sf0001)
    b = next_pending_batch(audit, EXTRACT_JOB, HISTORY_JOB).select("dw_batch_id")
    once = H.scd2_apply_batch(hist, raw, b).checkpoint()
    twice = H.scd2_apply_batch(once, raw, b)
    assert spark_rows(once) == spark_rows(twice)


def test_legacy_chain_is_what_the_legacy_batch_inserts(spark, sf0001):
    from dimflow.queries.history_load import _tables, _batch
    from helpers import spark_rows
    raw, hist, audit = _tables(spark, sf0001)
    b = _batch(spark, audit, None)
    applied = spark_rows(H.scd2_apply_batch_sql_mode(hist, raw, b))
    chain = spark_rows(H.chain_versions_sql_mode(hist, raw, b))
    changes = H.detect_changes(H.conform_changes(raw, b), hist)
    closing = spark_rows(H.versions_to_close(hist, changes))
    assert applied == spark_rows(hist) - closing + chain
