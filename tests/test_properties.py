"""Properties without a single SQL statement: batch-by-batch equality,
fingerprints, approximations, the CSV export and restarts of the jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dimflow.operators import analysis as AN
from dimflow.operators import history as H
from dimflow.operators.batches import pending_batches
from dimflow.plans import jobs
from dimflow.queries import reports
from dimflow.queries.history_load import _tables
from dimflow.sources.tables import HISTORY_SCHEMA
from dimflow.spec import EXTRACT_JOB, HISTORY_JOB
from helpers import duck, spark_rows


def test_one_pass_equals_batch_by_batch(spark, sf0001):
    raw, hist, audit = _tables(spark, sf0001)
    ids = [r[0] for r in pending_batches(audit, EXTRACT_JOB, HISTORY_JOB).collect()][:5]
    sel = spark.createDataFrame([(b,) for b in ids], "dw_batch_id int")
    one_pass = H.scd2_load(hist, raw, sel)
    # Bad rows are judged once over the whole set, then batches apply in order.
    bad = H.bad_change_rows(H.batch_rows(raw, sel), hist).select("dw_id")
    clean = raw.join(bad, "dw_id", "left_anti")
    step = hist
    for b in ids:
        step = H.scd2_apply_batch(step, clean, spark.createDataFrame([(b,)], "dw_batch_id int")).checkpoint()
    assert spark_rows(one_pass) == spark_rows(step)


def test_fingerprint_separates_fields_and_nulls(spark):
    # Made-up versions: adjacent values that would run together, and NULL against stand-ins.
    rows = [
        (1, 1, 1, "1", None, None, 23, 1, 1, 1, None, None, 1, None, None, None),
        (2, 2, 1, "12", None, None, 3, 1, 1, 1, None, None, 1, None, None, None),
        (3, 3, 1, None, "0", None, None, 1, 1, 1, None, None, 1, None, None, None),
        (4, 4, 1, "-1", None, None, -1, 1, 1, 1, None, None, 1, None, None, None),
        (5, 5, 1, None, None, None, None, 1, 1, 1, None, None, 1, None, None, None),
        (6, 6, 1, None, None, None, None, 1, 1, 1, None, None, 1, None, None, None),
    ]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    fp = {r.brand_hist_id: r.fingerprint for r in AN.row_fingerprint(df).collect()}
    assert len({fp[i] for i in (1, 2, 3, 4, 5)}) == 5
    assert fp[5] == fp[6]
    assert all(len(v) == 32 and v == v.lower() for v in fp.values())


def test_fingerprint_equal_exactly_when_state_equal(spark, sf0001):
    hist = _tables(spark, sf0001)[1]
    fp = AN.row_fingerprint(hist)
    by_fp = fp.groupBy("fingerprint").agg(F.count_distinct("ops_brand_id").alias("k"))
    assert by_fp.where("k > 1").count() == 0
    states = hist.select("ops_brand_id", *AN.BRAND.tracked).distinct().count()
    assert fp.select("fingerprint").distinct().count() == states


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in reports.distinct_brands_per_batch_approx(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT dw_batch_id, count(DISTINCT id) FROM brand_changes GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_lifetime_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.p: r.lifetime_seconds for r in reports.version_lifetime_quantiles_approx(spark, sf001).collect()}
    lives = sorted(x[0] for x in duck(sf001).execute(
        "SELECT (epoch_us(to_time) - epoch_us(from_time) + 1) / 1e6 FROM brand_history "
        "WHERE from_time IS NOT NULL AND to_time IS NOT NULL AND to_time <> TIMESTAMP '3000-01-01'").fetchall())
    n = len(lives)
    for p, v in got.items():
        lo = sum(1 for x in lives if x < v)
        hi = sum(1 for x in lives if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
