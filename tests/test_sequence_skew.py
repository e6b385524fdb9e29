"""Sequences cut into segments give the same rows as one plain window per key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimflow.operators import history, sequence
from dimflow.operators.raw import surrogate_key_lookup_as_of
from dimflow.queries import history_load, reports
from dimflow.sources.tables import HISTORY_SCHEMA, RAW_SCHEMA
from dimflow.spec import BRAND
from helpers import spark_rows


@pytest.fixture
def short_segments(monkeypatch):
    monkeypatch.setattr(sequence, "SEGMENT_ROWS", 8)


def test_many_large_keys_equal_plain_windows(spark, short_segments):
    # 1,500 keys of 40 rows, one of 5,000, and rows without a key; order values are uneven.
    rows = (spark.range(65_100).select(
        F.when(F.col("id") < 60_000, F.col("id") % 1500).when(F.col("id") < 65_000, 9999).alias("k"),
        (F.col("id") * F.col("id")).alias("o"),
        F.when(F.col("id") % 3 > 0, F.xxhash64("id") % 1000).alias("x")))
    got = sequence.scan_key_sequence(rows, "k", "o", prev=["x"], nxt=["x"], max_before=["x"], first=["x"])
    w = Window.partitionBy("k").orderBy("o")
    want = rows.select(
        "*", F.lag("o").over(w), F.lag("x").over(w), F.lead("o").over(w), F.lead("x").over(w),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("x").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    assert sequence.sequence_cuts(rows, "k", "o").count() > 1000
    assert spark_rows(got) == spark_rows(want)


def test_as_of_lookup_of_a_large_key(spark, short_segments):
    # One brand with a version per minute, each looked up half a minute in.
    start = F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz")
    history = spark.range(2000).select(
        F.lit(1).cast("long").alias("ops_brand_id"), F.col("id").alias("brand_hist_id"),
        (F.col("id") + 7).alias("brand_id"), start.alias("from_time"),
        (start + F.expr("INTERVAL 59 SECONDS")).alias("to_time"))
    facts = spark.range(2000).select("id", F.lit(1).cast("long").alias("k"),
                                     (start + F.expr("INTERVAL 30 SECONDS")).alias("at"))
    got = surrogate_key_lookup_as_of(facts, history, "k", "at").select("id", "brand_id")
    assert {(r.id, r.brand_id) for r in got.collect()} == {(i, i + 7) for i in range(2000)}


@pytest.mark.parametrize("query", [history_load.scd2_catch_up, history_load.scd2_catch_up_sql_mode,
                                   reports.history_compaction, reports.batch_change_summary])
def test_queries_do_not_depend_on_segments(spark, sf0001, monkeypatch, query):
    whole = spark_rows(query(spark, sf0001))
    monkeypatch.setattr(sequence, "SEGMENT_ROWS", 8)
    assert spark_rows(query(spark, sf0001)) == whole


def test_reports_start_no_job_while_they_are_built(spark, sf0001):
    reports.version_attribute_changes(spark, sf0001)  # reads the files' schema once
    spark.sparkContext.setJobGroup("building", "")
    history = spark.createDataFrame([], "ops_brand_id long, brand_hist_id long, deleted_at timestamp_ntz")
    sequence.scan_key_sequence(history, "ops_brand_id", "brand_hist_id", prev=["deleted_at"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("rest", "")


def test_short_keys_of_a_large_load_are_not_cut(spark, short_segments):
    # 2,000 keys of five rows: many hold a row that could be a cut, but only the long key is cut.
    rows = spark.range(10_000).select((F.col("id") % 2000).alias("k"), F.col("id").alias("o"))
    assert sequence.found_cuts(rows, "k", "o") is False
    long = spark.range(10_000, 10_200).select(F.lit(5000).cast("long").alias("k"), F.col("id").alias("o"))
    assert [r.k for r in sequence.found_cuts(rows.unionByName(long), "k", "o").collect()] == [5000]


def test_tasks_of_a_load_do_not_grow_with_it(spark, sf0001, monkeypatch):
    rows = spark.range(5000).select((F.col("id") % 700).alias("k"))
    assert sequence.spread(rows, 5000, "k") is rows
    whole = spark_rows(history_load.history_full_rebuild(spark, sf0001))
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    assert sequence.spread(rows, 5000, "k").rdd.getNumPartitions() == 50
    plan = history_load.history_full_rebuild(spark, sf0001)
    feed = spark.read.parquet(f"{sf0001}/brand_changes.parquet").count()
    assert f"{-(-feed // 100)}), REPARTITION_BY_NUM" in plan._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(plan) == whole


def test_one_long_brand_is_spread_over_tasks(spark, short_segments, monkeypatch):
    # 2,000 captures of one brand, a second apart; made up for the test.
    when = F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")
    known = {"dw_id": F.col("id"), "id": F.lit(1), "name": F.concat(F.lit("n"), "id"), "dw_batch_id": F.lit(1), "created_at": when, "updated_at": when}
    rows = spark.range(2000).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    whole = spark_rows(history.history_full_rebuild(rows))
    assert len(whole) == 2000
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    judged = history._judged(spark.createDataFrame([], HISTORY_SCHEMA), rows, BRAND, sequence.found_cuts(rows, "id", "dw_id"))
    assert judged.select(F.spark_partition_id()).distinct().count() == 20
    assert spark_rows(history.history_full_rebuild(rows)) == whole
