"""Writing the run log: start, completion and end-time marks.

A run is named by ``(transname, id_batch, startdate)``. ``runs`` frames carry
those three columns (``audit_stamp_end`` also reads ``enddate``). Each
function returns the whole new log; matching is exact, so earlier failed
attempts of the same batch keep their ``start`` status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.tables import append_rows, update_where

RUN_KEY = ["transname", "id_batch", "startdate"]


def run_rows(spark, runs: list[tuple[str, int, str]]) -> DataFrame:
    """A small ``runs`` frame from ``(job, batch, 'yyyy-MM-dd HH:mm:ss[.ffffff]')`` tuples."""
    rows = [F.struct(F.lit(job).alias("transname"), F.lit(int(batch)).alias("id_batch"),
                     F.lit(start).cast("timestamp_ntz").alias("startdate")) for job, batch, start in runs]
    return spark.range(1).select(F.inline(F.array(*rows))) if rows else spark.createDataFrame(
        [], "transname string, id_batch int, startdate timestamp_ntz")


def audit_start(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Append one ``start`` row per run; all other columns stay NULL."""
    rows = runs.select(
        F.col("id_batch").cast("int").alias("id_batch"),
        F.col("transname").cast("string").alias("transname"),
        F.lit("start").alias("status"),
        F.col("startdate").cast("timestamp_ntz").alias("startdate"),
    )
    types = dict(audit.dtypes)
    filled = rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in audit.columns
    ])
    return append_rows(audit, filled)


def _matched(audit: DataFrame, runs: DataFrame, status: str, extra: list[str] = ()) -> DataFrame:
    keyed = runs.select(*RUN_KEY, *extra).dropDuplicates(RUN_KEY).withColumn("_hit", F.lit(True))
    return audit.join(keyed, RUN_KEY, "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("status") == F.lit(status)))


def audit_complete(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Set ``status='end'`` and ``errors=0`` on the ``start`` rows of these runs."""
    m = _matched(audit, runs, "start")
    out = update_where(m, F.col("_hit"), {"status": F.lit("end"),
                                          "errors": F.lit(0).cast("bigint")})
    return out.select(*audit.columns)


def audit_stamp_end(audit: DataFrame, runs: DataFrame, at: Column | None = None) -> DataFrame:
    """Set ``enddate`` on the finished rows of these runs.

    The time is ``runs.enddate`` when present, else ``at``, else the clock.
    """
    has_end = "enddate" in runs.columns
    m = _matched(audit, runs.withColumnRenamed("enddate", "_at") if has_end else runs, "end",
                 ["_at"] if has_end else [])
    stamp = at if at is not None else F.localtimestamp()
    if has_end:
        stamp = F.coalesce(F.col("_at"), stamp)
    out = update_where(m, F.col("_hit"), {"enddate": stamp.cast("timestamp_ntz")})
    return out.select(*audit.columns)


def mark_run(audit: DataFrame, run: tuple[str, int, str], status: str, values: dict[str, Column]) -> DataFrame:
    """The log with ``values`` set on the rows of one ``(job, batch, start)`` that have the given status."""
    job, batch, start = run
    hit = ((F.col("transname") == job) & (F.col("id_batch") == batch) & (F.col("status") == status)
           & (F.col("startdate") == F.lit(start).cast("timestamp_ntz")))
    return update_where(audit, hit, values)


def latest_run(audit: DataFrame, job: str, status: str) -> DataFrame:
    """The run of ``job`` whose row with ``status`` has the largest start time (0 or 1 row)."""
    return (audit.where((F.col("transname") == F.lit(job)) & (F.col("status") == F.lit(status)))
            .orderBy(F.col("startdate").desc(), F.col("id_batch").desc())
            .limit(1).select(*RUN_KEY))
