"""Batch control from the run log: watermarks, pending batches, windows.

A job's *watermark* is the highest batch it finished (a row with its exact
name and status exactly ``end``), or -1. Everything here reads the run log,
which is small and grows by a few rows per run, and stays lazy: the results
are one-row or few-row frames that later joins broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.columns import micros_between

NO_BATCH = -1


def finished_runs(audit: DataFrame, job: str) -> DataFrame:
    """Rows that record a finished run of ``job`` (exact name and status)."""
    return audit.where((F.col("transname") == F.lit(job)) & (F.col("status") == F.lit("end")))


def _mark(audit: DataFrame, job: str) -> DataFrame:
    """One row with column ``mark``: the job's watermark or -1."""
    return finished_runs(audit, job).agg(
        F.coalesce(F.max("id_batch"), F.lit(NO_BATCH)).cast("int").alias("mark"))


def batch_watermark(audit: DataFrame, job: str) -> DataFrame:
    """Exactly one row ``(transname, watermark)``."""
    return _mark(audit, job).select(F.lit(job).alias("transname"),
                                    F.col("mark").alias("watermark"))


def pending_batches(audit: DataFrame, upstream: str, job: str) -> DataFrame:
    """Distinct batches ``upstream`` finished above ``job``'s watermark, ascending.

    Columns ``dw_batch_id`` and ``transname_target`` (= ``job``).
    """
    done = finished_runs(audit, upstream).select(F.col("id_batch").alias("dw_batch_id")).distinct()
    mark = _mark(audit, job)
    return (done.join(F.broadcast(mark), F.col("dw_batch_id") > F.col("mark"), "inner")
            .select("dw_batch_id", F.lit(job).alias("transname_target"))
            .orderBy("dw_batch_id"))


def next_pending_batch(audit: DataFrame, upstream: str, job: str) -> DataFrame:
    """The lowest pending batch: one row, or no row when nothing is pending."""
    return pending_batches(audit, upstream, job).limit(1)


def refresh_window(audit: DataFrame, job: str, upstream: str) -> DataFrame:
    """``(dw_batch_id=lo, max_hist_batch_id=hi, transname_target=job)`` when lo < hi.

    ``lo`` is the job's watermark (-1 if none), ``hi`` the newest batch the
    upstream job finished. Both come from one scan of the log.
    """
    is_end = F.col("status") == F.lit("end")
    agg = audit.agg(
        F.coalesce(F.max(F.when(is_end & (F.col("transname") == F.lit(job)), F.col("id_batch"))),
                   F.lit(NO_BATCH)).cast("int").alias("dw_batch_id"),
        F.max(F.when(is_end & (F.col("transname") == F.lit(upstream)), F.col("id_batch")))
        .cast("int").alias("max_hist_batch_id"),
    )
    return (agg.where(F.col("max_hist_batch_id").isNotNull()
                      & (F.col("dw_batch_id") < F.col("max_hist_batch_id")))
            .select("dw_batch_id", "max_hist_batch_id", F.lit(job).alias("transname_target")))


def prior_upstream_batch(audit: DataFrame, job: str, upstream: str) -> DataFrame:
    """The job's watermark and the newest upstream batch strictly below it.

    Always one row; ``prior_hist_batch_id`` is NULL when there is none.
    """
    lo = _mark(audit, job)
    up = finished_runs(audit, upstream).select(F.col("id_batch").alias("b"))
    return (lo.join(up, F.col("b") < F.col("mark"), "left")
            .groupBy("mark").agg(F.max("b").cast("int").alias("prior_hist_batch_id"))
            .select(F.col("mark").alias("dw_batch_id"), "prior_hist_batch_id"))


def job_watermarks(audit: DataFrame) -> DataFrame:
    """Per job name: watermark, finished batches and attempts."""
    is_end = F.col("status") == F.lit("end")
    return audit.groupBy("transname").agg(
        F.coalesce(F.max(F.when(is_end, F.col("id_batch"))), F.lit(NO_BATCH)).cast("int")
        .alias("watermark"),
        F.count_distinct(F.when(is_end, F.col("id_batch"))).alias("finished_batches"),
        F.count_distinct(F.col("id_batch"), F.col("startdate")).alias("attempts"),
    )


def late_finished_batches(audit: DataFrame, upstream: str, job: str) -> DataFrame:
    """Batches ``upstream`` finished below ``job``'s watermark that ``job`` never finished."""
    mark = _mark(audit, job)
    done = (finished_runs(audit, upstream).groupBy("id_batch")
            .agg(F.max("enddate").alias("extract_end")))
    loaded = finished_runs(audit, job).select("id_batch").distinct()
    return (done.join(F.broadcast(mark), F.col("id_batch") < F.col("mark"))
            .join(loaded, "id_batch", "left_anti")
            .select(F.col("id_batch").alias("dw_batch_id"), "extract_end"))


def unfinished_attempts(audit: DataFrame) -> DataFrame:
    """Attempts with a ``start`` row and no ``end`` row, and whether a retry finished the batch."""
    attempts = audit.groupBy("transname", "id_batch", "startdate").agg(
        F.max((F.col("status") == F.lit("start")).cast("int")).alias("_started"),
        F.max((F.col("status") == F.lit("end")).cast("int")).alias("_ended"),
    )
    retried = (audit.where(F.col("status") == F.lit("end"))
               .select("transname", "id_batch").distinct()
               .withColumn("retried", F.lit(True)))
    return (attempts.where((F.col("_started") == 1) & (F.col("_ended") == 0))
            .join(retried, ["transname", "id_batch"], "left")
            .select("transname", "id_batch", "startdate",
                    F.coalesce(F.col("retried"), F.lit(False)).alias("retried")))


def run_durations(audit: DataFrame) -> DataFrame:
    """Every finished attempt with its largest end time and its duration in seconds."""
    return (audit.where((F.col("status") == F.lit("end")) & F.col("enddate").isNotNull())
            .groupBy("transname", "id_batch", "startdate")
            .agg(F.max("enddate").alias("enddate"))
            .select("transname", "id_batch", "startdate", "enddate",
                    (micros_between("startdate", "enddate") / F.lit(1_000_000.0))
                    .alias("duration_seconds")))


def run_duration_summary(audit: DataFrame) -> DataFrame:
    """Fastest, median and slowest finished run per job."""
    return run_durations(audit).groupBy("transname").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("duration_seconds").alias("min_seconds"),
        F.percentile(F.col("duration_seconds"), F.lit(0.5)).alias("median_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def batch_latency(audit: DataFrame, upstream: str, job: str) -> DataFrame:
    """Seconds from the end of a batch's extract to the end of its history load."""
    fin = audit.where((F.col("status") == F.lit("end")) & F.col("enddate").isNotNull())
    ext = (fin.where(F.col("transname") == F.lit(upstream)).groupBy("id_batch")
           .agg(F.max("enddate").alias("extract_end")))
    hist = (fin.where(F.col("transname") == F.lit(job)).groupBy("id_batch")
            .agg(F.min("enddate").alias("history_end")))
    return (ext.join(hist, "id_batch")
            .select(F.col("id_batch").alias("dw_batch_id"), "extract_end", "history_end",
                    (micros_between("extract_end", "history_end") / F.lit(1_000_000.0))
                    .alias("latency_seconds")))
