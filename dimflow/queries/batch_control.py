"""Run-log queries: watermarks, pending batches, windows, run timings, audit marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import ts_literal
from dimflow.operators import audit as A
from dimflow.operators import batches as B
from dimflow.sources.tables import read_table
from dimflow.spec import CURRENT_JOB, EXTRACT_JOB, HISTORY_JOB

# Fixed clock values used when no time is passed, so results are repeatable.
DEFAULT_START = "2024-07-01 00:00:00"
DEFAULT_END = "2024-07-01 00:05:00"


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audit_log")


def batch_watermark(spark, tables_dir, job: str = HISTORY_JOB) -> DataFrame:
    """Highest batch ``job`` finished, or -1: where its next load starts."""
    return B.batch_watermark(_audit(spark, tables_dir), job)


def job_watermarks(spark, tables_dir) -> DataFrame:
    """Watermark, finished batches and attempts of every job in the log."""
    return B.job_watermarks(_audit(spark, tables_dir))


def pending_batches(spark, tables_dir, upstream: str = EXTRACT_JOB, job: str = HISTORY_JOB) -> DataFrame:
    """Finished upstream batches above the job's watermark, in load order."""
    return B.pending_batches(_audit(spark, tables_dir), upstream, job)


def next_pending_batch(spark, tables_dir, upstream: str = EXTRACT_JOB, job: str = HISTORY_JOB) -> DataFrame:
    """The lowest pending batch, which a one-batch history load takes next."""
    return B.next_pending_batch(_audit(spark, tables_dir), upstream, job)


def refresh_window(spark, tables_dir, job: str = CURRENT_JOB, upstream: str = HISTORY_JOB) -> DataFrame:
    """The current refresh's window: its own watermark and the newest history batch."""
    return B.refresh_window(_audit(spark, tables_dir), job, upstream)


def prior_upstream_batch(spark, tables_dir, job: str = CURRENT_JOB, upstream: str = HISTORY_JOB) -> DataFrame:
    """The legacy staging job's batch pair: watermark and newest history batch below it."""
    return B.prior_upstream_batch(_audit(spark, tables_dir), job, upstream)


def late_finished_batches(spark, tables_dir) -> DataFrame:
    """Extract batches finished below the history watermark and never loaded."""
    return B.late_finished_batches(_audit(spark, tables_dir), EXTRACT_JOB, HISTORY_JOB)


def unfinished_attempts(spark, tables_dir) -> DataFrame:
    """Started attempts that never finished, and whether a retry finished the batch."""
    return B.unfinished_attempts(_audit(spark, tables_dir))


def run_durations(spark, tables_dir) -> DataFrame:
    """Duration of every finished run."""
    return B.run_durations(_audit(spark, tables_dir))


def run_duration_summary(spark, tables_dir) -> DataFrame:
    """Fastest, median and slowest finished run per job."""
    return B.run_duration_summary(_audit(spark, tables_dir))


def batch_latency(spark, tables_dir) -> DataFrame:
    """Seconds from a batch's extract end to its history load end."""
    return B.batch_latency(_audit(spark, tables_dir), EXTRACT_JOB, HISTORY_JOB)


def audit_start(spark, tables_dir, job: str = HISTORY_JOB, batch: int | None = None,
                start: str = DEFAULT_START) -> DataFrame:
    """The log with a ``start`` row for ``job`` at ``batch`` (default: the next
    pending batch; nothing is added when none is pending)."""
    audit = _audit(spark, tables_dir)
    if batch is None:
        runs = B.next_pending_batch(audit, EXTRACT_JOB, job).select(
            F.lit(job).alias("transname"), F.col("dw_batch_id").alias("id_batch"),
            ts_literal(start).alias("startdate"))
    else:
        runs = A.run_rows(spark, [(job, batch, start)])
    return A.audit_start(audit, runs)


def audit_complete(spark, tables_dir, job: str = HISTORY_JOB, batch: int | None = None,
                   start: str | None = None) -> DataFrame:
    """The log with the run's ``start`` rows marked finished (default run: the
    job's ``start`` row with the latest start time)."""
    audit = _audit(spark, tables_dir)
    if batch is None or start is None:
        runs = A.latest_run(audit, job, "start")
    else:
        runs = A.run_rows(spark, [(job, batch, start)])
    return A.audit_complete(audit, runs)


def audit_stamp_end(spark, tables_dir, job: str = HISTORY_JOB, batch: int | None = None,
                    start: str | None = None, end: str = DEFAULT_END) -> DataFrame:
    """The log with the end time set on a finished run (default run: the job's
    ``end`` row with the latest start time)."""
    audit = _audit(spark, tables_dir)
    if batch is None or start is None:
        runs = A.latest_run(audit, job, "end")
    else:
        runs = A.run_rows(spark, [(job, batch, start)])
    return A.audit_stamp_end(audit, runs, ts_literal(end))
