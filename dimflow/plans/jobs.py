"""The incremental jobs: history load, current refresh, the whole load, ingest.

Each job follows the run-log protocol of :mod:`dimflow.plans.warehouse`:
log ``start`` rows before writing, write the run's output to a new folder,
then commit the ``end`` marks (the data becomes visible with them), then
stamp the end time. A crash at any point leaves the previous state live, and
a rerun picks up the same pending batches under a new start time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.columns import ts_literal
from dimflow.operators import audit as A
from dimflow.operators import batches as B
from dimflow.operators import current as C
from dimflow.operators import history as H
from dimflow.operators import rework as R
from dimflow.operators.analysis import surrogate_key_repair
from dimflow.operators.sequence import load_segment_rows
from dimflow.operators.tables import delete_matching, update_where
from dimflow.plans.runtime import stored
from dimflow.plans.warehouse import Warehouse
from dimflow.sources import change_files as CF
from dimflow.sources.tables import CURRENT_SCHEMA, HISTORY_SCHEMA
from dimflow.spec import BRAND, DimensionSpec


def _now() -> str:
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


class StopAfter(Exception):
    """Raised by the ``stop_after`` hook to simulate a crash between steps."""


def _step(stop_after: str | None, name: str) -> None:
    if stop_after == name:
        raise StopAfter(name)


def _stamp_left_open(wh: Warehouse, job: str, when: str) -> None:
    """Give an end time to runs that finished but stopped before theirs was written."""
    audit = wh.audit()
    left = (F.col("transname") == job) & (F.col("status") == "end") & F.col("enddate").isNull()
    if not audit.where(left).isEmpty():
        wh.commit_audit(audit.withColumn("enddate", F.when(left, ts_literal(when)).otherwise(F.col("enddate"))))


def run_history_job(wh: Warehouse, start: str | None = None, end: str | None = None,
                    stop_after: str | None = None) -> DataFrame:
    """Load every pending batch into the history; returns the history after it.

    All pending batches go through one pass and one write; each batch gets
    its own ``start`` row, ``end`` mark and end time. Bad rows are
    quarantined with their reason inside the run's folder (``kind=bad``).
    """
    spark, spec = wh.spark, wh.spec
    _stamp_left_open(wh, spec.history_job, end or _now())
    audit = wh.audit()
    pending = [r[0] for r in B.pending_batches(audit, spec.extract_job, spec.history_job).collect()]
    if not pending:
        return wh.history()
    start = start or _now()
    runs = A.run_rows(spark, [(spec.history_job, b, start) for b in pending])
    wh.commit_audit(A.audit_start(audit, runs))
    _step(stop_after, "start")

    wh.write_history_run(H.load_rows(wh.history(), wh.raw(), pending, spec), max(pending), start)
    _step(stop_after, "write")

    wh.commit_audit(A.audit_complete(wh.audit(), runs))
    _step(stop_after, "complete")
    wh.commit_audit(A.audit_stamp_end(wh.audit(), runs, ts_literal(end or _now())))
    return wh.history()


def run_history_by_batch(wh: Warehouse, start: str | None = None, end: str | None = None, stop_after: tuple[str, int] | None = None,
                         judge_together: bool = False) -> DataFrame:
    """Load the pending batches one by one, each with a commit of its own; returns the history after them.

    A batch's versions become visible with its ``end`` mark, so a rerun after a
    stop goes on behind the last batch that has one. Bad captures are judged per batch, against
    the history that the batch before left; with ``judge_together`` over all
    batches that are pending when the run begins. ``stop_after`` names a step and a batch.

    What each batch stores is computed and written for all of them in one pass,
    into a folder per batch that counts once the batch is committed. Exceptions are
    brands where that depends on the batches before: captures that do not arrive
    in version-id order or, if judged per batch, with a time that is not later
    than all before. These few brands are loaded batch by batch.
    """
    spec = wh.spec
    _stamp_left_open(wh, spec.history_job, end or _now())
    pending = [r[0] for r in B.pending_batches(wh.audit(), spec.extract_job, spec.history_job).collect()]
    if not pending:
        return wh.history()
    start = start or _now()
    runs = [(spec.history_job, batch, start) for batch in pending]
    wh.commit_audit(A.audit_start(wh.audit(), A.run_rows(wh.spark, runs)))

    key, raw_key = spec.natural_key, spec.raw_key
    rows = H.batch_rows(wh.raw(), pending, spec)
    opens = stored(H.split_open_versions(wh.history(), rows.select(raw_key), spec)[0], "open-versions")
    apart = H.irregular_brands(rows, opens, spec)
    if not judge_together:
        bad = H.bad_change_rows(rows, opens, spec).where("reason = 'not_later'")
        apart = apart.unionByName(bad.select(F.col(raw_key).alias(key))).distinct()
    apart = stored(apart, "brands-apart")
    own_changes = None
    if not apart.isEmpty():
        raw_apart = apart.withColumnRenamed(key, raw_key)
        feeds = stored(rows.join(raw_apart, raw_key, "left_semi").select(*spec.raw_columns), "captures-apart", spec.raw_batch)
        own_changes = _changes_by_batch(wh, feeds, opens.join(apart, key, "left_semi").select(*spec.history_columns), judge_together)
        rows = rows.join(raw_apart, raw_key, "left_anti").select(*spec.raw_columns)
        opens = opens.join(apart, key, "left_anti").select(*spec.history_columns)
    folders = wh.write_history_runs(H.load_rows_by_batch(opens, rows, pending, spec), pending, start)

    finished = None
    for run in runs:
        batch = run[1]

        def step(name: str) -> None:
            _step(None if stop_after is None or stop_after[1] != batch else stop_after[0], name)

        step("start")
        changes = own_changes(batch) if own_changes else None
        if changes is not None:
            wh.add_to_history_run(changes, folders[batch])
        step("write")
        log = wh.audit() if finished is None else A.mark_run(wh.audit(), finished, "end", {"enddate": ts_literal(end or _now())})
        wh.commit_audit(A.mark_run(log, run, "start", {"status": F.lit("end"), "errors": F.lit(0).cast("long")}))
        step("complete")
        finished = run
    wh.commit_audit(A.mark_run(wh.audit(), finished, "end", {"enddate": ts_literal(end or _now())}))
    return wh.history()


def _changes_by_batch(wh: Warehouse, feeds: DataFrame, before: DataFrame, judge_together: bool) -> Callable[[int], DataFrame | None]:
    """A function that gives what each batch stores for the brands of ``feeds``; call it for one batch after the other.

    ``before`` has the brands' open versions. The result is None for a batch without captures of them.
    """
    spec = wh.spec
    key, raw_key = spec.natural_key, spec.raw_key
    before = stored(before, "open-apart")
    bad = stored(H.bad_change_rows(feeds, before, spec), "bad-captures") if judge_together else None
    looped = {r[0] for r in feeds.select(spec.raw_batch).distinct().collect()}
    # Few batches, if any, hold so many captures of one brand that its rows have to be spread.
    many = feeds.groupBy(spec.raw_batch, raw_key).count().where(F.col("count") > load_segment_rows())
    spread = {r[0] for r in many.select(spec.raw_batch).distinct().collect()}

    def changes(batch: int) -> DataFrame | None:
        nonlocal before
        if batch not in looped:
            return None
        feed, cuts = feeds.where(F.col(spec.raw_batch) == batch), None if batch in spread else False
        if bad is None:
            own = H.load_rows(before, feed, [batch], spec, cuts=cuts)
        else:
            found = bad.where(F.col(spec.raw_batch) == batch).select(spec.raw_version, "reason")
            own = H.load_rows(before, feed.join(found, spec.raw_version, "left_anti").select(*spec.raw_columns), [batch], spec, False, cuts)
            aside = H.conform(H.captures_of(feed, None, spec), spec).join(
                found.withColumnRenamed(spec.raw_version, spec.version_id), spec.version_id)
            own = own.unionByName(aside.withColumn("_old", F.lit(False)))
        own = stored(own, "changes-apart")
        chained = own.where("reason is null").select(*spec.history_columns)
        before = stored(before.join(chained.select(key), key, "left_anti").select(*spec.history_columns)
                        .unionByName(H.open_versions(chained, spec)), "open-apart")
        return own

    return changes


def run_late_backfill(wh: Warehouse, start: str | None = None, end: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Load the batches that finished too late for the incremental load; returns the history after it.

    Their captures take their places in the middle of the chains. The current
    table is refreshed for brands whose open version changes; both tables
    become visible with one commit. Afterwards the batches count as loaded, so a
    rerun changes nothing.
    """
    spec = wh.spec
    for job in (spec.history_job, spec.current_job):
        _stamp_left_open(wh, job, end or _now())
    late = [r[0] for r in B.late_finished_batches(wh.audit(), spec.extract_job, spec.history_job).select("dw_batch_id").collect()]
    before = wh.history()
    if not late:
        return before
    start = start or _now()
    runs = [(spec.history_job, b, start) for b in late]
    wh.commit_audit(A.audit_start(wh.audit(), A.run_rows(wh.spark, runs)))
    _step(stop_after, "start")
    captures = stored(R.late_captures(before, wh.raw(), late, spec), "late-captures")
    written = wh.run_rows([wh.write_history_run(R.backfill_rows(before, captures, spec), max(late), start)])
    _step(stop_after, "write")
    opened = written.where(F.col("kind").isin("new", "replaced") & spec.is_open())
    known = H.open_versions(before, spec).join(opened.select(spec.version_id), spec.version_id, "left_semi")
    opened = opened.join(known.select(spec.version_id), spec.version_id, "left_anti")
    if not opened.isEmpty():
        own = (spec.current_job, max(late), start)
        runs.append(own)
        wh.commit_audit(A.audit_start(wh.audit(), A.run_rows(wh.spark, [own])))
        wh.write_current_run(C.scd1_refresh(wh.current(), opened, B.NO_BATCH - 1, spec), max(late), start)
        _step(stop_after, "current")
    done = A.run_rows(wh.spark, runs)
    wh.commit_audit(A.audit_complete(wh.audit(), done))
    _step(stop_after, "complete")
    wh.commit_audit(A.audit_stamp_end(wh.audit(), done, ts_literal(end or _now())))
    return wh.history()


def run_rollback(wh: Warehouse, last: int, start: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Take all batches above ``last`` out of history and current table; returns the history after it.

    Their history and current runs count as not finished, so the next load
    repeats them. Tables and log change with one commit, and a stop before it
    changes nothing. Without such batches nothing happens.
    """
    spec, audit = wh.spec, wh.audit()
    later = F.col("transname").isin(spec.history_job, spec.current_job) & (F.col("status") == "end") & (F.col("id_batch") > last)
    removed = F.col(spec.batch) > last
    before, current = wh.history(), wh.current()
    if audit.where(later).isEmpty() and before.where(removed).isEmpty() and current.where(removed).isEmpty():
        return before
    start = start or _now()
    history = wh.write_whole_history(R.rolled_back_history(before, last, spec), last, start)
    _step(stop_after, "history")
    wh.write_current_run(R.rolled_back_current(current, history, last, spec), last, start)
    _step(stop_after, "current")
    log = update_where(audit, later, {"status": F.lit("start"), "errors": F.lit(None).cast("long"), "enddate": F.lit(None).cast("timestamp_ntz")})
    own = A.run_rows(wh.spark, [(spec.rollback_job, last, start)])
    wh.commit_audit(A.audit_stamp_end(A.audit_complete(A.audit_start(log, own), own), own, ts_literal(start)))
    return wh.history()


def merge_split_brands(history: DataFrame, current: DataFrame, target: str, spec: DimensionSpec = BRAND) -> DataFrame:
    """Give every brand one surrogate key in both tables; returns the merged current table.

    Writes ``history``, ``current`` and ``replaced_keys`` below ``target``, a new folder.
    """
    surrogate_key_repair(history, spec).write.parquet(f"{target}/history")
    R.replaced_keys(current, history, spec).write.parquet(f"{target}/replaced_keys")
    R.merged_current(current, history, spec).write.parquet(f"{target}/current")
    return history.sparkSession.read.schema(CURRENT_SCHEMA).parquet(f"{target}/current")


def repair_history(legacy: DataFrame, target: str, spec: DimensionSpec = BRAND) -> DataFrame:
    """Chain a damaged history anew and write it, the current table it gives and its bad rows below ``target``.

    ``target`` is a new folder; returns the repaired history.
    """
    rows = R.rechained_history(legacy, spec).withColumn("kind", F.when(F.col("reason").isNull(), "history").otherwise("bad"))
    rows.write.partitionBy("kind").parquet(f"{target}/versions")
    schema = T.StructType([*HISTORY_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in ("reason", "kind"))])
    written = legacy.sparkSession.read.schema(schema).parquet(f"{target}/versions")
    history = written.where("kind = 'history'").select(*spec.history_columns)
    C.current_rebuild(history, spec).write.parquet(f"{target}/current")
    return history


def run_current_job(wh: Warehouse, start: str | None = None, end: str | None = None,
                    stop_after: str | None = None) -> DataFrame:
    """Refresh the current table for the window (own watermark, history's);
    returns the current table after it. Without a window nothing happens."""
    spark, spec = wh.spark, wh.spec
    _stamp_left_open(wh, spec.current_job, end or _now())
    audit = wh.audit()
    win = B.refresh_window(audit, spec.current_job, spec.history_job).collect()
    if not win:
        return wh.current()
    lo, hi = int(win[0]["dw_batch_id"]), int(win[0]["max_hist_batch_id"])
    start = start or _now()
    runs = A.run_rows(spark, [(spec.current_job, hi, start)])
    wh.commit_audit(A.audit_start(audit, runs))
    _step(stop_after, "start")
    refreshed = C.scd1_refresh(wh.current(), wh.history(), lo, spec)
    wh.write_current_run(refreshed, hi, start)
    _step(stop_after, "write")
    wh.commit_audit(A.audit_complete(wh.audit(), runs))
    _step(stop_after, "complete")
    wh.commit_audit(A.audit_stamp_end(wh.audit(), runs, ts_literal(end or _now())))
    return wh.current()


def run_dimension_load(wh: Warehouse, start: str | None = None, end: str | None = None,
                       stop_after: str | None = None) -> DataFrame:
    """The whole job: history first, then the current table; returns the current table."""
    run_history_job(wh, start, end, stop_after)
    return run_current_job(wh, start, end, None if stop_after is None else stop_after)


def run_legacy_staging(wh: Warehouse, table_name: str = "brand_current",
                       table_path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The old staging job: find the next pending batch and the legacy batch
    pair, rebuild current rows the legacy way and save them as a catalog table."""
    spec = wh.spec
    audit = wh.audit()
    B.next_pending_batch(audit, spec.extract_job, spec.history_job).collect()
    pair = B.prior_upstream_batch(audit, spec.current_job, spec.history_job).first()
    rows = C.revised_rows_with_delta(wh.current(), wh.history(), int(pair["dw_batch_id"]), spec)
    writer = rows.write.mode(mode)
    if table_path:
        writer = writer.option("path", table_path)
    writer.saveAsTable(table_name)
    return wh.spark.table(table_name)


def ingest_delivery(wh: Warehouse, lines: DataFrame, start: str | None = None, end: str | None = None,
                    stop_after: str | None = None) -> None:
    """Take delivered change files into the raw feed and log the extract of their batches as finished.

    Only captures whose version id the feed lacks are added; of different ones
    with one id, that on the first line of the first file. Bad lines go to the
    quarantine. Nothing is added twice after a stop or when files come again.
    """
    spec = wh.spec
    _stamp_left_open(wh, spec.extract_job, end or _now())
    parsed = CF.parse_change_lines(lines)
    _quarantine_lines(wh, parsed)
    good = parsed.where("_good")
    delivered = {r[0] for r in good.select(spec.raw_batch).distinct().collect()}
    finished = {r[0] for r in B.finished_runs(wh.audit(), spec.extract_job).select("id_batch").distinct().collect()}
    start = start or _now()
    runs = A.run_rows(wh.spark, [(spec.extract_job, b, start) for b in sorted(delivered - finished)])
    if delivered - finished:
        wh.commit_audit(A.audit_start(wh.audit(), runs))
    _step(stop_after, "extract start")
    first = F.min_by(F.struct(*spec.raw_columns), F.struct("file_path", "line_no"))
    captures = stored(good.groupBy(F.col(spec.raw_version).alias("_id")).agg(first.alias("row")).select("row.*"), "delivered")
    known = wh.raw().select(spec.raw_version).join(captures.select(spec.raw_version), spec.raw_version, "left_semi")
    new = stored(delete_matching(captures, known, [spec.raw_version]).select(*spec.raw_columns), "new-captures")
    if not new.isEmpty():
        wh.append_raw(new)
    _step(stop_after, "extract write")
    if delivered - finished:
        wh.commit_audit(A.audit_complete(wh.audit(), runs))
        _step(stop_after, "extract complete")
        wh.commit_audit(A.audit_stamp_end(wh.audit(), runs, ts_literal(end or _now())))


def run_nightly(wh: Warehouse, lines: DataFrame, start: str | None = None, end: str | None = None,
                stop_after: str | None = None) -> DataFrame:
    """The whole nightly run: delivered files into the raw feed, then history and current table; returns the latter.

    Every part takes up what an earlier run left unfinished, so after a stop the run is simply repeated.
    """
    ingest_delivery(wh, lines, start, end, stop_after)
    return run_dimension_load(wh, start, end, stop_after)


def _quarantine_lines(wh: Warehouse, parsed: DataFrame) -> None:
    """Add bad lines that the quarantine lacks."""
    bad = CF.bad_lines(parsed).dropDuplicates(["file_path", "line_no"])
    known = wh.quarantine("change_files")
    if known is not None:
        bad = bad.join(known.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    wh.append_quarantine("change_files", bad.select("file_path", "line_no", "line"))


def ingest_change_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Validate delivered lines; append new good rows to the raw feed
    (partitioned by batch) and new bad lines to the quarantine.

    Both appends skip rows already present, so a rerun or a replayed stream
    batch adds nothing twice.
    """
    parsed = CF.parse_change_lines(lines)
    good = CF.good_rows(parsed)
    batches = [r[0] for r in good.select(wh.spec.raw_batch).distinct().collect()]
    if batches:
        have = wh.ingested().where(F.col(wh.spec.raw_batch).isin(batches))
        row = F.struct(*[F.col(c) for c in wh.spec.raw_columns])
        new = (good.withColumn("_row", row)
               .join(have.select(row.alias("_have")), F.col("_row").eqNullSafe(F.col("_have")),
                     "left_anti")
               .drop("_row"))
        wh.append_raw(new)
    _quarantine_lines(wh, parsed)
