"""History-load queries: the steps of one batch, the catch-up and rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import batches as B
from dimflow.operators import history as H
from dimflow.operators.rework import compared_histories
from dimflow.sources.tables import read_table
from dimflow.spec import EXTRACT_JOB, HISTORY_JOB


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "brand_changes"),
            read_table(spark, tables_dir, "brand_history"),
            read_table(spark, tables_dir, "audit_log"))


def _batch(spark, audit: DataFrame, batch: int | None) -> list[int]:
    """The given batch, or the next pending one (an empty list when none)."""
    if batch is not None:
        return [int(batch)]
    return [r[0] for r in B.next_pending_batch(audit, EXTRACT_JOB, HISTORY_JOB).collect()]


def pending_batch_ids(audit: DataFrame) -> list[int]:
    """Pending batch ids (bounded by the run log) as a list, ascending."""
    return [r[0] for r in B.pending_batches(audit, EXTRACT_JOB, HISTORY_JOB).collect()]


def conform_changes(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """One raw batch shaped as candidate open versions."""
    raw, _, audit = _tables(spark, tables_dir)
    return H.conform_changes(raw, _batch(spark, audit, batch))


def detect_changes(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """Rows of a batch that are new brands or differ from the open version."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.detect_changes(H.conform_changes(raw, _batch(spark, audit, batch)), hist)


def versions_to_close(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """Open versions of the brands a batch changes."""
    raw, hist, audit = _tables(spark, tables_dir)
    changes = H.detect_changes(H.conform_changes(raw, _batch(spark, audit, batch)), hist)
    return H.versions_to_close(hist, changes)


def bad_change_rows(spark, tables_dir, batches: list[int] | None = None) -> DataFrame:
    """Pending raw rows whose times would break the validity intervals."""
    raw, hist, audit = _tables(spark, tables_dir)
    sel = pending_batch_ids(audit) if batches is None else [int(b) for b in batches]
    return H.bad_change_rows(H.batch_rows(raw, sel), hist)


def chain_versions(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """The re-chained versions one batch writes."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.chain_versions(hist, raw, _batch(spark, audit, batch))


def scd2_apply_batch(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """The whole history after loading one batch."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.scd2_apply_batch(hist, raw, _batch(spark, audit, batch))


def scd2_catch_up(spark, tables_dir) -> DataFrame:
    """The history after every pending batch: the main incremental load."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.scd2_catch_up(hist, raw, pending_batch_ids(audit))


def scd2_apply_batch_sql_mode(spark, tables_dir, batch: int | None = None) -> DataFrame:
    """One batch by the legacy SQL load's rules, defects included."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.scd2_apply_batch_sql_mode(hist, raw, _batch(spark, audit, batch))


def scd2_catch_up_sql_mode(spark, tables_dir) -> DataFrame:
    """Every pending batch in order by the legacy SQL load's rules, computed
    without a loop over batches (irregular brands fall back to one)."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.scd2_catch_up_sql_mode_scan(hist, raw, pending_batch_ids(audit))


def old_script_comparison(spark, tables_dir) -> DataFrame:
    """Brands whose history after the pending batches differs between the legacy SQL load and this one."""
    return compared_histories(scd2_catch_up_sql_mode(spark, tables_dir), scd2_catch_up(spark, tables_dir))


def history_full_rebuild(spark, tables_dir) -> DataFrame:
    """The whole history rebuilt from the raw feed alone."""
    raw = read_table(spark, tables_dir, "brand_changes")
    return H.history_full_rebuild(raw)


def pending_load_summary(spark, tables_dir) -> DataFrame:
    """A dry run of the incremental load: per pending batch, what it would
    deliver, set aside, drop as repeats and add as new versions."""
    raw, hist, audit = _tables(spark, tables_dir)
    return H.load_preview(hist, raw, pending_batch_ids(audit))
