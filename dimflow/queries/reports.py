"""Reports over the history, the current table and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators import analysis as AN
from dimflow.operators import current as C
from dimflow.operators import raw as R
from dimflow.operators.batches import finished_runs
from dimflow.sources.change_files import bad_lines, parse_change_lines
from dimflow.sources.tables import read_table
from dimflow.spec import HISTORY_JOB


def _hist(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "brand_history")


def _raw(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "brand_changes")


def history_as_of(spark, tables_dir, t: str = "2024-05-01 00:00:00") -> DataFrame:
    """Each brand's version valid at ``t``."""
    return AN.history_as_of(_hist(spark, tables_dir), t)


def version_attribute_changes(spark, tables_dir) -> DataFrame:
    """Attribute-level change log: which tracked attributes each version changed."""
    return AN.version_attribute_changes(_hist(spark, tables_dir))


def attribute_change_counts(spark, tables_dir) -> DataFrame:
    """How often each tracked attribute changes between consecutive versions."""
    return AN.attribute_change_counts(_hist(spark, tables_dir))


def deletion_events(spark, tables_dir) -> DataFrame:
    """Soft deletes and restores over time."""
    return AN.deletion_events(_hist(spark, tables_dir))


def version_lifetime_stats(spark, tables_dir) -> DataFrame:
    """Per brand: count, mean and longest lifetime of closed versions."""
    return AN.version_lifetime_stats(_hist(spark, tables_dir))


def version_lifetime_quantiles_approx(spark, tables_dir) -> DataFrame:
    """Approximate median, p90 and p99 of closed-version lifetimes."""
    return AN.version_lifetime_quantiles_approx(_hist(spark, tables_dir))


def history_integrity_violations(spark, tables_dir) -> DataFrame:
    """Brands whose history breaks the Type 2 rules."""
    return AN.history_integrity_violations(_hist(spark, tables_dir))


def surrogate_key_map(spark, tables_dir) -> DataFrame:
    """Source key to surrogate key(s), for loading facts."""
    return AN.surrogate_key_map(_hist(spark, tables_dir))


def surrogate_key_repair(spark, tables_dir) -> DataFrame:
    """The history with split surrogate keys repaired."""
    return AN.surrogate_key_repair(_hist(spark, tables_dir))


def history_compaction(spark, tables_dir) -> DataFrame:
    """The history with consecutive equal-state versions merged."""
    return AN.history_compaction(_hist(spark, tables_dir))


def fingerprint_blind_changes(spark, tables_dir) -> DataFrame:
    """Real changes the legacy NULL stand-ins would have hidden."""
    return AN.fingerprint_blind_changes(_hist(spark, tables_dir))


def open_brands_by_vendor(spark, tables_dir) -> DataFrame:
    """Current brands per admin vendor, and how many are soft-deleted."""
    return AN.open_brands_by_vendor(_hist(spark, tables_dir))


def shared_brand_names(spark, tables_dir) -> DataFrame:
    """Names held by the open versions of several brands."""
    return AN.shared_brand_names(_hist(spark, tables_dir))


def top_changed_brands(spark, tables_dir, k: int = 20) -> DataFrame:
    """The brands with the most versions."""
    return AN.top_changed_brands(_hist(spark, tables_dir), k)


def row_fingerprint(spark, tables_dir) -> DataFrame:
    """A digest of each version's natural key and tracked state."""
    return AN.row_fingerprint(_hist(spark, tables_dir))


def batch_change_summary(spark, tables_dir) -> DataFrame:
    """Per raw batch: rows, distinct captures, brands, repeats of the previous state."""
    return R.batch_change_summary(_raw(spark, tables_dir))


def top_captured_brands(spark, tables_dir, k: int = 10) -> DataFrame:
    """The natural keys holding the most raw rows (skew check before loading)."""
    return R.top_captured_brands(_raw(spark, tables_dir), k)


def duplicate_captures(spark, tables_dir) -> DataFrame:
    """Raw captures delivered more than once."""
    return R.duplicate_captures(_raw(spark, tables_dir))


def name_spelling_variants(spark, tables_dir) -> DataFrame:
    """Names captured in several spellings that normalize alike."""
    return R.name_spelling_variants(_raw(spark, tables_dir))


def distinct_brands_per_batch_approx(spark, tables_dir) -> DataFrame:
    """Approximate distinct brands per raw batch."""
    return R.distinct_brands_per_batch_approx(_raw(spark, tables_dir))


def unloadable_raw_batches(spark, tables_dir) -> DataFrame:
    """Raw batches the incremental load can never pick up."""
    return R.unloadable_raw_batches(_raw(spark, tables_dir),
                                    read_table(spark, tables_dir, "audit_log"))


def surrogate_key_lookup_as_of(spark, tables_dir) -> DataFrame:
    """Raw captures as stand-in facts, given the surrogate key valid at their time."""
    return R.lookup_raw_surrogate_keys(_raw(spark, tables_dir), _hist(spark, tables_dir))


def current_rebuild(spark, tables_dir) -> DataFrame:
    """The current table rebuilt from the open versions."""
    return C.current_rebuild(_hist(spark, tables_dir))


def current_history_reconcile(spark, tables_dir) -> DataFrame:
    """Where the current table and the open versions disagree."""
    return C.current_history_reconcile(read_table(spark, tables_dir, "brand_current"),
                                       _hist(spark, tables_dir))


def dimension_changes_between(spark, tables_dir, t1: str = "2024-05-01 00:00:00", t2: str = "2024-05-15 00:00:00") -> DataFrame:
    """Brands added, removed or changed between two moments, to bring a copy up to date."""
    return AN.dimension_changes_between(_hist(spark, tables_dir), t1, t2)


def history_source_reconcile(spark, tables_dir) -> DataFrame:
    """Captures of loaded batches whose state the history lost or distorted."""
    loaded = finished_runs(read_table(spark, tables_dir, "audit_log"), HISTORY_JOB).select(F.col("id_batch").alias("dw_batch_id"))
    return AN.history_source_reconcile(_raw(spark, tables_dir), _hist(spark, tables_dir), loaded)


def change_file_ingest_quarantine(spark, tables_dir) -> DataFrame:
    """Lines of delivered change files that the ingest rejects, for correction at the source."""
    lines = parse_change_lines(read_table(spark, tables_dir, "change_files"))
    return bad_lines(lines).dropDuplicates(["file_path", "line_no"])
