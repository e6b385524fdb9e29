"""Reports over the Type 2 history: change logs, lifetimes, integrity, keys.

Questions about consecutive versions use the skew-safe per-brand sequence;
the rest are partial aggregations that shuffle one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import differs, lifetime_seconds, same_state, state_fingerprint, ts_literal
from dimflow.operators.history import captures_of, conform
from dimflow.operators.sequence import scan_key_sequence, sequence_cuts, with_segments
from dimflow.spec import BRAND, DimensionSpec

# NULL stand-ins of the legacy change test, per tracked attribute.
LEGACY_NULL_STANDINS = {
    "brand_name": "'-1'",
    "ups_account_number": "'0'",
    "deleted_at": "TIMESTAMP_NTZ'1000-01-01 00:00:00'",
    "short_code": "-1",
    "round_msrp": "-1",
    "show_brand_code": "-1",
    "ops_admin_vendor_id": "-1",
    "archived_at": "TIMESTAMP_NTZ'1000-01-01 00:00:00'",
}


def with_predecessor(history: DataFrame, cols, spec: DimensionSpec = BRAND) -> DataFrame:
    """History rows with ``prev_<c>`` from the brand's next smaller version id."""
    return scan_key_sequence(history, spec.natural_key, spec.version_id, prev=list(cols))


def history_as_of(history: DataFrame, t: str, spec: DimensionSpec = BRAND) -> DataFrame:
    """Versions valid at ``t`` (both ends inclusive; NULL bounds never qualify)."""
    at = ts_literal(t)
    return history.where((F.col(spec.valid_from) <= at) & (at <= F.col(spec.valid_to)))


def version_attribute_changes(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Per version with a predecessor: the tracked attributes it changed."""
    p = with_predecessor(history, spec.tracked, spec)
    names = F.array(*[F.when(differs(F.col(c), F.col(f"prev_{c}")), F.lit(c)) for c in spec.tracked])
    return (p.where(F.col(f"prev_{spec.version_id}").isNotNull())
            .select(spec.version_id, spec.natural_key,
                    F.col(f"prev_{spec.version_id}").alias("previous_hist_id"),
                    F.array_compact(names).alias("changed")))


def attribute_change_counts(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Eight rows: how many versions changed each tracked attribute."""
    p = with_predecessor(history, spec.tracked, spec).where(
        F.col(f"prev_{spec.version_id}").isNotNull())
    sums = p.agg(*[
        F.coalesce(F.sum(differs(F.col(c), F.col(f"prev_{c}")).cast("long")), F.lit(0)).alias(c)
        for c in spec.tracked
    ])
    stack = ", ".join(f"'{c}', `{c}`" for c in spec.tracked)
    return sums.select(F.expr(f"stack({len(spec.tracked)}, {stack}) AS (attribute, changes)"))


def deletion_events(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Soft deletes (``deleted_at`` becomes set) and restores (it is cleared)."""
    p = with_predecessor(history, ["deleted_at"], spec)
    has_prev = F.col(f"prev_{spec.version_id}").isNotNull()
    cur, prev = F.col("deleted_at"), F.col("prev_deleted_at")
    event = (F.when(cur.isNotNull() & (~has_prev | prev.isNull()), F.lit("delete"))
             .when(cur.isNull() & has_prev & prev.isNotNull(), F.lit("restore")))
    return (p.select(spec.version_id, spec.natural_key, event.alias("event"),
                     F.col(spec.valid_from).alias("at"))
            .where(F.col("event").isNotNull()))


def _closed_lifetimes(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    closed = history.where(F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()
                           & ~spec.is_open())
    return closed.withColumn("_life", lifetime_seconds(spec.valid_from, spec.valid_to,
                                                       spec.tick_micros))


def version_lifetime_stats(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Per brand: number, mean and longest lifetime of its closed versions."""
    return _closed_lifetimes(history, spec).groupBy(spec.natural_key).agg(
        F.count(F.lit(1)).alias("closed_versions"),
        F.avg("_life").alias("mean_seconds"),
        F.max("_life").alias("max_seconds"),
    )


def version_lifetime_quantiles_approx(history: DataFrame, spec: DimensionSpec = BRAND,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed-version lifetimes."""
    ps = [0.5, 0.9, 0.99]
    q = _closed_lifetimes(history, spec).agg(
        F.percentile_approx("_life", ps, accuracy).alias("_q"))
    return q.select(F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("_i", "p"), "_q").select(
        "p", F.col("_q")[F.col("_i")].cast("double").alias("lifetime_seconds"))


def history_integrity_violations(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Brands breaking the Type 2 rules: open versions other than one,
    several surrogate keys, gaps, overlaps or inverted intervals."""
    f, t = spec.valid_from, spec.valid_to
    p = with_predecessor(history, [t], spec)
    prev_to = F.col(f"prev_{t}")
    gap = F.col(f) > prev_to + spec.tick()
    overlap = F.col(f) <= prev_to
    inverted = F.col(f).isNull() | F.col(t).isNull() | (F.col(t) < F.col(f))
    agg = p.groupBy(spec.natural_key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.coalesce(spec.is_open(), F.lit(False)).cast("long")).alias("open_versions"),
        F.count_distinct(spec.surrogate_key).alias("surrogate_keys"),
        F.sum(F.coalesce(gap, F.lit(False)).cast("long")).alias("gaps"),
        F.sum(F.coalesce(overlap, F.lit(False)).cast("long")).alias("overlaps"),
        F.sum(inverted.cast("long")).alias("inverted"),
    )
    return agg.where((F.col("open_versions") != 1) | (F.col("surrogate_keys") > 1)
                     | (F.col("gaps") > 0) | (F.col("overlaps") > 0) | (F.col("inverted") > 0))


def surrogate_key_map(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Per (source key, surrogate key): versions, first and last id, and whether one is open."""
    return history.groupBy(spec.natural_key, spec.surrogate_key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(spec.version_id).alias("first_hist_id"),
        F.max(spec.version_id).alias("last_hist_id"),
        F.max(F.coalesce(spec.is_open(), F.lit(False))).alias("is_open"),
    )


def surrogate_key_repair(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Every version gets its brand's first version id as surrogate key.

    The first ids come from a partial aggregation. They are joined on the key
    as text: on the key itself the aggregate would keep its partitioning, and
    adaptive execution could not split a hot brand's partition.
    """
    key = F.col(spec.natural_key).cast("string").alias("_key")
    first = history.groupBy(spec.natural_key).agg(F.min(spec.version_id).alias("_first")).select(key, "_first")
    j = history.select("*", key).join(first, "_key")
    return j.select(*[(F.col("_first") if c == spec.surrogate_key else F.col(c)).alias(c)
                      for c in spec.history_columns])


def history_compaction(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Merge runs of consecutive versions with equal state into their first row,
    which takes the ``to_time`` of the run's last row."""
    key, vid = spec.natural_key, spec.version_id
    cuts = sequence_cuts(history, key, vid)
    s = scan_key_sequence(with_segments(history, key, vid, cuts), key, vid,
                          prev=list(spec.tracked), nxt=list(spec.tracked), cuts=cuts)
    starts = F.col(f"prev_{vid}").isNull() | ~same_state("prev_", "", spec.tracked)
    ends = F.col(f"next_{vid}").isNull() | ~same_state("next_", "", spec.tracked)
    edges = (s.select(*spec.history_columns, "_sq_seg", starts.alias("_start"), ends.alias("_end"))
             .where(F.col("_start") | F.col("_end")))
    e = scan_key_sequence(edges, key, vid, nxt=[spec.valid_to], cuts=cuts)
    to_time = F.when(F.col("_end"), F.col(spec.valid_to)).otherwise(F.col(f"next_{spec.valid_to}"))
    return e.where(F.col("_start")).select(
        *[(to_time if c == spec.valid_to else F.col(c)).alias(c) for c in spec.history_columns])


def fingerprint_blind_changes(history: DataFrame, spec: DimensionSpec = BRAND,
                              standins: dict | None = None) -> DataFrame:
    """Consecutive versions that differ, but look equal once NULLs become the
    legacy change test's stand-ins."""
    standins = standins or LEGACY_NULL_STANDINS
    vid = spec.version_id
    p = with_predecessor(history, spec.tracked, spec).where(F.col(f"prev_{vid}").isNotNull())
    blind = F.lit(True)
    for c in spec.tracked:
        s = F.expr(standins[c])
        blind = blind & (F.coalesce(F.col(c), s) == F.coalesce(F.col(f"prev_{c}"), s))
    real = ~same_state("prev_", "", spec.tracked)
    return p.where(real & blind).select(vid, F.col(f"prev_{vid}").alias("previous_hist_id"),
                                        spec.natural_key)


def open_brands_by_vendor(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Current brands per admin vendor (NULL its own group), and how many are deleted."""
    o = history.where(spec.is_open())
    return o.groupBy("ops_admin_vendor_id").agg(
        F.count_distinct(spec.natural_key).alias("brands"),
        F.count_distinct(F.when(F.col("deleted_at").isNotNull(), F.col(spec.natural_key)))
        .alias("deleted"),
    )


def shared_brand_names(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Names held by the open versions of more than one brand."""
    o = history.where(spec.is_open() & F.col(spec.name_column).isNotNull())
    return (o.groupBy(spec.name_column).agg(
        F.count_distinct(spec.natural_key).alias("brands"),
        F.min(spec.natural_key).alias("first_ops_brand_id"))
        .where(F.col("brands") > 1))


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` largest ``value`` rows (ties by ``key``), ranked 1..k.

    ``limit`` after ``orderBy`` plans a per-task top-k with a final merge of
    at most ``k`` rows per task; ranking then runs on those ``k`` rows only.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key)).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def top_changed_brands(history: DataFrame, k: int = 20, spec: DimensionSpec = BRAND) -> DataFrame:
    """The brands with the most versions."""
    counts = history.groupBy(spec.natural_key).agg(F.count(F.lit(1)).alias("versions"))
    return top_k(counts, spec.natural_key, "versions", k)


def row_fingerprint(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """A digest of natural key and tracked attributes per version."""
    types = dict(history.dtypes)
    fields = [(c, types[c]) for c in [spec.natural_key, *spec.tracked]]
    return history.select(spec.version_id, spec.natural_key,
                          state_fingerprint(fields).alias("fingerprint"))


def dimension_changes_between(history: DataFrame, t1: str, t2: str, spec: DimensionSpec = BRAND) -> DataFrame:
    """Net changes from ``t1`` to ``t2``: one row per brand that was added, removed or changed.

    One pass over the versions valid at either moment; of several valid at
    one, that with the largest id counts. Attributes are those at ``t2``, of
    removed brands those at ``t1``.
    """
    key, vid, start, end = spec.natural_key, spec.version_id, F.col(spec.valid_from), F.col(spec.valid_to)
    compared = [spec.surrogate_key, *spec.tracked]
    valid = [(start <= ts_literal(t)) & (end >= ts_literal(t)) for t in (t1, t2)]
    version = F.struct(F.col(vid).alias("id"), F.struct(*compared).alias("state"))
    both = (history.where(valid[0] | valid[1]).groupBy(key)
            .agg(*[F.max_by(F.when(v, version), F.when(v, F.col(vid))).alias(name) for v, name in zip(valid, ("old", "new"))]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.state").eqNullSafe(F.col("new.state")), "changed"))
    shown = F.coalesce("new.state", "old.state")
    return (both.withColumn("change", change).where("change is not null")
            .select(key, "change", F.col("old.id").alias("old_hist_id"), F.col("new.id").alias("new_hist_id"),
                    *[shown[c].alias(c) for c in compared]))


def history_source_reconcile(raw: DataFrame, history: DataFrame, loaded: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Captures of ``loaded`` batches whose state the history does not hold.

    A capture is compared with its brand's version of the largest id at or
    below its own: ``no_version`` if there is none, ``differs`` if the states
    are not equal. One skew-safe sweep over versions and captures finds it.
    """
    key, vid = spec.natural_key, spec.version_id
    rows = conform(captures_of(raw, loaded, spec), spec)
    state = F.struct(F.col(vid).alias("id"), *spec.tracked)
    both = (history.select(key, vid, spec.batch, state.alias("_state"), F.lit(False).alias("_capture"))
            .unionByName(rows.select(key, vid, spec.batch, state.alias("_state"), F.lit(True).alias("_capture"))))
    both = both.withColumns({"_ord": F.col(vid) * 2 + F.col("_capture").cast("int"), "_held": F.when(~F.col("_capture"), F.col("_state"))})
    seq = scan_key_sequence(both, key, "_ord", max_before=["_held"]).where("_capture")
    held = F.col("max_before__held")
    same = F.lit(True)
    for c in spec.tracked:
        same = same & held[c].eqNullSafe(F.col("_state")[c])
    issue = F.when(held.isNull(), "no_version").when(~same, "differs")
    return (seq.withColumn("issue", issue).where("issue is not null")
            .select(F.col(vid).alias(spec.raw_version), F.col(key).alias(spec.raw_key), F.col(spec.batch).alias(spec.raw_batch),
                    "issue", held["id"].alias(vid)))
